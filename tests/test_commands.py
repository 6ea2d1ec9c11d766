"""Test that the CLI runs jobs and reports a failed quality check in its exit code."""

import pytest

from presstone.__main__ import main


def test_exit_codes_for_failed_and_successful_runs(warehouse, awkward_dir, capsys):
    refresh_args = ["refresh", awkward_dir, warehouse.root, "--scorer", "words"]
    assert main([*refresh_args, "--clock", "2026-02-19"]) == 1
    assert "failed at stage check_silver" in capsys.readouterr().err

    assert main([*refresh_args, "--clock", "2026-02-19", "--quarantine"]) == 0
    assert warehouse.gold_total.read().count() == 6

    assert main(["rebuild", warehouse.root, "--layers", "gold"]) == 0
    assert "nytimes" in capsys.readouterr().out


def test_hosted_scorer_requires_endpoint(capsys):
    with pytest.raises(SystemExit):
        main("refresh in out --clock 2026-02-19 --scorer hosted --model small".split())
    assert "needs --endpoint" in capsys.readouterr().err


def test_rebuild_fails_on_nonexistent_warehouse(spark, tmp_path, capsys):
    assert main(["rebuild", str(tmp_path / "typo")]) == 1
    assert "There is no table at" in capsys.readouterr().err
    assert not (tmp_path / "typo").exists()
