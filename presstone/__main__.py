"""CLI entry point for the scheduled jobs, run with ``python -m presstone`` or ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from presstone.learning.tone_model import ToneModel
from presstone.operators.extraction import ExtractionRules
from presstone.operators.fetchers import RateLimitedFetcher
from presstone.outlets import OUTLETS
from presstone.plans import publish
from presstone.plans.gates import GateFailure
from presstone.plans.refresh import (
    CHECKS_LAST_STAGES,
    GATED_STAGES,
    MANUAL_STAGES,
    STAGES,
    RefreshRun,
)
from presstone.scorers import (
    FunctionScorer,
    HostedModel,
    RecordedReplies,
    Scorer,
    WordListScorer,
)
from presstone.session import session_builder
from presstone.sources.inputs import InputTables
from presstone.sources.tables import MissingTableError
from presstone.sources.warehouse import Warehouse
from presstone.sources.web import WebClient


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. Return exit status 1 if the command fails."""
    options = _parse_args(argv)
    warehouse = Warehouse(session_builder().getOrCreate(), options.warehouse)
    command = _run_rebuild if options.command == "rebuild" else _run_refresh
    try:
        command(warehouse, options).show(truncate=False)
    except (GateFailure, MissingTableError) as exc:
        if isinstance(exc, GateFailure):
            exc.report.show(truncate=False)
        print(exc, file=sys.stderr)
        return 1
    return 0


def _run_rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    publish.rebuild(warehouse, options.layers)
    return publish.reconcile(warehouse).orderBy("source")


def _run_refresh(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    inputs = InputTables(warehouse.spark, options.inputs)
    fetcher = RateLimitedFetcher(
        WebClient().get, options.per_host, options.pause_seconds
    )
    refresh = RefreshRun(
        warehouse,
        inputs.landing(),
        _build_scorer(options, inputs),
        options.clock,
        rules=ExtractionRules(salvage_feeds=options.salvage_feeds),
        allowance=timedelta(hours=options.allowance_hours),
        quarantine=options.quarantine,
        sources=options.outlets,
        fetcher=fetcher if options.download else None,
    )
    return refresh.run(options.stages)


def _build_scorer(options: argparse.Namespace, inputs: InputTables) -> Scorer:
    match options.scorer:
        case "words":
            return WordListScorer(inputs.read("tone_words"))
        case "recorded":
            return RecordedReplies(inputs.read("model_replies"))
        case "learned":
            return ToneModel.load(options.model)
    model = HostedModel(options.endpoint, options.model, options.key_variable)
    return FunctionScorer(
        model, tasks=options.concurrent_calls, instalments=options.instalments
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="presstone", description="Measure the tone of articles."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    rebuild = subparsers.add_parser(
        "rebuild", help="rebuild layers from raw and the stored scores"
    )
    rebuild.add_argument("warehouse", help="folder of the stored tables")
    rebuild.add_argument(
        "--layers", nargs="+", choices=publish.LAYERS, default=publish.LAYERS
    )

    refresh = subparsers.add_parser(
        "refresh", help="run from landed responses to the reports"
    )
    add_arg = refresh.add_argument
    add_arg("inputs", help="folder of the landed tables")
    add_arg("warehouse", help="folder of the stored tables")
    add_arg(
        "--clock",
        required=True,
        type=datetime.fromisoformat,
        help="repeat it to resume a run",
    )
    add_arg(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=GATED_STAGES,
        help="run only these stages",
    )
    add_arg(
        "--checks-last", dest="stages", action="store_const", const=CHECKS_LAST_STAGES
    )
    add_arg(
        "--manual",
        dest="stages",
        action="store_const",
        const=MANUAL_STAGES,
        help="run without gates",
    )
    add_arg("--outlets", nargs="+", choices=OUTLETS, help="extract only these outlets")
    add_arg(
        "--download",
        action="store_true",
        help="download the linked pages that are missing",
    )
    add_arg("--per-host", type=int, default=1, help="requests to one host at a time")
    add_arg(
        "--pause-seconds",
        type=float,
        default=1,
        help="the wait after each of those requests",
    )
    add_arg(
        "--quarantine",
        action="store_true",
        help="set aside rows that would fail a check",
    )
    add_arg(
        "--salvage-feeds",
        action="store_true",
        help="keep the whole items of broken feeds",
    )
    add_arg(
        "--allowance-hours",
        type=float,
        default=0,
        help="how late an article may arrive",
    )
    add_arg(
        "--scorer", required=True, choices=["hosted", "learned", "recorded", "words"]
    )
    add_arg("--model", help="the hosted model's name, or the path of a learned one")
    add_arg("--endpoint", help="URL of the hosted model's chat-completions endpoint")
    add_arg(
        "--key-variable",
        help="the executors' environment variable that holds its API key",
    )
    add_arg(
        "--concurrent-calls",
        type=int,
        help="calls to it at one time; one per core by default",
    )
    add_arg(
        "--instalments", type=int, default=1, help="how often its replies are committed"
    )

    options = parser.parse_args(argv)
    if options.command == "refresh":
        if options.scorer in ("hosted", "learned") and not options.model:
            refresh.error(f"--scorer {options.scorer} needs --model")
        if options.scorer == "hosted" and not options.endpoint:
            refresh.error("--scorer hosted needs --endpoint")
    return options


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("presstone").setLevel(logging.INFO)
    sys.exit(main())
