"""End-to-end pipeline queries, starting from an initial load of the historical data."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from presstone.operators.screening import filter_valid_articles
from presstone.plans import publish
from presstone.plans.gates import GateFailure
from presstone.plans.load import load_full_refresh
from presstone.plans.refresh import CHECKS_LAST_STAGES, MANUAL_STAGES, RefreshRun
from presstone.queries.scenario import RUN_CLOCK, warehouse_with_history
from presstone.scorers import RecordedReplies
from presstone.sources.inputs import InputTables


def refresh_all(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Run a gated refresh and return each stage's status; a failed gate skips later stages."""
    try:
        return _prepare_run(spark, data_dir, clock).run()
    except GateFailure as failure:
        return failure.report


def refresh_checks_last(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Refresh with quality checks last and return the daily report; empty if an outlet is stale."""
    refresh = _prepare_run(spark, data_dir, clock)
    with suppress(GateFailure):
        refresh.run(CHECKS_LAST_STAGES)
    return refresh.warehouse.gold_daily.read()


def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Run a gated refresh that quarantines invalid rows, and return the totals per outlet.

    The result is empty if an outlet is stale.
    """
    refresh = _prepare_run(spark, data_dir, clock, quarantine=True)
    try:
        refresh.run()
    except GateFailure as failure:
        if failure.report.filter("status = 'failed'").first().stage != "freshness":
            raise
    return refresh.warehouse.gold_total.read()


def refresh_one_outlet(
    spark: SparkSession,
    data_dir: str,
    outlet: str = "guardian",
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Run a manual refresh that extracts one outlet and scores last, then summarize all outlets."""
    refresh = replace(_prepare_run(spark, data_dir, clock), sources=[outlet])
    refresh.run(MANUAL_STAGES)
    return publish.run_summary(refresh.warehouse, clock)


def refresh_resume(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Return the size of each table after a refresh that is interrupted and resumed twice.

    Both interruptions simulate the worst case: a stage has appended its rows but has not been
    marked complete. ``RefreshRun`` holds no in-memory state, so each ``run`` resumes from storage.
    """
    refresh = _prepare_run(spark, data_dir, clock)
    with suppress(GateFailure):
        refresh.extract()
        refresh.run(CHECKS_LAST_STAGES[: CHECKS_LAST_STAGES.index("score")])
        refresh.score()
        refresh.run(CHECKS_LAST_STAGES)
    return publish.table_sizes(refresh.warehouse)


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the historical data, and reconcile the layers per outlet."""
    warehouse = warehouse_with_history(spark, data_dir)
    publish.rebuild(warehouse)
    return publish.reconcile(warehouse)


def _prepare_run(
    spark: SparkSession, data_dir: str, clock: datetime, quarantine: bool = False
) -> RefreshRun:
    inputs = InputTables(spark, data_dir)
    warehouse = warehouse_with_history(spark, data_dir)
    history = warehouse.raw.read()
    load_full_refresh(
        warehouse.bronze, filter_valid_articles(history) if quarantine else history
    )
    scorer = RecordedReplies(inputs.read("model_replies"))
    return RefreshRun(warehouse, inputs.landing(), scorer, clock, quarantine=quarantine)
