"""Data quality checks for each layer, and the gates that persist and enforce their results."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from presstone.functions.scores import MAX_SCORE, MIN_SCORE
from presstone.functions.times import timestamp_literal
from presstone.operators.checks import (
    CHECK_KEY,
    AcceptedValues,
    Between,
    NotNull,
    Positive,
    Relationship,
    CheckSuite,
    Unique,
    quality_report,
)
from presstone.operators.freshness import FreshnessThresholds, source_freshness
from presstone.outlets import OUTLETS
from presstone.sources.tables import Table
from presstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARTICLE_CHECKS = (
    NotNull("link"),
    NotNull("headline"),
    NotNull("source"),
    NotNull("published_at"),
    Unique("link"),
)
SCORE_CHECKS = (
    NotNull("sentiment_score"),
    Between("sentiment_score", MIN_SCORE, MAX_SCORE),
)
REPORT_CHECKS = (
    NotNull("source"),
    NotNull("avg_sentiment_score"),
    Between("avg_sentiment_score", MIN_SCORE, MAX_SCORE),
    NotNull("total_articles"),
    Positive("total_articles"),
)


class GateFailure(Exception):
    """Raised when a gate fails. ``report`` holds the check results."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class GateResult:
    """A gate's stored report and failure count. Warnings do not count as failures."""

    gate: str
    report: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        """Whether no checks failed, so downstream steps can run."""
        return self.failures == 0

    def enforce(self) -> None:
        """Raise ``GateFailure`` unless the gate passed."""
        if not self.passed:
            raise GateFailure(
                f"The {self.gate} gate has {self.failures} failures.", self.report
            )


def silver_suites(
    warehouse: Warehouse, sources: Collection[str] = OUTLETS
) -> list[CheckSuite]:
    """Build the check suites for bronze (per source) and silver."""
    source_check = AcceptedValues("source", [*sources])
    return [
        CheckSuite(
            "bronze", warehouse.bronze.require(), ARTICLE_CHECKS, per_source=[*sources]
        ),
        CheckSuite(
            "silver", warehouse.silver.require(), [*ARTICLE_CHECKS, source_check]
        ),
    ]


def gold_suites(
    warehouse: Warehouse, sources: Collection[str] = OUTLETS
) -> list[CheckSuite]:
    """Build the check suites for the scored articles and the daily and total reports."""
    source_check = AcceptedValues("source", [*sources])
    foreign_key_check = Relationship("link", warehouse.silver.require(), "link")
    checks = {
        "gold_articles": [
            *ARTICLE_CHECKS,
            *SCORE_CHECKS,
            foreign_key_check,
            source_check,
        ],
        "gold_daily": [*REPORT_CHECKS, NotNull("article_date"), source_check],
        "gold_total": [*REPORT_CHECKS, Unique("source"), source_check],
    }
    return [
        CheckSuite(name, warehouse.tables[name].require(), checks[name])
        for name in checks
    ]


def run_quality_gate(
    warehouse: Warehouse, suites: Sequence[CheckSuite], run_time: datetime
) -> GateResult:
    """Run all checks in the suites and store the results for ``run_time``."""
    return _store_gate_result(
        "quality", quality_report(suites), warehouse.check_results, CHECK_KEY, run_time
    )


def run_freshness_gate(
    warehouse: Warehouse,
    run_time: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
    sources: Collection[str] = OUTLETS,
) -> GateResult:
    """Check the age of each source's latest raw article and store the results for ``run_time``."""
    report = source_freshness(warehouse.raw.read(), run_time, thresholds, sources)
    return _store_gate_result(
        "freshness", report, warehouse.freshness_results, ["source"], run_time
    )


def _store_gate_result(
    gate: str,
    report: DataFrame,
    results_table: Table,
    key_cols: Sequence[str],
    run_time: datetime,
) -> GateResult:
    stored = results_table.upsert(
        report.withColumn("checked_at", timestamp_literal(run_time)),
        ["checked_at", *key_cols],
    )
    failure_count = stored.filter(col("status") == "fail").count()
    if failure_count:
        log.warning(
            "The %s gate has %d failures; see %s",
            gate,
            failure_count,
            results_table.root,
        )
    return GateResult(gate, stored.drop("checked_at"), failure_count)
