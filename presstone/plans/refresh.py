"""The end-to-end pipeline, from landed responses to validated tone reports."""

import logging
import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from presstone.functions.times import to_naive_utc
from presstone.operators.calls import Service
from presstone.operators.checks import CheckSuite
from presstone.operators.extraction import ExtractionRules
from presstone.operators.fetchers import Fetcher
from presstone.operators.freshness import FreshnessThresholds
from presstone.plans import gates, load
from presstone.plans.ingest import ingest
from presstone.plans.publish import build_gold
from presstone.plans.score import compact_scores, score_incremental
from presstone.scorers import Scorer
from presstone.sources import files
from presstone.sources.inputs import LandedData
from presstone.sources.literals import create_literal_df
from presstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Quality checks gate the paid scoring stage and the reports.
GATED_STAGES = (
    "extract",
    "freshness",
    "transform",
    "check_silver",
    "score",
    "gold",
    "check_gold",
)

# Publish the reports first, then run all quality checks.
CHECKS_LAST_STAGES = ("extract", "freshness", "transform", "score", "gold", "check_all")

# Manual run without gates. New scores appear in the reports on the next run.
MANUAL_STAGES = ("extract", "transform", "gold", "score")

STAGES = (*GATED_STAGES, "check_all")

_REPORT_SCHEMA = "stage_number INT, stage STRING, status STRING, row_count BIGINT"


class StageResult(NamedTuple):
    """A stage's status and output row count. For a gate, ``row_count`` is the failure count."""

    status: str
    row_count: int | None


@dataclass(frozen=True)
class RefreshRun:
    """A pipeline run against a warehouse. Each stage is a method, and ``run`` executes them all.

    The ``clock`` timestamp identifies the run. To resume an interrupted run, rerun with the same
    value: completed stages are skipped, and a partially completed stage does not repeat appends.

    ``allowance`` is the lookback window for loading late articles into bronze, measured from each
    outlet's high-water mark. With ``quarantine``, articles and scores that would fail a check are
    quarantined first. This counts as a separate run, so it can follow one that failed its checks.

    ``sources`` limits extraction to the given outlets and also counts as a separate run. With a
    ``fetcher``, extraction downloads any linked pages missing from the landed data.
    """

    warehouse: Warehouse
    landing: LandedData
    scorer: Scorer | Service
    clock: datetime
    rules: ExtractionRules = ExtractionRules()
    limits: FreshnessThresholds = FreshnessThresholds()
    allowance: timedelta = timedelta(0)
    quarantine: bool = False
    sources: Collection[str] | None = None
    fetcher: Fetcher | Service | None = None

    def run(self, stages: Sequence[str] = GATED_STAGES) -> DataFrame:
        """Run the stages in order and return a report of each stage's status and row count.

        A failed gate skips the remaining stages and raises ``GateFailure`` with the report.
        """
        if unknown := sorted(set(stages) - set(STAGES)):
            raise ValueError(f"No such stages: {', '.join(unknown)}")
        rows, failed_stage = [], None
        for number, stage in enumerate(stages, start=1):
            result = (
                StageResult("skipped", None)
                if failed_stage
                else self._run_last_of(stages[:number])
            )
            log.info("Stage %s: %s", stage, result.status)
            rows.append((number, stage, *result))
            if result.status == "failed":
                failed_stage = stage
        report = create_literal_df(self.warehouse.spark, rows, _REPORT_SCHEMA)
        if failed_stage:
            raise gates.GateFailure(f"The run failed at stage {failed_stage}.", report)
        return report

    def extract(self) -> StageResult:
        """Extract articles from the landed responses and append them to raw."""
        result = ingest(
            self.warehouse,
            self.landing,
            self.clock,
            self.rules,
            self.sources,
            self._load_id("extract"),
            self.fetcher,
        )
        return StageResult("ok", result.total_rows)

    def freshness(self) -> StageResult:
        """Fail if any outlet's data is stale."""
        result = gates.run_freshness_gate(
            self.warehouse, self.clock, self.limits, self.rules.outlets
        )
        return _to_stage_result(result)

    def transform(self) -> StageResult:
        """Load bronze incrementally and rebuild silver."""
        bronze = self.warehouse.bronze
        raw = self.warehouse.raw.require()
        load_id = self._load_id(f"transform-raw-{self.warehouse.raw.version()}")
        if self.quarantine:
            load.load_valid_articles(
                bronze, raw, self.rules.outlets, self.allowance, load_id
            )
            silver = load.build_clean_silver(self.warehouse, self.rules.outlets)
        else:
            load.load_incremental(bronze, raw, self.allowance, load_id)
            silver = load.build_silver(self.warehouse)
        return StageResult("ok", silver.count())

    def check_silver(self) -> StageResult:
        """Run quality checks on bronze and silver."""
        return self._check(gates.silver_suites(self.warehouse, self.rules.outlets))

    def score(self) -> StageResult:
        """Score the unscored links in silver."""
        silver = self.warehouse.silver.require()
        if self.quarantine and self.warehouse.scores.exists():
            compact_scores(self.warehouse, self._load_id("compact"))
        load_id = self._load_id(f"score-silver-{self.warehouse.silver.version()}")
        scoring_run = score_incremental(
            self.warehouse, silver, self.scorer, self.clock, load_id
        )
        return StageResult("ok", scoring_run.scores.count())

    def gold(self) -> StageResult:
        """Rebuild the scored articles and both reports."""
        build_gold(self.warehouse)
        return StageResult("ok", self.warehouse.gold_articles.rows_loaded())

    def check_gold(self) -> StageResult:
        """Run quality checks on the three gold tables."""
        return self._check(gates.gold_suites(self.warehouse, self.rules.outlets))

    def check_all(self) -> StageResult:
        """Run quality checks on bronze, silver and gold together."""
        silver_suites = gates.silver_suites(self.warehouse, self.rules.outlets)
        return self._check(
            silver_suites + gates.gold_suites(self.warehouse, self.rules.outlets)
        )

    def _check(self, suites: Sequence[CheckSuite]) -> StageResult:
        return _to_stage_result(
            gates.run_quality_gate(self.warehouse, suites, self.clock)
        )

    def _load_id(self, step: str) -> str:
        suffix = "-quarantine" if self.quarantine else ""
        if self.sources is not None:
            suffix += f"-{zlib.crc32(repr(sorted(self.sources)).encode()):08x}"
        return f"{to_naive_utc(self.clock):%Y%m%dT%H%M%S.%f}{suffix}/{step}"

    def _run_last_of(self, stages: Sequence[str]) -> StageResult:
        """Run the last stage in ``stages``, unless a checkpoint exists for this exact sequence.

        A failed gate is not checkpointed, so it is re-evaluated on a rerun.
        """
        spark = self.warehouse.spark
        checkpoint_path = (
            f"{self.warehouse.root}/runs/{self._load_id('-'.join(stages))}.json"
        )
        if files.exists(spark, checkpoint_path):
            return StageResult(**files.read_json(spark, checkpoint_path))
        result = getattr(self, stages[-1])()
        if result.status == "ok":
            files.create_json(spark, checkpoint_path, result._asdict())
        return result


def _to_stage_result(gate_result: gates.GateResult) -> StageResult:
    return StageResult("ok" if gate_result.passed else "failed", gate_result.failures)
