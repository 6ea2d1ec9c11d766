"""Declarative data quality checks and reporting for any table.

A check passes when ``violations`` returns no rows. Null values violate only ``NotNull``.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from presstone.operators.versions import union_sources
from presstone.sources.literals import create_literal_df

CHECK_KEY = ("table_name", "column_name", "check_name")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a single column."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows or values that violate the check."""

    @abstractmethod
    def counted_as(self) -> Column:
        """Return the row's string grouping key for the report, or null if the row cannot fail."""

    @staticmethod
    def failures(occurrences: Column) -> Column:
        """Convert the row count for one grouping key to a failure count."""
        return occurrences

    def _occurrences(self, df: DataFrame) -> DataFrame:
        non_null_rows = df.filter(isnotnull(self.column))
        return non_null_rows.groupBy(self.column).agg(count("*").alias("occurrences"))


class RowCheck(Check):
    """A check that evaluates each row independently. Violations are the failing rows."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.offends())

    def counted_as(self) -> Column:
        return when(self.offends(), "")


class NotNull(RowCheck):
    """Checks that values are not null. Empty strings pass."""

    name = "not_null"

    def offends(self) -> Column:
        return isnull(self.column)


class Positive(RowCheck):
    """Checks that values are greater than zero."""

    name = "is_positive"

    def offends(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class Between(RowCheck):
    """Checks that values are between ``lowest`` and ``highest``, inclusive."""

    name = "is_between"
    lowest: float
    highest: float

    def offends(self) -> Column:
        return ~col(self.column).between(self.lowest, self.highest)


class Unique(Check):
    """Checks uniqueness. Violations are the duplicate values with their ``occurrences``."""

    name = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        return self._occurrences(df).filter(col("occurrences") > 1)

    def counted_as(self) -> Column:
        return col(self.column).cast("string")

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return (occurrences > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Checks against an allowlist. Violations are the unlisted values with their ``occurrences``."""

    name = "accepted_values"
    values: Sequence[object]

    def violations(self, df: DataFrame) -> DataFrame:
        return self._occurrences(df.filter(~col(self.column).isin(*self.values)))

    def counted_as(self) -> Column:
        return when(
            ~col(self.column).isin(*self.values), col(self.column).cast("string")
        )

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return (occurrences > 0).cast("long")


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity against a parent table. Violations are the orphaned keys with
    their ``occurrences``, and each orphaned row counts as a failure."""

    name = "relationships"
    parent: DataFrame
    parent_column: str

    def violations(self, df: DataFrame) -> DataFrame:
        parent_keys = self.parent.select(
            col(self.parent_column).alias(self.column)
        ).distinct()
        return self._occurrences(df).join(parent_keys, self.column, "left_anti")

    def counted_as(self) -> Column:
        return col(self.column).cast("string")


@dataclass(frozen=True)
class CheckSuite:
    """A set of checks for one table.

    If ``per_source`` is set, each listed outlet is checked as a separate table named
    ``<name>_<source>``. All outlets share the same scans of the data.
    """

    name: str
    rows: DataFrame
    checks: Sequence[Check]
    per_source: Sequence[str] = ()

    def table_names(self) -> list[str]:
        """Return the table names used in the report."""
        return [f"{self.name}_{source}" for source in self.per_source] or [self.name]

    def labelled_rows(self) -> DataFrame:
        """Return the rows to check, with a ``table_name`` column added."""
        if not self.per_source:
            return self.rows.withColumn("table_name", lit(self.name))
        source_rows = self.rows.filter(col("source").isin(*self.per_source))
        return source_rows.withColumn(
            "table_name", concat(lit(f"{self.name}_"), "source")
        )


def find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per check it fails, with ``column_name`` and ``check_name``.

    All checks run in a single scan.
    """
    has_violation = lit(False)
    for check in checks:
        has_violation |= check.offends()
    failed_checks = array(
        *(
            when(check.offends(), struct(*_check_label_columns(check)))
            for check in checks
        )
    )
    return df.filter(has_violation).select(inline(array_compact(failed_checks)), "*")


def quality_report(suites: Sequence[CheckSuite]) -> DataFrame:
    """Return one row per table and check, with its ``failures`` count and pass/fail ``status``.

    All checks run in a single query, so a failing check does not stop the others. Each table is
    scanned once for all of its checks, and all tables share one aggregation.
    """
    declared_checks = create_literal_df(
        suites[0].rows.sparkSession,
        [
            (table_name, check.column, check.name, 0)
            for suite in suites
            for table_name in suite.table_names()
            for check in suite.checks
        ],
        "table_name STRING, column_name STRING, check_name STRING, failures BIGINT",
    )
    failures = when(bool_or("is_parent"), 0)
    for check_type in dict.fromkeys(
        type(check) for suite in suites for check in suite.checks
    ):
        failures = failures.when(
            col("check_name") == check_type.name, check_type.failures(count("*"))
        )
    check_values = union_sources(
        values for suite in suites for values in _iter_check_values(suite)
    )
    failure_counts = (
        check_values.groupBy(*CHECK_KEY, "value")
        .agg(failures.alias("failures"))
        .drop("value")
    )
    return (
        declared_checks.unionByName(failure_counts)
        .groupBy(*CHECK_KEY)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def _iter_check_values(suite: CheckSuite) -> Iterator[DataFrame]:
    """Yield the grouping ``value`` per row and check, then the parent keys of each relationship."""
    check_structs = (
        struct(*_check_label_columns(check), check.counted_as().alias("value"))
        for check in suite.checks
    )
    check_values = suite.labelled_rows().select(
        "table_name", inline(array(*check_structs))
    )
    yield check_values.filter(isnotnull("value")).withColumn("is_parent", lit(False))
    for check in suite.checks:
        if isinstance(check, Relationship):
            parent_key = col(check.parent_column).try_cast(
                suite.rows.schema[check.column].dataType
            )
            yield check.parent.select(
                explode(lit(suite.table_names())).alias("table_name"),
                *_check_label_columns(check),
                parent_key.cast("string").alias("value"),
                lit(True).alias("is_parent"),
            )


def _check_label_columns(check: Check) -> tuple[Column, Column]:
    return lit(check.column).alias("column_name"), lit(check.name).alias("check_name")
