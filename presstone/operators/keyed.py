"""Skew-tolerant deduplication: select one row per key, even when one key dominates the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, struct

from presstone.functions.times import interval_since_epoch

# Column names and expressions to sort by, each ascending with nulls first.
SortOrder = Sequence[str | Column]


def timestamp_desc(column: str) -> Column:
    """Return a descending sort key for a timestamp column, with nulls first."""
    return -interval_since_epoch(col(column))


def integer_desc(column: str) -> Column:
    """Return a descending sort key for an integer column. Unlike negation, this cannot overflow."""
    return bitwise_not(column)


def nulls_last(*columns: str) -> SortOrder:
    """Return sort keys for these columns, each ascending with nulls last."""
    return [key for column in columns for key in (isnull(column), column)]


def build_sort_struct(order: SortOrder, columns: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by ``order`` and includes ``columns``, for use with ``F.min``."""
    sort_columns = {key for key in order if isinstance(key, str)}
    keys = [
        key if isinstance(key, str) else key.alias(f"_{i}")
        for i, key in enumerate(order)
    ]
    return struct(*keys, *(column for column in columns if column not in sort_columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any named ``aggregates`` over all of that key's rows.

    This uses an aggregation instead of a window: each task shuffles only one row per key, so a hot
    key's rows never end up in a single partition. Null keys form one group. The remaining columns
    break ties, so the result does not depend on input order.
    """
    retained_columns = [column for column in rows.columns if column not in aggregates]
    value_columns = [column for column in retained_columns if column not in keys]
    grouped = rows.groupBy(*keys).agg(
        F.min(build_sort_struct(order, value_columns)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = [
        name if name in keys else f"_first.{name}" for name in retained_columns
    ]
    return grouped.select(*output_columns, *aggregates)
