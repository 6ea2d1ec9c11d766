"""Exact ordered window functions over groups that are too large for one task.

A standard window sends each group to a single task. Here, rows are range-partitioned by group and
sort order, which splits a large group evenly across partitions. Windows run within each partition,
and a summary of the groups that span partition boundaries carries state from one to the next. A
partition has two boundaries, so the summary has at most two rows per partition and is safe to
broadcast.

``order`` should be unique within a group, since tied rows cannot be split across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from presstone.sources.scratch import stage

_RANGE_KEY_LENGTH = 128


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], amount: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount`` within each group."""
    partitioned = _range_partition(df, keys, order)
    group_window = Window.partitionBy("_group")
    boundary_state = (
        partitioned.groupBy("_slice", "_group")
        .agg(F.sum(amount).alias("amount"))
        .select(
            "_slice",
            "_group",
            F.sum("amount").over(_preceding_partitions_window()).alias("_carried"),
            F.sum("amount").over(group_window).alias("_total"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    def sum_within_partition(frame_end: int) -> Column:
        return F.sum(amount).over(
            _within_partition_window().rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return partitioned.join(
        broadcast(boundary_state), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        (sum_within_partition(Window.currentRow) + zeroifnull("_carried")).alias(
            "running_total"
        ),
        coalesce("_total", sum_within_partition(Window.unboundedFollowing)).alias(
            "group_total"
        ),
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number (``place``) and the ``previous`` and ``next`` rows in each group.

    Adjacent rows are structs of ``columns``, and null at the ends of a group. ``tie_break`` lists
    large text columns used only to break ties in ``order``; they are dropped after sorting.
    """
    partitioned = _range_partition(df, keys, order, tie_break)
    row_struct = struct(*columns)
    boundary_state = (
        partitioned.groupBy("_slice", "_group")
        .agg(
            count("*").alias("size"),
            min_by(row_struct, "_position").alias("first"),
            max_by(row_struct, "_position").alias("last"),
        )
        .select(
            "_slice",
            "_group",
            F.sum("size").over(_preceding_partitions_window()).alias("_carried"),
            lag("last").over(_cross_partition_window()).alias("_before"),
            lead("first").over(_cross_partition_window()).alias("_after"),
        )
        .filter(col("_before").isNotNull() | col("_after").isNotNull())
    )
    partition_window = _within_partition_window()
    return partitioned.join(
        broadcast(boundary_state), ["_slice", "_group"], "left"
    ).select(
        *(column for column in df.columns if column not in tie_break),
        (row_number().over(partition_window) + zeroifnull("_carried")).alias("place"),
        coalesce(lag(row_struct).over(partition_window), "_before").alias("previous"),
        coalesce(lead(row_struct).over(partition_window), "_after").alias("next"),
    )


def _range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    sort_keys = [xxhash64(*keys), *keys, *order]
    # Spark collects a sample of the range keys on the driver, so partition on only a prefix of a
    # large text column. The sort within each partition compares the full value.
    range_keys = [
        *sort_keys,
        *(left(column, lit(_RANGE_KEY_LENGTH)) for column in tie_break[:1]),
    ]
    sorted_df = df.repartitionByRange(*range_keys).sortWithinPartitions(
        *sort_keys, *tie_break
    )
    indexed = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Materialize the partitions, because the sampled range bounds differ between evaluations.
    return stage(indexed.drop(*tie_break)).withColumn("_group", struct(*keys))


def _within_partition_window() -> WindowSpec:
    return Window.partitionBy("_slice", "_group").orderBy("_position")


def _cross_partition_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _preceding_partitions_window() -> WindowSpec:
    return _cross_partition_window().rowsBetween(Window.unboundedPreceding, -1)
