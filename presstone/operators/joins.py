"""Join helpers for skewed or nullable join keys.

Most joins in the library need neither, since their inputs are first reduced to one row per key. No
join forces a table broadcast; the planner chooses one when it measures a side to be small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Capacity of the sketch used to detect hot keys; its count error is well under 0.1 percent.
_MAX_TRACKED_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup`` with few rows per key.

    An eager, shuffle-free scan of the key column finds the hot keys that would overload a
    partition. Their rows are salted by input partition ID, which also distributes identical rows,
    and only their lookup rows are replicated. Adaptive query execution alone is not enough: it
    cannot split a join when one side was just grouped by the join key, and it measures compressed
    size, which hides skew when a key's rows are very similar.

    ``how`` is inner, left, left_semi or left_anti. The scan is skipped if ``hot_hashes`` from an
    earlier ``find_hot_keys`` call are given, or if the planner will broadcast the lookup anyway.
    """
    num_salts = _get_shuffle_partitions(df)
    if hot_hashes is None:
        hot_hashes = [] if _will_be_broadcast(lookup) else find_hot_keys(df, key)
    if not hot_hashes:
        return df.join(lookup, key, how)
    is_hot_key = xxhash64(key).isin(*hot_hashes)
    row_salt = when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", row_salt)
    replicated = lookup.withColumn("_salt", lookup_salts)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, treating nulls as equal."""
    left, right = (
        df.withColumn("_key", struct(*keys)).drop(*keys) for df in (left, right)
    )
    return left.join(right, "_key", how).select("_key.*", "*").drop("_key")


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys that would overload a partition (fewer than the partition count)."""
    k = min(_get_shuffle_partitions(df), _MAX_TRACKED_KEYS)
    top_k = call_function("approx_top_k", xxhash64(key), lit(k), lit(_MAX_TRACKED_KEYS))
    # Build one sketch per core, not per input split, so merging them stays cheap at any table size.
    coalesced = df.select(key).coalesce(df.sparkSession.sparkContext.defaultParallelism)
    key_counts, total_rows = coalesced.agg(top_k, F.count("*")).first()
    return [key_hash for key_hash, count in key_counts if count * k > total_rows]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
