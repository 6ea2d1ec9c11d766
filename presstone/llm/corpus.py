"""Corpus table schemas, and the keys and digests that operators use to identify rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, md5, unhex, xxhash64

from presstone.sources import files
from presstone.sources.scratch import stage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

_MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory. ``SCHEMAS`` lists the required columns."""
    return spark.read.parquet(files.literal(f"{directory}/{name}.parquet"))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of ``text``, treating null as empty."""
    return unhex(md5(text_bytes()))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that also distinguishes null and duplicate ids."""
    return xxhash64("doc_id", text_bytes())


def stage_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, with a broadcast hint if it has at most a million rows.

    Larger inputs fall back to a shuffle join, with the same result.
    """
    staged_df = stage(df)
    return (
        broadcast(staged_df) if staged_df.count() <= _MAX_BROADCAST_ROWS else staged_df
    )
