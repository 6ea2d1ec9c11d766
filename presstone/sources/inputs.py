"""Readers that load the input tables from one directory using their declared schemas."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from presstone import schemas
from presstone.sources import files

INPUT_SCHEMAS = {
    "raw_articles": schemas.SIGHTINGS,
    "article_scores": schemas.SCORES,
    "landed_payloads": schemas.PAYLOADS,
    "link_lookups": schemas.LINK_LOOKUPS,
    "fetched_pages": schemas.FETCHED_PAGES,
    "model_replies": schemas.MODEL_REPLIES,
    "tone_words": schemas.TONE_WORDS,
    "pages": schemas.WEB_PAGES,
}


@dataclass(frozen=True)
class LandedData:
    """Collector output: response payloads, decoded aggregator links and any fetched pages."""

    payloads: DataFrame
    lookups: DataFrame
    pages: DataFrame | None = None


@dataclass(frozen=True)
class InputTables:
    """A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            files.literal(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return read_stream(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def landing(self, payloads: DataFrame | None = None) -> LandedData:
        """Bundle ``payloads`` (default: all landed payloads) with lookups and any fetched pages."""
        has_pages = files.exists(self.spark, self.path("fetched_pages"))
        return LandedData(
            payloads=spread(
                self.read("landed_payloads") if payloads is None else payloads
            ),
            lookups=self.read("link_lookups"),
            pages=spread(self.read("fetched_pages")) if has_pages else None,
        )


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for rows that are expensive to parse.

    Markup compresses well, so even a few files can take a long time to parse. A DataFrame that
    already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a directory, oldest first.

    Each micro-batch reads all new files unless limited by ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a plain path only for a directory; a glob can also match a file.
    parent, name = posixpath.split(files.literal(path.rstrip("/")))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
