"""Default initial state and reference timestamps for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presstone.functions.times import timestamp_literal
from presstone.sources.inputs import InputTables
from presstone.sources.warehouse import Warehouse

# Splits the historical data into existing and incoming rows for the incremental jobs.
CUTOFF = datetime(2026, 2, 1)

# End of the historical data.
HISTORY_CLOCK = datetime(2026, 2, 12)

# Timestamp of the run that loads the landed payloads.
RUN_CLOCK = datetime(2026, 2, 19)


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw articles from the input directory."""
    return InputTables(spark, data_dir).read("raw_articles")


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw articles and the scores from the input directory."""
    return read_sightings(spark, data_dir), InputTables(spark, data_dir).read(
        "article_scores"
    )


def warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw and score tables reference the inputs (zero-copy)."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.point_at(inputs.path("raw_articles"))
    warehouse.scores.point_at(inputs.path("article_scores"))
    return warehouse


def split_at(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before the cutoff and rows at or after it."""
    return df.filter(col(time_column) < timestamp_literal(cutoff)), df.filter(
        col(time_column) >= timestamp_literal(cutoff)
    )
