"""Reader for an archive of RSS files with one directory per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, url_decode

from presstone.sources import files


def read_feed_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each UTF-8 file into one row with its ``path``, ``source`` and full text (``payload``).

    The source comes from the parent directory name, such as ``bbc`` or ``source=bbc``. Files are
    read whole rather than item by item, so a malformed file is detected before any of its items
    are used.
    """
    path = col("_metadata.file_path")
    encoded_dir_name = regexp_extract(path, "/([^/]*)/[^/]*$", 1)
    dir_name = url_decode(regexp_replace(encoded_dir_name, r"\+", "%2B"))
    text_df = spark.read.text(
        files.literal(archive_dir), wholetext=True, recursiveFileLookup=True
    )
    return text_df.select(
        path.alias("path"),
        regexp_replace(dir_name, "^source=", "").alias("source"),
        col("value").alias("payload"),
    )
