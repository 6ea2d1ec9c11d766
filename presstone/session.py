"""Default Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution sizes shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run generates more classes than the default codegen cache holds, and streams reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves the master, memory and checkpoint directory to the cluster."""
    return SparkSession.builder.appName("presstone").config(map=SPARK_CONF)
