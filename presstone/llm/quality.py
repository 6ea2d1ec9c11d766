"""Score document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, exp, expr

from presstone.llm import kneser_ney
from presstone.llm.corpus import stage_for_join, row_key
from presstone.operators.joins import salted_join
from presstone.sources.scratch import stage

# Quantize log perplexity to this many steps per nat, so the exact quantile has few distinct values.
_STEPS_PER_NAT = 1_000


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` has at least one label with a ``quality`` of 1."""
    trusted_ids_df = labels.filter(col("quality") == 1).select("doc_id").distinct()
    return documents.join(stage_for_join(trusted_ids_df), "doc_id", "semi")


def score_quality(
    documents: DataFrame, model: kneser_ney.TrigramModel, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and a ``keep`` flag for each row.

    The threshold is the given perplexity quantile per language, rounded up by at most 0.1%. Rows at
    or below it are kept, so ties get the same result. A null language forms its own group, and
    duplicate rows each count. Null or blank text is scored on its end-of-text token alone.
    """
    keyed_df = stage(documents.select("doc_id", "lang", row_key().alias("key")))
    quantized_log_perplexity = ceil(col("log_perplexity") * _STEPS_PER_NAT)
    perplexities_df = kneser_ney.compute_log_perplexities(documents, model)
    scored_df = stage(
        salted_join(keyed_df, perplexities_df, "key").withColumn(
            "step", quantized_log_perplexity
        )
    )
    threshold = expr(f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY step)")
    thresholds_df = stage_for_join(
        scored_df.groupBy(col("lang").alias("limited")).agg(threshold.alias("limit"))
    )
    return scored_df.join(thresholds_df, col("lang").eqNullSafe(col("limited"))).select(
        "doc_id",
        "lang",
        exp("log_perplexity").alias("perplexity"),
        exp(col("limit") / _STEPS_PER_NAT).alias("threshold"),
        (col("step") <= col("limit")).alias("keep"),
    )
