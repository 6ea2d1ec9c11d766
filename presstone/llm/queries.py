"""Queries that run the corpus operators with standard settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from presstone.llm import kneser_ney
from presstone.llm.corpus import read_table
from presstone.llm.decontamination import measure_contamination
from presstone.llm.language import detect_languages
from presstone.llm.mixing import assign_cyclic_weights, plan_mix
from presstone.llm.near_duplicates import jaccard_join
from presstone.llm.packing import pack_documents
from presstone.llm.quality import score_quality, filter_trusted_documents
from presstone.llm.search import quantize, top_k
from presstone.llm.sharding import assign_shards
from presstone.llm.tokens import Vocabulary
from presstone.llm.toxicity import fit_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def assign_fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` to a deterministic fold for train/holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on all trusted documents."""
    documents = read_table(spark, sf_dir, "documents")
    trusted_df = filter_trusted_documents(
        documents, read_table(spark, sf_dir, "labels")
    )
    return score_quality(documents, kneser_ney.train(trusted_df))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), Vocabulary.load())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def similarity_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, sf_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training.

    ``predicted`` compares the score with 0.5; ``rejected`` uses the per-language threshold.
    """
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.judge(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a hash of the matched item ids."""
    contamination_df = measure_contamination(
        *(read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    is_held_out = assign_fold(3) == 1
    training_label = when(~is_held_out, col("lang"))
    return detect_languages(
        read_table(spark, sf_dir, "documents"), training_label
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size.

    Boundaries are recomputed whenever the shard count changes, so ``grown_shard`` is always null.
    """
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
