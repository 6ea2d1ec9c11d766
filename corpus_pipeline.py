"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves its input schema. See the underlying operators for how each
stage handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from presstone.llm.corpus import read_table
from presstone.llm.decontamination import drop_contaminated
from presstone.llm.mixing import assign_cyclic_weights, mix_sources
from presstone.llm.near_duplicates import drop_near_duplicates
from presstone.llm.packing import pack_documents
from presstone.llm.queries import SOURCE_WEIGHTS
from presstone.llm.tokens import Vocabulary
from presstone.llm.toxicity import fit_toxicity
from presstone.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents, if any exist."""
    model = fit_toxicity(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Null counts as a source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into packed sequences. Null text counts as empty."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        df = stage(stage_fn(spark, df, sf_dir))
    return df
