"""Mix the sources of a corpus to target weights using balanced sampling.

If a source's target is 2.3 times its size, each of its documents is included twice, and a third
time with probability 0.3. The cube method samples that last copy so that the source's word and
document counts both match their expected values in each sample, not just on average.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from presstone.llm import cube
from presstone.llm.corpus import stage_for_join
from presstone.operators.joins import salted_join
from presstone.operators.ordered import with_running_total
from presstone.sources.scratch import stage

_WORD = r"[^\x20\x09-\x0D]+"
_UNIT_KEY = ["stratum", "unit"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_repeats`` times its source's size, and the excess is redistributed among the
    other sources. A task samples from at most roughly ``block_units`` documents at once.
    """

    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_units: int = 2_000

    def __post_init__(self) -> None:
        if self.block_units < 4:
            raise ValueError(
                "A block needs room for the units left over by two others."
            )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = stage(documents.select("source").distinct()).withColumn("line", lit(0))
    order = [col("source").isNull(), "source"]
    index = col("running_total") - 1
    weight = lit([float(weight) for weight in cycle])[(index % len(cycle)).cast("int")]
    ranked = with_running_total(sources, ["line"], order, lit(1))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row to include, given a ``weight`` for each ``source``.

    Returns ``doc_id``, ``size`` in words split on ASCII whitespace, its source's ``source_size``
    and ``target``, the sampled word count as ``taken``, and ``copies``. A source deviates from its
    target by at most half of its largest document. The result depends only on the rows and the
    seed, not on row order or partitioning.

    A null text has no words, and a null source is treated like any other. Sources without a
    positive weight are not sampled, and duplicate weights are summed. Rows of a source that share
    an id, or have no id and share a text, are sampled as one document.
    """
    sizes = _compute_sizes(documents)
    targets = _compute_targets(sizes, weights, config)
    copies = _sample_copy_counts(sizes, targets, config).withColumnRenamed(
        "stratum", "drawn_in"
    )
    joined = salted_join(sizes, copies, "unit").filter(
        col("stratum") == col("drawn_in")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return joined.join(targets, "stratum").select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row, with all its columns, as many times as ``plan_mix`` specifies."""
    sizes = _compute_sizes(documents)
    copies = _sample_copy_counts(
        sizes, _compute_targets(sizes, weights, config), config
    )
    keyed = documents.select(*_unit_keys(), struct("*").alias("row"))
    sampled = keyed.join(stage_for_join(copies.filter(col("copies") > 0)), _UNIT_KEY)
    return sampled.select(inline(array_repeat("row", col("copies"))))


def _stratum_key() -> Column:
    return xxhash64(col("source").isNull(), "source").alias("stratum")


def _unit_keys() -> list[Column]:
    text_if_null_id = when(col("doc_id").isNull(), col("text"))
    return [_stratum_key(), xxhash64("source", "doc_id", text_if_null_id).alias("unit")]


def _compute_sizes(documents: DataFrame) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD)).cast("long")
    return stage(documents.select("doc_id", *_unit_keys(), word_count.alias("size")))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each stratum's ``source_size``, ``source_rows`` and ``target``."""
    positive_weights = weights.filter(col("weight") > 0).groupBy(_stratum_key())
    sources = stage(
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(
            positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "stratum",
            "left",
        )
        .fillna(0.0, "weight")
    )
    cap = (col("source_size") * config.max_repeats).cast("double")
    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(col("weight") * words_per_weight, cap).alias("target")
    return stage_for_join(
        sources.select("stratum", "source_size", "source_rows", target)
    )


def _sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample the number of ``copies`` of each unit.

    The cube method's flight phase runs on blocks of a source, leaving at most two undecided units
    per block. These are regrouped into fewer blocks each round, and the final block of each source
    also runs the landing phase.
    """
    rate = zeroifnull(try_divide("target", "source_size"))
    pending = (
        sizes.groupBy(_UNIT_KEY)
        .agg(F.sum("size").alias("words"), count("*").alias("rows"))
        .join(targets, "stratum")
        .withColumns({"certain": floor(rate), "chance": rate - floor(rate)})
        .drop("source_size", "target")
    )
    max_source_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    is_decided = col("chance").isin(0.0, 1.0)
    decided, rows_per_block = [], config.block_units
    while True:
        block_id = pmod("unit", ceil(col("source_rows") / rows_per_block))
        blocks = pending.withColumn("block", block_id)
        sampler = _make_block_sampler([config.seed, len(decided)], rows_per_block)
        sampled = stage(
            blocks.groupBy("stratum", "block").applyInArrow(sampler, blocks.schema)
        )
        decided.append(sampled.filter(is_decided))
        if rows_per_block >= max_source_rows:
            copies = (col("certain") + col("chance")).cast("int").alias("copies")
            return functools.reduce(DataFrame.union, decided).select(*_UNIT_KEY, copies)
        pending = sampled.filter(~is_decided)
        rows_per_block = rows_per_block * (config.block_units // 2)


def _make_block_sampler(
    seed: list[int], rows_per_block: int
) -> Callable[[pa.Table], pa.Table]:
    def sample_block(block: pa.Table) -> pa.Table:
        # Sort for determinism, and because adjacent units of similar size balance each other best.
        block = block.sort_by([("words", "descending"), ("unit", "ascending")])
        balancing_vars = np.column_stack(
            [block["words"].to_numpy(), block["rows"].to_numpy()]
        )
        rng = np.random.default_rng([*seed, block["unit"][0].as_py() % 2**64])
        is_last = block["source_rows"][0].as_py() <= rows_per_block
        probs = (cube.draw if is_last else cube.fly)(
            block["chance"].to_numpy(), balancing_vars, rng
        )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", [probs]
        )

    return sample_block
