"""Estimate the effect of headline terms on tone scores using ridge regression."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from presstone.functions.text import terms
from presstone.operators.joins import find_hot_keys, salted_join
from presstone.operators.scoring import valid_scores
from presstone.operators.versions import current_headlines
from presstone.sources.scratch import stage, staged

# The fit has converged once its loss is provably within this relative tolerance of the minimum.
_LOSS_TOLERANCE = 1e-3


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


def fit_term_weights(
    article_versions: DataFrame,
    scores: DataFrame,
    min_articles: int = 5,
    penalty: float = 10.0,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit a ``weight`` for each ``term`` found in at least ``min_articles`` scored headlines.

    A headline's score is predicted as the mean score plus the weights of its terms. The weights
    minimise the squared errors plus ``penalty`` times the squared weights, so each weight measures
    a term's effect after controlling for co-occurring terms.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    headlines = current_headlines(article_versions).filter(isnotnull("headline"))
    examples = stage(
        headlines.join(valid_scores(scores), "link").select(
            monotonically_increasing_id().alias("example"),
            terms(col("headline")).alias("terms"),
            "sentiment_score",
        )
    )
    mean_score = examples.agg(avg("sentiment_score")).first()[0]
    examples = examples.withColumn("label", col("sentiment_score") - lit(mean_score))
    vocabulary = stage(
        examples.select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("articles"), F.sum("label").alias("label_sum"))
        .filter(col("articles") >= min_articles)
    )
    weights = _solve_normal_equations(examples, vocabulary, penalty, max_iterations)
    return weights.select("term", "articles", "weight")


def _solve_normal_equations(
    examples: DataFrame, vocabulary: DataFrame, penalty: float, max_iterations: int
) -> DataFrame:
    """Solve the normal equations by conjugate gradient, storing each vector as a DataFrame column.

    Uses a diagonal (Jacobi) preconditioner. The stopping criterion bounds the optimality gap by the
    squared residual norm divided by the penalty. Only the latest state stays materialized.
    """
    occurrences = examples.select("example", explode("terms").alias("term"))
    hot_hashes = find_hot_keys(occurrences, "term")
    initial_loss = examples.agg(F.sum(col("label") ** 2)).first()[0]
    weight = col("weight")
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / (col("articles") + penalty)

    state = vocabulary.withColumns(
        {"weight": lit(0.0), "residual": col("label_sum"), "direction": lit(0.0)}
    )
    prev_norm = 1.0
    with ExitStack() as stack:
        for _ in range(max_iterations):
            norm, gap_bound, loss_reduction = state.agg(
                F.sum(residual * scaled_residual),
                F.sum(residual**2) / penalty,
                F.sum(weight * (col("label_sum") + residual)),
            ).first()
            if not norm or gap_bound <= _LOSS_TOLERANCE * (
                initial_loss - loss_reduction
            ):
                return stage(state)
            state = state.withColumn(
                "direction", scaled_residual + direction * (norm / prev_norm)
            )
            with stack.pop_all():
                state_with_curvature = _with_hessian_product(
                    state, occurrences, hot_hashes, penalty
                )
                state = stack.enter_context(staged(state_with_curvature))
            step_size = norm / state.agg(F.sum(direction * col("curvature"))).first()[0]
            state = state.withColumn("weight", weight + step_size * direction)
            state = state.withColumn(
                "residual", residual - step_size * col("curvature")
            )
            prev_norm = norm
    raise ConvergenceError(
        f"The word weights did not settle in {max_iterations} iterations."
    )


def _with_hessian_product(
    state: DataFrame, occurrences: DataFrame, hot_hashes: list[int], penalty: float
) -> DataFrame:
    """Add ``curvature``, the product of the normal equations' matrix and ``direction``."""
    gram_product = (
        salted_join(
            occurrences,
            state.select("term", "direction"),
            "term",
            hot_hashes=hot_hashes,
        )
        .withColumn("shift", F.sum("direction").over(Window.partitionBy("example")))
        .groupBy("term")
        .agg(F.sum("shift").alias("shift"))
    )
    curvature = col("shift") + penalty * col("direction")
    return (
        state.join(gram_product, "term")
        .withColumn("curvature", curvature)
        .drop("shift")
    )
