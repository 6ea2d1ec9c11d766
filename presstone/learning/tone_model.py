"""A local tone model trained on the stored scores to replace paid model calls."""

import logging
import math
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, sqrt, stddev_pop

from presstone.functions.scores import build_prompt, clamp_score
from presstone.functions.text import terms
from presstone.functions.times import timestamp_literal
from presstone.operators.scoring import to_excerpts, valid_scores
from presstone.operators.versions import ARTICLE_KEY, current_articles
from presstone.scorers import Scorer
from presstone.sources import files
from presstone.sources.literals import create_literal_df
from presstone.sources.scratch import stage

log = logging.getLogger(__name__)

# Words are hashed into this many features, so the model's size does not grow with the corpus.
NUM_FEATURES = 1 << 16


def with_features(prompts: DataFrame, size: int = NUM_FEATURES) -> DataFrame:
    """Replace the ``prompt`` column with ``features``, a binary vector of its hashed terms."""
    hashing_tf = HashingTF(
        inputCol="prompt", outputCol="features", numFeatures=size, binary=True
    )
    return hashing_tf.transform(
        prompts.withColumn("prompt", terms(col("prompt")))
    ).drop("prompt")


@dataclass(frozen=True)
class ToneModel(Scorer):
    """A bag-of-words linear model over prompts, usable as the scorer in any scoring job."""

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ToneModel":
        """Fit on ``features`` and ``stored_score``. With no rows, the model always predicts 0.

        Uses lasso regression because few words affect tone. The L1 penalty is the standard error
        of the mean score, so a word gets a nonzero weight only if its effect exceeds the noise.
        """
        count, stddev = train_df.agg(F.count("*"), stddev_pop("stored_score")).first()
        if count == 0:
            schema = "prompt STRING, stored_score DOUBLE"
            return cls.fit(
                with_features(
                    create_literal_df(train_df.sparkSession, [("", 0.0)], schema)
                )
            )
        lasso = LinearRegression(
            labelCol="stored_score",
            regParam=stddev / math.sqrt(count),
            elasticNetParam=1.0,
            solver="l-bfgs",
            tol=1e-3,
        )
        return cls(lasso.fit(train_df))

    @classmethod
    def load(cls, path: str) -> "ToneModel":
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.regression.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``predicted_score``, clamped to the valid range."""
        return (
            self.regression.transform(df)
            .withColumn("predicted_score", clamp_score(col("prediction")))
            .drop("features", "prediction")
        )

    def ask(self, prompts: DataFrame) -> DataFrame:
        return (
            self.predict(with_features(prompts, self.regression.numFeatures))
            .withColumn("reply", col("predicted_score").cast("string"))
            .withColumn("error", lit(None).cast("string"))
            .drop("predicted_score")
        )


@dataclass(frozen=True)
class Evaluation:
    """Held-out RMSE of the model and of a baseline that predicts the training mean."""

    training_rows: int
    held_out_rows: int
    model_error: float | None
    baseline_error: float | None


def train_tone_scorer(
    article_versions: DataFrame,
    scores: DataFrame,
    train_before: datetime,
    output_dir: str,
) -> tuple[DataFrame, Evaluation]:
    """Train on scored articles published before ``train_before`` and predict scores for the rest.

    The model is saved to ``<output_dir>/model`` and reloaded to make the predictions. Evaluation
    metrics are returned with the predictions and saved to ``<output_dir>/evaluation.json``.
    """
    articles = current_articles(to_excerpts(article_versions)).fillna(
        "", ["headline", "body"]
    )
    is_before_cutoff = col("published_at") < timestamp_literal(train_before)
    labelled_df = articles.join(valid_scores(scores), "link", "left").select(
        *ARTICLE_KEY,
        col("sentiment_score").alias("stored_score"),
        build_prompt(col("headline"), col("body")).alias("prompt"),
        (isnotnull("sentiment_score") & is_before_cutoff)
        .eqNullSafe(True)
        .alias("trains"),
    )
    features_df = stage(with_features(labelled_df))
    train_df = features_df.filter("trains")
    inference_df = features_df.filter(~col("trains")).drop("trains")
    ToneModel.fit(train_df).save(f"{output_dir}/model")
    predictions = ToneModel.load(f"{output_dir}/model").predict(inference_df)

    evaluation = _evaluate(train_df, predictions)
    files.create_json(
        features_df.sparkSession, f"{output_dir}/evaluation.json", asdict(evaluation)
    )
    log.info("Saved a tone model in %s: %s", output_dir, evaluation)
    return predictions, evaluation


def _evaluate(train_df: DataFrame, predictions: DataFrame) -> Evaluation:
    train_count, train_mean = train_df.agg(F.count("*"), avg("stored_score")).first()
    rmse_exprs = (
        sqrt(avg((col("stored_score") - prediction) ** 2))
        for prediction in (col("predicted_score"), lit(train_mean))
    )
    return Evaluation(
        train_count, *predictions.agg(F.count("stored_score"), *rmse_exprs).first()
    )
