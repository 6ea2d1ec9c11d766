"""The scorer interface and an adapter for plain Python functions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from presstone.operators.calls import Service, call_service


class Scorer(ABC):
    """Generates replies for a DataFrame of prompts. The jobs parse, limit and store the replies.

    A job splits its prompts into ``instalments`` batches and commits the replies of each batch
    before starting the next.
    """

    instalments = 1

    @abstractmethod
    def ask(self, prompts: DataFrame) -> DataFrame:
        """Replace the ``prompt`` column with ``reply`` and ``error`` columns.

        Expects one row per ``link``. Each row is returned once, with its other columns unchanged.
        """


@dataclass(frozen=True)
class FunctionScorer(Scorer):
    """Calls a function on each prompt to get its reply. An exception fails only that row.

    Concurrency is capped at ``tasks * threads`` calls to stay within a service's limits. The
    default is one task per core: service calls are slow, and Spark would otherwise size the
    partitions by their small input size. For paid services, increase ``instalments`` so that a
    failed job repeats at most one batch of calls.
    """

    function: Service
    tasks: int | None = None
    threads: int = 1
    instalments: int = 1

    def ask(self, prompts: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or prompts.sparkSession.sparkContext.defaultParallelism
        )
        return (
            prompts.repartition(num_partitions, "link")
            .withColumn(
                "call", call_service(self.function, col("prompt"), self.threads)
            )
            .withColumns({"reply": col("call.answer"), "error": col("call.error")})
            .drop("prompt", "call")
        )


def as_scorer(scorer: Scorer | Service) -> Scorer:
    """Wrap a prompt-to-reply function in a ``FunctionScorer``; return a ``Scorer`` unchanged."""
    return scorer if isinstance(scorer, Scorer) else FunctionScorer(scorer)
