"""Per-row calls to an external service from Spark tasks."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

Service = Callable[[str], str | None]

# Responses such as web pages are much larger than their requests, so yield them in small batches.
_RESPONSES_PER_BATCH = 256


def call_service(service: Service, request: Column, threads: int = 1) -> Column:
    """Call ``service`` for each row and return a struct with its ``answer`` or raised ``error``.

    A failed call affects only its own row. Each task makes up to ``threads`` concurrent calls. The
    UDF is marked non-deterministic so the optimiser never duplicates it, but every action still
    re-evaluates it: write the result before reusing it.
    """

    def try_call(payload: str) -> tuple[str | None, str | None]:
        try:
            response = service(payload)
            return (None if response is None else _sanitize_text(response)), None
        except Exception as error:
            return None, _sanitize_text(f"{type(error).__name__}: {error}")

    def process_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads) as pool:
            map_fn = map if threads == 1 else pool.map
            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    results = map_fn(
                        try_call, batch.iloc[start : start + _RESPONSES_PER_BATCH]
                    )
                    yield pd.DataFrame(
                        results, columns=["answer", "error"], dtype=object
                    )

    return pandas_udf(
        process_batches, "answer STRING, error STRING"
    ).asNondeterministic()(request)


def _sanitize_text(value: object) -> str:
    """Convert to a string, replacing lone surrogates that cannot be stored and would fail the task."""
    return str(value).encode(errors="replace").decode()
