"""Staging of intermediate results in shared storage, where they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from presstone.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    scratch_dir = f"{_get_shared_dir(spark)}/presstone-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage and read it back.

    This truncates the lineage and enables column pruning downstream. It also gives the optimizer
    the actual data size, so the result is broadcast in a join only if it is small.
    """
    if (scope := _scope.get()) is not None:
        return scope.enter_context(staged(rows))
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all data that ``stage`` wrote within the block.

    Use this for repeated work that persists its results to tables, such as a streaming micro-batch.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def stage_and_release(rows: DataFrame) -> DataFrame:
    """Like ``stage``, but delete the upstream shuffle files immediately.

    Otherwise they remain until garbage collection and accumulate across consecutive large steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the staged data when the block exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "stage")
    try:
        yield _materialize_to_parquet(rows, scratch_dir)
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(rows.sparkSession, scratch_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _materialize_to_parquet(rows: DataFrame, empty_dir: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(empty_dir))


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="presstone-")
