"""Parquet tables with atomic, idempotent writes.

Plain Parquet does not support merges, and a job that fails during an overwrite leaves a partial
table. Each write therefore goes to a new directory, and a small commit file then lists the paths
that make up the table. Data files are never modified or deleted. A table supports one writer at a
time and any number of readers.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from presstone.operators.joins import null_safe_join
from presstone.sources import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table while a write is in progress."""


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


class Table:
    """A versioned Parquet table with a declared schema, created on first write.

    ``append``, ``replace`` and ``upsert`` return the written rows, read back from storage. Each
    takes an optional ``load_id`` as an idempotency key: if a write with that ID is already
    committed, nothing is computed or written, and the rows of that write are returned. This makes
    it safe to retry a failed job or replay a micro-batch.

    With ``cluster_by``, every write is range-partitioned by those columns. Updates mostly affect
    recent articles, so an upsert into a table clustered by time touches only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.cluster_by = cluster_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit() is not None

    def version(self) -> int:
        """Return the number of committed writes."""
        commit = self._commit()
        return commit["version"] if commit else 0

    def loaded(self, load_id: str | None) -> DataFrame | None:
        """Return the rows written by ``load_id``, or None if that load is not committed."""
        commit = None if load_id is None else self._commit(load_id)
        return self._scan([commit["written"]]) if commit else None

    def rows_loaded(self, load_id: str | None = None) -> int:
        """Return the row count of a write (default: the latest) without running a Spark job."""
        return (self._commit(load_id) or {}).get("rows", 0)

    def paths(self) -> list[str]:
        """Return the Parquet files and directories in the current snapshot."""
        commit = self._commit()
        return commit["paths"] if commit else []

    def written_folders(self) -> list[str]:
        """List all data directories, including those of superseded and uncommitted writes."""
        return files.list_directory(self.spark, f"{self.root}/data")

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes; empty if the table is missing."""
        return self._scan(self.paths())

    def require(self) -> DataFrame:
        """Like ``read``, but raise if the table is missing so a wrong path is not read as empty."""
        if (commit := self._commit()) is None:
            raise MissingTableError(f"There is no table at {self.root}.")
        return self._scan(commit["paths"])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows with the given keys, reading non-key columns only from matching files."""
        candidates_df = self._scan(_find_files_with_keys(self.read(), keys_df))
        return null_safe_join(candidates_df, keys_df, keys_df.columns, "left_semi")

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append rows without modifying existing data."""
        return self._load(
            df, load_id, retain=lambda existing_paths, written_df: existing_paths
        )

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table. ``df`` may be derived from its current contents."""
        return self._load(df, load_id, retain=lambda existing_paths, written_df: [])

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str | None = None,
        covering: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``keys``: replace matching rows, insert new ones and keep the rest.

        Keys must be unique in ``df``, and matching is null-safe. ``covering`` may list additional
        keys whose existing rows are deleted. Only files that contain an affected key are
        rewritten; the other files are scanned for their key columns only.
        """

        def get_retained_paths(
            existing_paths: list[str], written_df: DataFrame
        ) -> list[str]:
            delete_keys_df = written_df.select(*keys)
            if covering is not None:
                delete_keys_df = delete_keys_df.unionByName(covering.select(*keys))
            return (
                self._without(existing_paths, delete_keys_df) if existing_paths else []
            )

        return self._load(df, load_id, get_retained_paths)

    def compact(self, *cluster_by: str) -> None:
        """Rewrite the table into evenly sized files.

        ``cluster_by`` applies only if the table has no clustering columns of its own.
        """
        df = self.require()
        if not self.cluster_by:
            df = (
                df.repartitionByRange(*cluster_by)
                if cluster_by
                else df.hint("rebalance")
            )
        self.replace(df)

    def point_at(self, *paths: str) -> None:
        """Register existing Parquet files or directories as the table's data, without copying."""
        self._publish(
            self._commit(), [files.qualify_path(self.spark, path) for path in paths]
        )

    def share_rows_of(self, other: "Table") -> None:
        """Replace the table's contents with a shallow clone of another table's current snapshot."""
        self._publish(self._commit(), other.paths())

    def _load(
        self,
        df: DataFrame,
        load_id: str | None,
        retain: Callable[[list[str], DataFrame], list[str]],
    ) -> DataFrame:
        if (committed_df := self.loaded(load_id)) is not None:
            return committed_df
        base_commit = self._commit()
        data_dir, row_count = self._write(df)
        written_df = self._scan([data_dir])
        retained_paths = retain(base_commit["paths"] if base_commit else [], written_df)
        self._publish(
            base_commit, [*retained_paths, data_dir], data_dir, load_id, row_count
        )
        return written_df

    def _without(self, paths: list[str], keys_df: DataFrame) -> list[str]:
        """Rewrite the affected files without rows matching ``keys_df`` and return updated paths."""
        existing_df = self._scan(paths)
        affected_files = _find_files_with_keys(existing_df, keys_df)
        if not affected_files:
            return paths
        retained_df = null_safe_join(
            self._scan(affected_files), keys_df, keys_df.columns, "left_anti"
        )
        # List files only for affected directories; an unaffected directory stays a single path.
        affected_dirs = {
            path
            for path in paths
            if any(file.startswith(f"{path}/") for file in affected_files)
        }
        unaffected_paths = (
            {*paths, *files.list_input_files(self._scan(sorted(affected_dirs)))}
            - affected_dirs
            - {*affected_files}
        )
        return [*sorted(unaffected_paths), self._write(retained_df)[0]]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(files.literal, paths))
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new data directory and return its path and row count."""
        data_dir = files.qualify_path(
            self.spark, f"{self.root}/data/{uuid.uuid4().hex}"
        )
        df = df.select(*self.schema.names).to(self.schema)
        observation = Observation()
        if self.cluster_by:
            df = df.repartitionByRange(*self.cluster_by)
        df.observe(observation, count(lit(1)).alias("rows")).write.parquet(data_dir)
        return data_dir, observation.get["rows"]

    def _commit(self, load_id: str | None = None) -> dict | None:
        """Read the commit for ``load_id`` (default: the latest), or return None if not found."""
        pattern = "*.json" if load_id is None else f"*-{_hash_load_id(load_id)}.json"
        path = files.find_last_match(self.spark, f"{self.root}/commits", pattern)
        if path is None and files.find_last_match(
            self.spark, self.root, "{*.parquet,*=*}"
        ):
            raise ValueError(
                f"{self.root} holds plain Parquet files; use point_at to adopt them."
            )
        return files.read_json(self.spark, path) if path else None

    def _publish(
        self,
        base_commit: dict | None,
        paths: list[str],
        data_dir: str | None = None,
        load_id: str | None = None,
        row_count: int = 0,
    ) -> None:
        if self._commit() != base_commit:
            raise ConcurrentWriteError(self.root)
        version = base_commit["version"] + 1 if base_commit else 1
        suffix = "" if load_id is None else f"-{_hash_load_id(load_id)}"
        commit = dict(
            version=version,
            paths=paths,
            written=data_dir,
            load_id=load_id,
            rows=row_count,
        )
        files.create_json(
            self.spark, f"{self.root}/commits/{version:010d}{suffix}.json", commit
        )


def _find_files_with_keys(df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the input files of ``df`` that contain any of the keys. Only paths are collected."""
    file_keys_df = df.select(
        *keys_df.columns, col("_metadata.file_path").alias("_file")
    )
    files_df = (
        null_safe_join(file_keys_df, keys_df, keys_df.columns, "left_semi")
        .select("_file")
        .distinct()
    )
    return sorted(files.uri_to_path(uri) for (uri,) in files_df.collect())


def _hash_load_id(load_id: str) -> str:
    return hashlib.sha256(load_id.encode()).hexdigest()
