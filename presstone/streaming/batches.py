"""foreachBatch helpers for exactly-once writes to warehouse tables."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from presstone import schemas
from presstone.sources.scratch import scratch_scope
from presstone.sources.warehouse import Warehouse


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and a load ID to ``process_batch``.

    On restart, Spark replays the in-flight batch with the same load ID, so tables that already
    committed it skip the write. Scratch files are cleaned up after each batch.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it only changes when batch IDs are reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(batch_df, f"{name}/{query_id}/{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )


def start_paired_foreach_batch(
    warehouse: Warehouse,
    name: str,
    sightings: DataFrame,
    scores: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on the sighting and score streams with a single checkpoint."""
    combined_df = sightings.withColumn("is_score", lit(False)).unionByName(
        scores.withColumn("is_score", lit(True)), allowMissingColumns=True
    )

    def split_batch(batch_df: DataFrame, load_id: str) -> None:
        new_sightings = batch_df.filter(~col("is_score")).select(*sightings.columns)
        process_batch(
            new_sightings,
            batch_df.filter("is_score").select(*schemas.SCORES.names),
            load_id,
        )

    return start_foreach_batch(warehouse, name, combined_df, split_batch, interval)


def register_idle_callback(
    spark: SparkSession, query: StreamingQuery, callback: Callable[[], object]
) -> None:
    """Run ``callback`` in a separate thread on each idle event from the query's current run.

    Spark emits these every ``spark.sql.streaming.noDataProgressEventInterval`` (10s by default).
    """
    run_id = str(query.runId)

    class IdleListener(StreamingQueryListener):
        def onQueryStarted(self, event) -> None:
            pass

        def onQueryProgress(self, event) -> None:
            pass

        def onQueryIdle(self, event) -> None:
            if str(event.runId) == run_id:
                # Running on the listener thread would block the events the callback waits for.
                threading.Thread(target=callback).start()

        def onQueryTerminated(self, event) -> None:
            if str(event.runId) == run_id:
                spark.streams.removeListener(self)

    spark.streams.addListener(IdleListener())
