"""A streaming sink that applies each micro-batch to a destination exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staylens.sources.scratch import scratch_scope
from staylens.sources.warehouse import Draft, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def create_publishing_writer(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that publishes one release per micro-batch.

    The caller sets a trigger and starts it. The batch id is committed atomically with the tables,
    so a batch that Spark replays after a restart is either reprocessed from the previous release
    or skipped as already committed. Each stream in a destination checkpoints under its own `name`.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch ids at 0, but under a new query id.
        query_id = warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        draft = warehouse.amend()
        last_batch_key = f"last batch of {query_id}"
        if batch_id <= draft.notes.get(last_batch_key, -1):
            return
        with scratch_scope():
            apply_batch(draft, batch_df)
        draft.notes[last_batch_key] = batch_id
        draft.publish()

    checkpoint_path = f"{warehouse.path}/checkpoints/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(publish_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
