"""Run streaming queries that write to a table store.

Arbitrarily late rows are accepted, so there is no watermark, and without one Spark's state store would grow unbounded
on the executors. The stored tables hold the state instead, and each batch reads only the part it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.tabulation import create_local_table
from tillworks.sources.catalog import TableStream
from tillworks.streaming.store import TableStore

BatchHandler = Callable[[TableStore, DataFrame], None]


def start(
    stream: TableStream, folder: str, handler: BatchHandler, **trigger
) -> StreamingQuery:
    """Apply every micro-batch to the store in ``folder`` exactly once. ``trigger`` is passed to ``DataStreamWriter``.

    On restart, Spark may replay the last batch with the same batch ID. The store skips it if it was already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, folder)
        store.apply_once(
            f"batch-{batch_id}", lambda _: handler(store, stream.checked(batch))
        )

    writer = stream.rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def process_available_batches(
    stream: TableStream, folder: str, handler: BatchHandler
) -> TableStore:
    """Process all data that has arrived since the last run, then stop and return the store."""
    start(stream, folder, handler, availableNow=True).awaitTermination()
    store = TableStore(stream.rows.sparkSession, folder)
    if not store.version:
        # No data has arrived yet. Commit an empty batch so that the tables exist and can be read.
        empty_batch = stream.checked(
            create_local_table(store.spark, [], stream.rows.schema)
        )
        store.apply_once("empty", lambda _: handler(store, empty_batch))
    return store
