"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexwake.scaling.frames import cached
from lexwake.sources.store import TableStore
from lexwake.streaming.changed_files import check_files_unchanged


def start_incremental_query(
    stream_df: DataFrame,
    root: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(store, batch_df)`` with new or updated rows.

    The batch ID is committed atomically with the batch's changes. If the query stops between that
    commit and Spark's own, the replayed batch is detected and not applied again. Processed files
    are checked for modifications at startup and, if ``interval`` is set, in every batch.
    """
    store = TableStore(stream_df.sparkSession, root)
    checkpoint = f"{store.root}/checkpoint"
    check_files_unchanged(store.spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if interval:
            check_files_unchanged(store.spark, checkpoint)
        if store.has_batch(batch_id):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df), store.transaction(batch_id):
            apply_batch(store, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
