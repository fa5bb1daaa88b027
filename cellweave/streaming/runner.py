"""Run streaming queries until the available input is processed, or indefinitely on a trigger interval."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cellweave.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1000


def build_upsert_writer(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate's updated rows into ``table`` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_version():
            table.upsert(batch_df, batch_id)
        else:
            # A replayed batch is already written, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def run_streams(
    folder: str, trigger_interval: str | None, **writers: DataStreamWriter
) -> None:
    """Start the writers, each resuming from its checkpoint under ``folder``, and await termination.

    Without ``trigger_interval``, the queries process the available files and terminate, which suits scheduled
    runs. With an interval such as ``"1 minute"``, they poll for new files until stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
