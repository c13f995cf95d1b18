"""Bulk loading into an analytics store in batches.

Rows build up in a stream; a processing-time trigger flushes what has arrived every ``every``
seconds, every task flushes whenever it has gathered ``max_rows`` rows, and stopping the query (or an
``availableNow`` run reaching the end) flushes the rest. A load that fails raises, so the batch is
replayed from the checkpoint rather than counted and dropped.

The default store is a columnar Parquet table with one folder per micro-batch, which a replay
replaces, and one file per flush. With a JDBC ``Database`` the rows are bulk-inserted ``max_rows`` per insert batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.sources import jdbc
from rillflow.streaming.sinks import read_batches, write_batch

MAX_ROWS = 200_000
EVERY_SECONDS = 5


def bulk_loader(table_path: str | None = None, db: jdbc.Database | None = None, table: str | None = None,
                max_rows: int = MAX_ROWS):
    """``foreachBatch`` function loading each micro-batch into the store."""
    def load(batch: DataFrame, batch_id: int) -> None:
        if db is not None:
            jdbc.append(batch, db, table, batch_size=max_rows)
        else:
            write_batch(batch, table_path, batch_id, max_rows=max_rows)
    return load


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path).drop("batch_id")
