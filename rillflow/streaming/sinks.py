"""Idempotent micro-batch sinks and keyed result tables on files.

A keyed result table is a folder with one sub-folder per micro-batch (``batch_id=N``) holding the
rows that batch upserted, with a ``_deleted`` flag for removals. Re-running a batch after a failure
overwrites its own sub-folder, so replays are harmless; reading the table keeps, per key, the row
of the latest batch and hides removals. :mod:`rillflow.streaming.keyed` merges the folders of tables
that live long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.session import join_path

DELETED = "_deleted"
BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), max_rows: int = 0) -> None:
    """Writes one micro-batch into its own sub-folder, replacing what a failed attempt left there.

    With ``max_rows``, a file is closed when it holds that many rows.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(join_path(path, f"{BATCH}={batch_id}"))


def count_load(load: Callable[[DataFrame], None], rows: DataFrame, received: int, path: str, batch_id: int) -> None:
    """Runs ``load(rows)`` and keeps the micro-batch's numbers of ``received``, ``written`` and ``failed`` rows under ``path``,
    also when it fails. A replay that succeeds replaces them."""
    written, seen = 0, Observation()
    try:
        load(rows.observe(seen, F.count(F.lit(1)).alias("n")))
        written = seen.get["n"]
    finally:
        counts = rows.sparkSession.createDataFrame([(received, written, received - written)], "received BIGINT, written BIGINT, failed BIGINT")
        write_batch(counts, path, batch_id)


def file_names(spark: SparkSession, pattern: str, parent: bool = False) -> list[str]:
    """Names of the files and folders that match ``pattern``, or of the folders that they are in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [(status.getPath().getParent() if parent else status.getPath()).getName() for status in found or []]


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the micro-batches written under ``path``."""
    return [int(name.split("=")[1]) for name in file_names(spark, join_path(path, f"{BATCH}=*"))]


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether any micro-batch has been written under ``path``."""
    return bool(batch_ids(spark, path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(join_path(path, f"{BATCH}=*"))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                order: Sequence[str] = (BATCH,), before_batch: int | None = None) -> DataFrame:
    """Live rows of a keyed result table: per key the row with the greatest ``order`` (by default
    the latest micro-batch), removals hidden. ``before_batch`` reads the table as it was before
    that micro-batch."""
    df = read_batches(spark, path)
    if before_batch is not None:
        df = df.where(F.col(BATCH) < before_batch)
    others = [c for c in columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others, DELETED), rank).alias("__r"))
    live = latest.where(~F.coalesce(F.col(f"__r.{DELETED}"), F.lit(False)))
    return live.select(*[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in columns])


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Changes settings of the session for a while. A stream keeps those that it was started with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def partitions_of_input(batch: DataFrame) -> Iterator[None]:
    """For a while, shuffles in the session of a micro-batch have at least as many partitions as the batch was read in.

    A stream's plans are not adapted while they run, so with a fixed number each task's share would grow with the batch.
    """
    spark, shuffles = batch.sparkSession, "spark.sql.shuffle.partitions"
    with session_settings(spark, {shuffles: str(max(int(spark.conf.get(shuffles)), batch.rdd.getNumPartitions()))}):
        yield


def run_stream(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", path: str | None = None, fmt: str = "parquet",
               partition_by: Sequence[str] = (), options: dict | None = None, every: str | None = None,
               settings: dict[str, str] | None = None) -> StreamingQuery:
    """Runs a streaming query over everything available now, then stops; with ``every`` (for example
    ``"2 seconds"``) it takes up new input at that interval until it is stopped.

    Either ``sink`` (a ``foreachBatch`` function) or a file ``path`` receives the output. The same
    call resumes from ``checkpoint`` after a stop, without losing or repeating input. ``settings`` are
    session settings for this stream alone.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    with session_settings(stream.sparkSession, settings or {}):
        query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_live(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               every: str = "2 seconds", output_mode: str = "append") -> StreamingQuery:
    """Starts a long-running query that hands a micro-batch to ``sink`` every ``every`` (the flush
    interval of the database and analytics sinks); stop it with ``query.stop()``, resume it by
    starting again on the same ``checkpoint``."""
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(processingTime=every).start())
