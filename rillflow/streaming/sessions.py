"""Sessions over a whole stream, kept as spans of activity in short stretches of time.

Each stretch keeps the spans of its own readings, so stretches are updated in parallel and a late reading only
rewrites its own, where it may join two spans. Spans that go on over the edge of a stretch are put
together when sessions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.time import epoch_to_instant
from rillflow.operators.windows import DAY_MS, merged_spans, session_starts
from rillflow.session import join_path
from rillflow.streaming.keyed import KeyedTable
from rillflow.streaming.sinks import DELETED

STRETCH_MS = 60_000  # has at most as many different times, whatever the number of readings


def span_table(out: str) -> KeyedTable:
    return KeyedTable(join_path(out, "spans"), "stretch BIGINT, first BIGINT, last BIGINT, total BIGINT", keys=["stretch", "first"],
                      lookup=["stretch"])


def span_sink(out: str, gap_ms: int, ts: str = "ts", value: str = "vc"):
    """``foreachBatch`` writer that adds readings to the spans of their stretches."""
    spans = span_table(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        times = batch.groupBy(F.col(ts).alias("first")).agg(F.sum(value).cast("bigint").alias("total"))
        new = times.select(F.floor(F.col("first") / STRETCH_MS).alias("stretch"), "first", F.col("first").alias("last"), "total").persist()
        before = spans.read(batch.sparkSession, batch_id, only=new.select("stretch").distinct())
        now = merged_spans(before.unionByName(new), ["stretch"], gap_ms).select("stretch", "first", "last", "total")
        gone = before.join(now, ["stretch", "first"], "left_anti")  # joined with an earlier span
        spans.write(now.withColumn(DELETED, F.lit(False)).unionByName(gone.withColumn(DELETED, F.lit(True))), batch_id)
        new.unpersist()
    return sink


def read_sessions(spark: SparkSession, out: str, gap_ms: int) -> DataFrame:
    """All sessions so far: ``window_start``, ``window_end`` (``gap_ms`` after the last reading) and ``total``."""
    spans = session_starts(span_table(out).read(spark), [], "first", ["first"], gap_ms, DAY_MS, "start", end="last")
    sessions = spans.groupBy("start").agg(F.max("last").alias("last"), F.sum("total").alias("total"))
    return sessions.select(epoch_to_instant("start").alias("window_start"), epoch_to_instant(F.col("last") + gap_ms).alias("window_end"), "total")
