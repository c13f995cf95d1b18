"""The resumable jump-alert job: sensor text lines from a topic to alert messages.

Alerts must equal those of the batch operator, which walks each sensor in ``(ts, reading_id)`` order,
while lines arrive in any order. The job keeps them exact with :mod:`rillflow.streaming.recompute`:
each micro-batch lands its readings beside the checkpoint, recomputes the alerts of the sensors it
touched, and publishes upserts and retractions to a keyed alert topic, so a stop and restart resumes
without losing or repeating alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import render
from rillflow.operators.sensors import jump_alert
from rillflow.streaming import recompute

ALERT_COLUMNS = ["reading_id", "id", "ts", "vc", "prev_vc", "diff"]
ALERT_TEMPLATE = "sensor {id} jumped by {diff} at {ts} (from {prev_vc} to {vc})"
_INTEGER = "^[+-]?[0-9]+$"


def parse_lines(msgs: DataFrame) -> DataFrame:
    """``id,ts,vc`` text lines keyed by reading id; lines whose ts or vc is not an integer are skipped."""
    parts = F.split(F.col("value"), ",", -1)
    ts, vc = F.element_at(parts, 2), F.element_at(parts, 3)
    ok = (F.size(parts) == 3) & ts.rlike(_INTEGER) & vc.rlike(_INTEGER)
    rows = msgs.where(ok).select(F.col("key").try_cast("bigint").alias("reading_id"),
                                 F.element_at(parts, 1).alias("id"), ts.try_cast("bigint").alias("ts"),
                                 vc.try_cast("int").alias("vc"))
    # Digits that overflow their column's type are not valid integers either.
    return rows.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())


def alert_messages(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Jump alerts with their published text."""
    return jump_alert(readings, threshold).withColumn("message", render(ALERT_TEMPLATE))


def alert_sink(out: str, threshold: int = 10, lookback_ms: int = 86_400_000):
    """A jump alert depends only on the reading before it, so each batch rereads about a day before
    a sensor's earliest new reading (or the sensor's whole history when that day is empty)."""
    return recompute.recompute_sink(out, lambda rows: alert_messages(rows, threshold), ["id"],
                                    ["reading_id"], ["reading_id"], lookback=lookback_ms, needs_previous=True)


def read_alerts(spark, out: str) -> DataFrame:
    return recompute.read_result(spark, out, ["reading_id"], ALERT_COLUMNS)
