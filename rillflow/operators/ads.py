"""Ad-click metrics: running counts per province and ad, per-click trace and hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import running_count

GROUP = ["province", "ad_id"]


def ad_click_count(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(province, ad_id)``; identical rows each count and a null province is a group.

    Works unchanged on a streaming DataFrame (update or complete output mode). The aggregation is
    partial-then-final, so a hot ``(province, ad_id)`` is pre-counted on every mapper before the
    shuffle.
    """
    return clicks.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("clicks"))


def ad_click_trace(clicks: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """For every click, the running click count of its ``(province, ad_id)`` after that click.

    Clicks of a group are ordered by ``(ts, user_id, city)``; identical rows take consecutive
    positions. The count is computed chunk-wise (``chunk_seconds`` of event time per chunk) so a group
    holding a large share of all clicks is not numbered by a single task.
    """
    chunked = clicks.select("province", "ad_id", "user_id", "city", "ts",
                            F.floor(F.col("ts") / chunk_seconds).alias("__chunk"))
    traced = running_count(chunked, GROUP, "__chunk", [F.col("ts"), F.col("user_id"), F.col("city")],
                           "clicks")
    return traced.select("province", "ad_id", "user_id", "city", "ts", "clicks")


def ad_click_hourly(clicks: DataFrame, size: str = "1 hour") -> DataFrame:
    """Clicks per epoch-aligned tumbling event-time window, province and ad (``ts`` in epoch s)."""
    timed = clicks.select("province", "ad_id", F.timestamp_seconds("ts").alias("event_ts"))
    agg = timed.groupBy(F.window("event_ts", size).alias("w"), *GROUP).agg(
        F.count(F.lit(1)).alias("clicks"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *GROUP, "clicks")
