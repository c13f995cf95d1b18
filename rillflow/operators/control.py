"""Control switch: label readings by the latest control signal at or before their time.

This is an as-of join without a key. Time is cut into buckets. A reading takes the latest control of
its own bucket at or before its time if there is one, else the carry-in: the latest control of any
earlier bucket, found over per-bucket summaries (one row per bucket). Controls are sparse, so most
buckets hold none; their readings only join the small carry-in table. Readings of buckets that do
hold controls are unioned with those controls and ordered by time (controls first on ties) in a
window per bucket. Nothing depends on the control stream being small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000
BUCKETS_PER_SPAN = 1440


def control_switch(readings: DataFrame, controls: DataFrame, bucket_ms: int = MINUTE_MS,
                   ts: str = "ts") -> DataFrame:
    """``(reading_id, mode)``: mode ``'1'`` / ``'0'`` for exact control values, ``'other'`` otherwise.

    The governing control is the one with the greatest ``(ts, ctl_id)`` among controls with
    ``ts <=`` the reading's ``ts``; no governing control also gives ``'other'``.
    """
    bucket = F.floor(F.col(ts) / bucket_ms)
    ctl = F.struct(F.col(ts).alias("ts"), F.col("ctl_id").alias("ctl_id"), F.col("value").alias("value"))
    r = readings.where(F.col(ts).isNotNull()).select("reading_id", ts, bucket.alias("__b"))
    c = controls.where(F.col(ts).isNotNull()).select(bucket.alias("__b"), ctl.alias("__ctl"))

    rows = r.select("__b", F.col(ts).alias("__t"), F.lit(1).alias("__kind"), F.lit(None).cast("bigint").alias("__cid"),
                    "reading_id", F.lit(None).cast(c.schema["__ctl"].dataType).alias("__ctl"))
    ctls = c.select("__b", F.col("__ctl.ts").alias("__t"), F.lit(0).alias("__kind"),
                    F.col("__ctl.ctl_id").alias("__cid"), F.lit(None).cast("bigint").alias("reading_id"), "__ctl")
    ctl_buckets = c.select("__b").distinct()
    w = (Window.partitionBy("__b").orderBy("__t", "__kind", "__cid")
         .rowsBetween(Window.unboundedPreceding, 0))
    quiet = (r.join(ctl_buckets, "__b", "left_anti")
              .select("reading_id", "__b", F.lit(None).cast(c.schema["__ctl"].dataType).alias("__local")))
    busy = (rows.join(ctl_buckets, "__b", "left_semi").unionByName(ctls)
                 .withColumn("__local", F.last("__ctl", ignorenulls=True).over(w))
                 .where(F.col("__kind") == 1)
                 .select("reading_id", "__b", "__local"))
    local = quiet.unionByName(busy)

    # Carry-in per reading bucket: latest control from strictly earlier buckets.
    summaries = c.groupBy("__b").agg(F.max("__ctl").alias("__ctl")).select(
        "__b", F.lit(1).alias("__kind"), "__ctl")
    markers = r.select("__b").distinct().select("__b", F.lit(0).alias("__kind"),
                                               F.lit(None).cast(c.schema["__ctl"].dataType).alias("__ctl"))
    # Buckets are ordered inside spans of many buckets; only one row per span is ordered as a whole.
    buckets = markers.unionByName(summaries).withColumn("__span", F.floor(F.col("__b") / BUCKETS_PER_SPAN))
    in_span = Window.partitionBy("__span").orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (buckets.groupBy("__span").agg(F.max("__ctl").alias("__last"))
                    .select("__span", F.last("__last", ignorenulls=True).over(earlier).alias("__before")))
    carry = (buckets.withColumn("__carry", F.last("__ctl", ignorenulls=True).over(in_span))
                    .where(F.col("__kind") == 0).join(spans, "__span")
                    .select("__b", F.coalesce("__carry", "__before").alias("__carry")))

    gov = F.coalesce(F.col("__local"), F.col("__carry"))
    mode = (F.when(gov.isNull(), F.lit("other"))
             .when(gov["value"] == "1", F.lit("1"))
             .when(gov["value"] == "0", F.lit("0"))
             .otherwise(F.lit("other")))
    return local.join(carry, "__b", "left").select("reading_id", mode.alias("mode"))
