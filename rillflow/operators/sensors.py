"""Sensor monitoring: jump alerts, rising alerts, running top-k and per-sensor summaries.

Every operator walks a sensor's readings in ``(ts, reading_id)`` order, skipping readings without a
value. Order-dependent state is computed without gathering a sensor's whole history in one place:

* the previous value (``last``) comes from the chunked ``lag`` of :mod:`rillflow.operators.scan`;
* the running top-k is a chain of running maxima inside each ``(sensor, chunk)``, joined with the
  largest values of earlier chunks;
* a rising alert depends only on the run of consecutive rises it belongs to, so runs are found
  with window functions and the times of each run are folded on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.scan import previous_value, running_largest, running_sum

HOUR_MS = 3_600_000


def used_readings(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                  row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """Readings with a value (and a time), with the ``__chunk`` column of the chunked scans."""
    return (df.where(F.col(value).isNotNull() & F.col(ts).isNotNull())
              .select(row_id, key, ts, value)
              .withColumn("__chunk", F.floor(F.col(ts) / chunk_ms)))


def with_previous(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                  row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """Used readings with ``prev_vc``: the previous used reading's value, 0 for the first."""
    r = used_readings(df, key, ts, value, row_id, chunk_ms)
    r = previous_value(r, [key], "__chunk", [ts, row_id], value, "prev_vc")
    return r.withColumn("prev_vc", F.coalesce(F.col("prev_vc"), F.lit(0)).cast("int"))


def jump_alert(df: DataFrame, threshold: int = 10, key: str = "id", ts: str = "ts", value: str = "vc",
               row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """Readings whose value differs from the sensor's previous one by at least ``threshold``."""
    r = with_previous(df, key, ts, value, row_id, chunk_ms)
    wide = F.col(value).cast("bigint") - F.col("prev_vc").cast("bigint")
    r = r.withColumn("__diff", wide).withColumn("diff", wide.try_cast("int"))
    return r.where(F.abs("__diff") >= threshold).select(row_id, key, ts, value, "prev_vc", "diff")


def rising_alert(df: DataFrame, hold_ms: int = 5_000, key: str = "id", ts: str = "ts",
                 value: str = "vc", row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """``(id, deadline)`` for every rise not followed by a flat or falling reading within ``hold_ms``.

    A reading above the previous value arms a deadline ``ts + hold_ms`` unless one is armed; a flat or
    falling reading cancels it, unless it comes after the deadline, which then fires. A deadline still
    armed after the last reading fires. Since a flat or falling reading always leaves nothing armed,
    each run of consecutive rises (with the reading that ends it) is independent of the others.
    """
    return rises_from_previous(with_previous(df, key, ts, value, row_id, chunk_ms), hold_ms, key, ts, value, row_id)


def rises_from_previous(r: DataFrame, hold_ms: int = 5_000, key: str = "id", ts: str = "ts",
                        value: str = "vc", row_id: str = "reading_id") -> DataFrame:
    """:func:`rising_alert` over used readings that already carry ``prev_vc`` and ``__chunk``.

    Runs are numbered per sensor with a chunked running count, and the times of one run's rises are
    folded into its deadlines. A run can't be longer than the range of its values, which only rise.
    """
    r = r.withColumn("__rise", F.col(value) > F.col("prev_vc"))
    r = r.withColumn("__flat", F.when(F.col("__rise"), F.lit(0)).otherwise(F.lit(1)))
    r = running_sum(r, [key], "__chunk", [F.col(ts), F.col(row_id)], "__flat", "__runs")
    runs = (r.groupBy(key, (F.col("__runs") - F.col("__flat")).alias("__run"))
             .agg(F.sort_array(F.collect_list(F.when(F.col("__rise"), F.col(ts).cast("bigint")))).alias("__rises"),
                  F.max(F.when(~F.col("__rise"), F.col(ts))).alias("__end"))
             .where(F.size("__rises") > 0))

    def arm(armed: Column, t: Column) -> Column:
        last = F.get(armed, F.size(armed) - 1)
        return F.when(last.isNull() | (t > last), F.concat(armed, F.array(t + hold_ms))).otherwise(armed)

    armed = F.aggregate("__rises", F.array().cast("array<bigint>"), arm)
    # A later rise has passed every deadline but the last one, so only that one can be cancelled.
    fired = F.filter(armed, lambda deadline: F.col("__end").isNull() | (F.col("__end") > deadline))
    return runs.select(key, F.explode(fired).alias("deadline"))


def running_top_k(df: DataFrame, k: int = 3, key: str = "id", ts: str = "ts", value: str = "vc",
                  row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """After each used reading, the ``k`` largest values of its sensor so far, descending."""
    r = used_readings(df, key, ts, value, row_id, chunk_ms)
    return running_largest(r, [key], "__chunk", [ts, row_id], value, k, "top_vc").select(row_id, key, "top_vc")


def top_k_values(df: DataFrame, k: int = 3, key: str = "id", value: str = "vc") -> DataFrame:
    """The ``k`` largest values per key, descending with duplicates kept.

    Values are first counted per ``(key, value)`` (pre-aggregated on every mapper), so a key with many
    readings but few distinct values never needs a large sort.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(value).desc()))
    best = counts.withColumn("__rank", rank).where(F.col("__rank") <= k)
    grouped = best.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value), F.col("__n"))), asc=False).alias("__vals"))
    expanded = F.flatten(F.transform("__vals", lambda s: F.array_repeat(s[value], F.least(s["__n"], F.lit(k)).cast("int"))))
    return grouped.select(key, F.slice(expanded, 1, k).alias("top_vc"))


def sensor_alert_monitor(df: DataFrame, k: int = 3, threshold: int = 10, hold_ms: int = 5_000,
                         key: str = "id", ts: str = "ts", value: str = "vc",
                         row_id: str = "reading_id") -> DataFrame:
    """Per sensor: readings, jump alerts, rising alerts, the top ``k`` values and the latest time."""
    used = df.where(F.col(value).isNotNull() & F.col(ts).isNotNull())
    basics = used.groupBy(key).agg(F.count(F.lit(1)).alias("readings"), F.max(ts).alias("last_ts"))
    prev = with_previous(df, key, ts, value, row_id)
    jumps = (prev.where(F.abs(F.col(value).cast("bigint") - F.col("prev_vc").cast("bigint")) >= threshold)
                 .groupBy(key).agg(F.count(F.lit(1)).alias("jump_alerts")))
    rises = rises_from_previous(prev, hold_ms, key, ts, value, row_id).groupBy(key).agg(
        F.count(F.lit(1)).alias("rising_alerts"))
    tops = top_k_values(used, k, key, value)
    out = (basics.join(jumps, key, "left").join(rises, key, "left").join(tops, key, "left"))
    return out.select(key, "readings", F.coalesce("jump_alerts", F.lit(0)).alias("jump_alerts"),
                      F.coalesce("rising_alerts", F.lit(0)).alias("rising_alerts"), "top_vc", "last_ts")


def running_record_count(df: DataFrame, keys: list[str] | tuple[str, ...] = ("id",)) -> DataFrame:
    """Records per key (one row when there are no keys); a streaming input keeps it in state."""
    keys = list(keys)
    if keys:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return df.agg(F.count(F.lit(1)).alias("n"))
