"""Time columns: instants and wall-clock labels derived from epoch numbers.

Labels are computed on ``TIMESTAMP_NTZ`` values, so they depend only on the ``zone`` argument and not
on the session time zone of whoever runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Multipliers from an epoch unit to microseconds.
_UNIT_MICROS = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}

DEFAULT_NOW = dt.datetime(2025, 3, 17, 0, 0, 0, tzinfo=dt.timezone.utc)


def epoch_to_instant(col: Column | str, unit: str = "milliseconds") -> Column:
    """``TIMESTAMP`` (an instant) from an epoch number in ``unit``."""
    c = F.col(col) if isinstance(col, str) else col
    if unit == "seconds":
        return F.timestamp_seconds(c)
    if unit == "milliseconds":
        return F.timestamp_millis(c)
    if unit == "microseconds":
        return F.timestamp_micros(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def epoch_to_wall_clock(col: Column | str, unit: str = "milliseconds", zone: str = "UTC") -> Column:
    """``TIMESTAMP_NTZ`` wall-clock time in ``zone`` of an epoch number in ``unit``."""
    c = F.col(col) if isinstance(col, str) else col
    micros = c.cast("bigint") * F.lit(_UNIT_MICROS[unit])
    utc = F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def instant_to_wall_clock(col: Column | str, zone: str = "UTC") -> Column:
    """``TIMESTAMP_NTZ`` wall-clock time in ``zone`` of a ``TIMESTAMP`` instant."""
    c = F.col(col) if isinstance(col, str) else col
    return epoch_to_wall_clock(F.unix_micros(c), "microseconds", zone)


def day_label(col: Column | str, unit: str = "milliseconds", zone: str = "UTC",
              fmt: str = "yyyy-MM-dd") -> Column:
    """Local date (or any other ``fmt``) of an epoch number as text."""
    return F.date_format(epoch_to_wall_clock(col, unit, zone), fmt)


def event_time_columns(df: DataFrame, column: str = "ts", unit: str = "milliseconds",
                       zone: str = "UTC") -> DataFrame:
    """Adds ``event_ts`` and the ``time_text`` / ``dt`` / ``dt_compact`` labels of an epoch column.

    Rows with a null epoch are dropped. Sub-second parts are truncated, not rounded.
    """
    wall = epoch_to_wall_clock(column, unit, zone)
    return (df.where(F.col(column).isNotNull())
              .withColumn("event_ts", epoch_to_instant(column, unit))
              .withColumn("time_text", F.date_format(wall, "yyyy-MM-dd HH:mm:ss"))
              .withColumn("dt", F.date_format(wall, "yyyy-MM-dd"))
              .withColumn("dt_compact", F.date_format(wall, "yyyyMMdd")))


def ingest_time_columns(df: DataFrame, now: dt.datetime | None = DEFAULT_NOW, zone: str = "UTC") -> DataFrame:
    """Stamps processing time ``proc_ts`` and its ``dt``, ``dtt`` and ``hour`` load partitions.

    With ``now=None`` the processing time is ``current_timestamp()``, which Spark fixes once per
    query (once per micro-batch on a stream).
    """
    proc = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    wall = instant_to_wall_clock(proc, zone)
    return (df.withColumn("proc_ts", proc)
              .withColumn("dt", F.date_format(wall, "yyyy-MM-dd"))
              .withColumn("dtt", F.date_format(wall, "yyyy-MM-dd"))
              .withColumn("hour", F.date_format(wall, "HH")))
