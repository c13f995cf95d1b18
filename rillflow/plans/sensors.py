"""Sensor reports over the landed ``sensor_readings`` table (ts in epoch ms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.functions import text, time
from rillflow.operators import filters, sensors, windows
from rillflow.sources.tables import read_table

# Readings of one sensor, selected columns.
FILTER_PROJECT_SQL = "SELECT reading_id, id, ts, vc FROM sensor_readings WHERE id = 'ws_0001'"

# Event instant and UTC labels of each reading.
EVENT_TIME_COLUMNS_SQL = """
SELECT reading_id, make_timestamp(ts * 1000) AS event_ts,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt_compact
FROM sensor_readings WHERE ts IS NOT NULL
"""

# Fixed processing time and its load partitions.
INGEST_TIME_COLUMNS_SQL = """
SELECT reading_id, TIMESTAMP '2025-03-17 00:00:00' AS proc_ts, '2025-03-17' AS dt, '2025-03-17' AS dtt,
       '00' AS hour
FROM sensor_readings
"""

# Labelled text message per reading.
RENDER_MESSAGES_SQL = """
SELECT reading_id, 'sensor ' || coalesce(id, 'null') || ' at ' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ' level ' || coalesce(CAST(vc AS VARCHAR), 'null') AS message
FROM sensor_readings
"""

# Sum per 10-second window.
TUMBLING_SUM_SQL = """
SELECT make_timestamp(CAST(floor(ts / 10000) AS BIGINT) * 10000000) AS window_start,
       make_timestamp((CAST(floor(ts / 10000) AS BIGINT) + 1) * 10000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS total
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# Keyless sessions closing after a 5-second gap.
SESSION_SUM_SQL = """
WITH r AS (SELECT ts, vc, reading_id, lag(ts) OVER (ORDER BY ts, reading_id) AS prev
           FROM sensor_readings WHERE ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 5000 THEN 1 ELSE 0 END)
                  OVER (ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS total
FROM s GROUP BY sid
"""

# Highest value of the sensor over the preceding day, ties included.
TRAILING_MAX_SQL = """
SELECT reading_id, id, ts, max(vc) OVER (PARTITION BY id ORDER BY ts
                                         RANGE BETWEEN 86400000 PRECEDING AND CURRENT ROW) AS max_v
FROM sensor_readings WHERE ts IS NOT NULL
"""

# Running sum per sensor.
CUMULATIVE_SUM_SQL = """
SELECT reading_id, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, reading_id
                                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sum_vc
FROM sensor_readings WHERE ts IS NOT NULL
"""

# Three largest values so far per sensor.
RUNNING_TOP_K_SQL = """
SELECT reading_id, id,
       list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING),
                            'DESC'), 1, 3) AS top_vc
FROM sensor_readings WHERE vc IS NOT NULL AND ts IS NOT NULL
"""

# Differences of at least 10 from the previous used reading (0 before the first).
JUMP_ALERT_SQL = """
WITH r AS (SELECT reading_id, id, ts, vc,
                  CAST(coalesce(lag(vc) OVER (PARTITION BY id ORDER BY ts, reading_id), 0) AS INTEGER) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL AND ts IS NOT NULL)
SELECT reading_id, id, ts, vc, prev_vc, CAST(vc - prev_vc AS INTEGER) AS diff FROM r WHERE abs(vc - prev_vc) >= 10
"""

# Readings per sensor.
RUNNING_RECORD_COUNT_SQL = "SELECT id, count(*) AS n FROM sensor_readings GROUP BY id"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def filter_project(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_project(_readings(spark, folder), "id", "ws_0001", ["reading_id", "id", "ts", "vc"])


def event_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    out = time.event_time_columns(_readings(spark, folder), "ts", "milliseconds", "UTC")
    return out.select("reading_id", "event_ts", "time_text", "dt", "dt_compact")


def ingest_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    out = time.ingest_time_columns(_readings(spark, folder).select("reading_id"))
    return out.select("reading_id", "proc_ts", "dt", "dtt", "hour")


def render_messages(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder)
    return df.select("reading_id", text.render("sensor {id} at {ts} level {vc}").alias("message"))


def tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_sum(_readings(spark, folder))


def session_sum(spark: SparkSession, folder: str) -> DataFrame:
    return windows.session_sum(_readings(spark, folder))


def trailing_max(spark: SparkSession, folder: str) -> DataFrame:
    return windows.trailing_max(_readings(spark, folder))


def cumulative_sum(spark: SparkSession, folder: str) -> DataFrame:
    return windows.cumulative_sum(_readings(spark, folder))


def running_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.running_top_k(_readings(spark, folder))


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.jump_alert(_readings(spark, folder))


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.rising_alert(_readings(spark, folder))


def sensor_alert_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_alert_monitor(_readings(spark, folder))


def running_record_count(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.running_record_count(_readings(spark, folder))


# Every reading, as written to and read back from a database table.
JDBC_APPEND_SINK_SQL = "SELECT reading_id, id, ts, vc FROM sensor_readings"
