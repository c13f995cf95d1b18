"""App-log reports over the landed ``app_log_lines`` topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import applog
from rillflow.sources.tables import read_table

# Shared SQL prefix: one row per message id, parsed fields of JSON-object values.
PARSED_SQL = """
WITH m AS (SELECT DISTINCT ON (shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS value FROM app_log_lines),
p AS (
  SELECT shard, log_offset, value,
         json_extract_string(value, '$.common.mid') AS mid,
         json_extract_string(value, '$.common.is_new') AS is_new_raw,
         CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts,
         json_extract_string(value, '$.page.page_id') AS page_id,
         CASE WHEN json_type(value, '$.start') = 'OBJECT'
              THEN len(json_keys(value, '$.start')) END AS start_keys
  FROM m WHERE json_type(value) = 'OBJECT'
)
"""

# Typed fields of every landed message, repeats kept.
JSON_LOG_SCAN_SQL = """
SELECT log_offset, shard,
       coalesce(json_type(v) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.common.mid') END AS mid,
       CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.common.is_new') END AS is_new,
       CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.common.uid') END AS uid,
       CASE WHEN json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT) END AS ts,
       CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.page.page_id') END AS page_id,
       CASE WHEN json_type(v, '$.start') = 'OBJECT' THEN CAST(len(json_keys(v, '$.start')) AS INTEGER) END AS start_keys,
       CASE WHEN json_type(v, '$.displays') = 'ARRAY'
            THEN CAST(json_array_length(v, '$.displays') AS INTEGER) END AS display_count
FROM (SELECT log_offset, shard, CASE WHEN json_valid(value) THEN value END AS v FROM app_log_lines)
"""

# First "1" claim per device kept, later claims rewritten to "0".
NEW_VISITOR_FIX_SQL = PARSED_SQL + """
SELECT shard, log_offset, mid, ts, is_new_raw,
       CASE WHEN is_new_raw = '1' AND coalesce(sum(CASE WHEN is_new_raw = '1' THEN 1 ELSE 0 END) OVER (
              PARTITION BY mid ORDER BY ts, shard, log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
            THEN '0' ELSE is_new_raw END AS is_new
FROM p WHERE mid IS NOT NULL AND ts IS NOT NULL
"""

# Repeated claims rewritten only on days after the device's first claim (UTC days).
NEW_VISITOR_FIX_BY_DAY_SQL = PARSED_SQL + """,
u AS (SELECT * FROM p WHERE mid IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT mid, arg_min(ts, (ts, shard, log_offset)) AS first_ts FROM u WHERE is_new_raw = '1' GROUP BY mid)
SELECT shard, log_offset, u.mid, ts, is_new_raw,
       CASE WHEN is_new_raw = '1' AND f.first_ts IS NOT NULL
                 AND CAST(make_timestamp(ts * 1000) AS DATE) > CAST(make_timestamp(f.first_ts * 1000) AS DATE)
            THEN '0' ELSE is_new_raw END AS is_new
FROM u LEFT JOIN f ON u.mid = f.mid
"""

# Start or page stream of every JSON-object message.
LOG_SPLIT_SQL = PARSED_SQL + """
SELECT shard, log_offset, CASE WHEN coalesce(start_keys > 0, false) THEN 'start' ELSE 'page' END AS stream
FROM p
"""

_DISPLAYS_SQL = PARSED_SQL + """,
pg AS (SELECT *, json_extract(value, '$.displays[*]') AS arr FROM p
       WHERE NOT coalesce(start_keys > 0, false) AND json_type(value, '$.displays') = 'ARRAY'),
d AS (
  SELECT shard, log_offset, ts, CAST(i AS INTEGER) AS pos, page_id,
         json_extract_string(arr[i + 1], '$.display_type') AS display_type,
         json_extract_string(arr[i + 1], '$.item') AS item,
         json_extract_string(arr[i + 1], '$.item_type') AS item_type,
         TRY_CAST(json_extract_string(arr[i + 1], '$.pos_id') AS INTEGER) AS pos_id
  FROM pg, range(len(arr)) AS r(i)
  WHERE json_type(arr[i + 1]) <> 'NULL'
)
"""

# One row per non-null display entry of a page log.
DISPLAY_EXPLODE_SQL = _DISPLAYS_SQL + """
SELECT shard, log_offset, pos, page_id, display_type, item, item_type, pos_id FROM d
"""

# Display impressions per UTC day, page and display type.
PAGE_DISPLAY_COUNTS_SQL = _DISPLAYS_SQL + """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, page_id, display_type,
       count(*) AS displays, count(DISTINCT item) AS items
FROM d WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

# Active devices, new devices and start logs per UTC day.
DAILY_NEW_DEVICES_SQL = PARSED_SQL + """,
u AS (SELECT * FROM p WHERE mid IS NOT NULL AND ts IS NOT NULL),
r AS (
  SELECT *, CASE WHEN is_new_raw = '1' AND coalesce(sum(CASE WHEN is_new_raw = '1' THEN 1 ELSE 0 END) OVER (
              PARTITION BY mid ORDER BY ts, shard, log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
            THEN '0' ELSE is_new_raw END AS is_new
  FROM u
)
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       count(DISTINCT mid) AS active_devices,
       count(DISTINCT CASE WHEN is_new = '1' THEN mid END) AS new_devices,
       count(*) FILTER (WHERE coalesce(start_keys > 0, false)) AS start_logs
FROM r GROUP BY 1
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_log_lines")


def json_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    return applog.json_log_scan(_lines(spark, folder))


def new_visitor_fix(spark: SparkSession, folder: str) -> DataFrame:
    return applog.new_visitor_fix(_lines(spark, folder))


def new_visitor_fix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return applog.new_visitor_fix(_lines(spark, folder), by_day=True)


def log_split(spark: SparkSession, folder: str) -> DataFrame:
    return applog.log_split(_lines(spark, folder))


def display_explode(spark: SparkSession, folder: str) -> DataFrame:
    return applog.display_explode(_lines(spark, folder))


def daily_new_devices(spark: SparkSession, folder: str) -> DataFrame:
    return applog.daily_new_devices(_lines(spark, folder))


def page_display_counts(spark: SparkSession, folder: str) -> DataFrame:
    return applog.page_display_counts(_lines(spark, folder))


# Published start, page and display records of the layering job, with repaired flags.
APP_LOG_LAYERING_JOB_SQL = PARSED_SQL + """,
r AS (
  SELECT shard, log_offset,
         CASE WHEN mid IS NOT NULL AND ts IS NOT NULL AND is_new_raw = '1'
                   AND coalesce(sum(CASE WHEN is_new_raw = '1' THEN 1 ELSE 0 END) OVER (
                         PARTITION BY mid, (ts IS NOT NULL) ORDER BY ts, shard, log_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
              THEN '0' ELSE is_new_raw END AS is_new
  FROM p
),
d AS (
  SELECT shard, log_offset, CAST(i AS INTEGER) AS pos, arr[i + 1] AS e
  FROM (SELECT shard, log_offset, json_extract(value, '$.displays[*]') AS arr FROM p
        WHERE NOT coalesce(start_keys > 0, false) AND json_type(value, '$.displays') = 'ARRAY'),
       range(len(arr)) AS t(i)
)
SELECT CASE WHEN coalesce(p.start_keys > 0, false) THEN 'start' ELSE 'page' END AS stream, p.shard, p.log_offset,
       -1 AS pos, p.mid, r.is_new, p.page_id
FROM p JOIN r ON p.shard = r.shard AND p.log_offset = r.log_offset
UNION ALL
SELECT 'display' AS stream, d.shard, d.log_offset, d.pos, p.mid, r.is_new, p.page_id
FROM d JOIN p ON d.shard = p.shard AND d.log_offset = p.log_offset
       JOIN r ON d.shard = r.shard AND d.log_offset = r.log_offset
WHERE json_type(d.e) <> 'NULL'
"""
