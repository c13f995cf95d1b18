"""Tracking reports over the landed ``tracking_envelopes`` table and the ``product_dim`` dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import tracking as ft
from rillflow.operators import tracking
from rillflow.sources.tables import read_table


def prop_sql(key: str) -> str:
    """DuckDB text of property ``key``: its last occurrence (a repeated key keeps its later value)."""
    pos = f"list_position(list_reverse(k), '{key}')"
    return f"(CASE WHEN {pos} IS NULL THEN NULL ELSE json_extract_string(v[len(k) - {pos} + 1], '$') END)"


def scrub_sql(expr: str) -> str:
    return f"replace(replace(replace({expr}, chr(9), ''), chr(10), ''), chr(13), '')"


# Well-formed events of every envelope, with property keys ``k`` and values ``v`` in source order.
EVENTS_SQL = """
WITH env AS (SELECT recv_id, CASE WHEN json_valid(body) THEN body END AS b FROM tracking_envelopes),
sa AS (SELECT recv_id, json_extract_string(b, '$.sa') AS s FROM env WHERE json_type(b) = 'OBJECT'),
arr AS (SELECT recv_id, CASE WHEN json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'ARRAY'
                             THEN json_extract(s, '$[*]') END AS l FROM sa),
el AS (SELECT recv_id, CAST(r.i AS INTEGER) AS idx, l[r.i + 1] AS e FROM arr, range(len(l)) AS r(i)
       WHERE l IS NOT NULL),
ev AS (SELECT recv_id, idx, TRY_CAST(json_extract(e, '$.time') AS BIGINT) AS time,
              json_extract_string(e, '$.event') AS event, json_extract(e, '$.properties') AS p
       FROM el
       WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.time') IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(json_extract(e, '$.time') AS BIGINT) IS NOT NULL
         AND json_extract_string(e, '$.event') IS NOT NULL AND json_type(e, '$.properties') = 'OBJECT'),
e AS (SELECT *, json_keys(p) AS k, json_extract(p, '$.*') AS v FROM ev)
"""

_NOW_MS = 1742169600000  # 2025-03-17 00:00:00 UTC, the default processing time
_IN_RANGE_SQL = f"time >= {_NOW_MS - 10 * 86_400_000} AND time < {_NOW_MS + 3_600_000}"
_SHORT_SKU_SQL = (f"(coalesce({prop_sql('spu_id')}, {prop_sql('spuid')}) IS NULL AND "
                  f"coalesce({prop_sql('sku_id')}, {prop_sql('skuid')}) IS NOT NULL AND "
                  f"length(coalesce({prop_sql('sku_id')}, {prop_sql('skuid')})) < 12)")

# Events with pid and number of distinct property keys.
TRACKING_EXPLODE_SQL = EVENTS_SQL + f"""
SELECT recv_id, idx, time, event, {prop_sql('pid')} AS pid, CAST(len(list_distinct(k)) AS INTEGER) AS n_props FROM e
"""

# Events within ten days before to one hour after the processing time.
TIME_RANGE_FILTER_SQL = EVENTS_SQL + f"SELECT recv_id, idx, time FROM e WHERE {_IN_RANGE_SQL}"

# Event names and search keywords without tabs, line feeds and carriage returns.
SCRUB_TEXT_COLUMNS_SQL = EVENTS_SQL + f"""
SELECT recv_id, idx, {scrub_sql('event')} AS event_clean,
       coalesce({scrub_sql(prop_sql('$latest_search_keyword'))}, '') AS keyword_clean FROM e
"""


def _ceil_sql(key: str) -> str:
    x = f"TRY_CAST({prop_sql(key)} AS DOUBLE)"
    return f"coalesce(TRY_CAST(CASE WHEN isfinite({x}) THEN ceil({x}) ELSE 0 END AS BIGINT), 0)"


def _flag_sql(key: str) -> str:
    return f"CAST(CASE WHEN lower({prop_sql(key)}) = 'true' THEN 1 ELSE 0 END AS INTEGER)"


# Screen sizes rounded up and device flags as 0/1.
NORMALIZE_DEVICE_COLUMNS_SQL = EVENTS_SQL + f"""
SELECT recv_id, idx, {_ceil_sql('$screen_width')} AS screen_width, {_ceil_sql('$screen_height')} AS screen_height,
       {_flag_sql('$wifi')} AS wifi, {_flag_sql('$is_login_id')} AS is_login_id,
       {_flag_sql('$is_first_day')} AS is_first_day FROM e
"""

# Campaign code split into channel and activity.
CAMPAIGN_CODE_SPLIT_SQL = EVENTS_SQL + f""",
b AS (SELECT recv_id, idx, coalesce({prop_sql('bd')}, {prop_sql('_bd')}, '') AS bd FROM e),
parts AS (SELECT *, string_split(regexp_replace(bd, '-+$', ''), '-') AS ps FROM b)
SELECT recv_id, idx, bd,
       CASE WHEN len(ps) IN (3, 4) THEN array_to_string(ps[1:3], '-') ELSE '' END AS bd_channel,
       CASE WHEN len(ps) = 4 THEN ps[4] ELSE '' END AS bd_activity
FROM parts
"""

_RESOLVED_SQL = f"""
SELECT recv_id, idx, coalesce({prop_sql('sku_id')}, {prop_sql('skuid')}, '') AS sku_id,
       coalesce({prop_sql('spu_id')}, {prop_sql('spuid')},
                substr(coalesce({prop_sql('sku_id')}, {prop_sql('skuid')}), 1, 12), '') AS spu_id
FROM e WHERE NOT {_SHORT_SKU_SQL}
"""

# SKU and product ids of events not dropped by the short-SKU rule.
PRODUCT_ID_RESOLVE_SQL = EVENTS_SQL + _RESOLVED_SQL

# Promoted property columns.
JSON_PROPERTY_COLUMNS_SQL = EVENTS_SQL + "SELECT recv_id, idx, " + ", ".join(
    f"coalesce({prop_sql(key)}, '') AS {col}" for col, key in ft.DEFAULT_PROPERTY_COLUMNS.items()) + " FROM e"

# Product type label of every resolved event.
DIM_ENRICH_SQL = EVENTS_SQL + f""",
r AS ({_RESOLVED_SQL}),
d AS (SELECT spuid, arg_max(sputype, updated_at) AS sputype FROM product_dim
      WHERE spuid IS NOT NULL AND spuid <> '' GROUP BY spuid)
SELECT r.recv_id, r.idx, r.spu_id,
       CASE WHEN d.spuid IS NULL OR d.sputype IS NULL THEN '' WHEN d.sputype = 'LITE_COURSE' THEN '轻课'
            WHEN d.sputype = 'TRAINING' THEN '训练营' ELSE d.sputype END AS spu_type
FROM r LEFT JOIN d ON r.spu_id = d.spuid
"""

# Envelope and event counters of the tracking job.
ETL_COUNTERS_SQL = EVENTS_SQL + f"""
SELECT (SELECT count(*) FROM tracking_envelopes) AS raw_envelopes,
       (SELECT count(*) FROM arr WHERE l IS NOT NULL) AS parsed_envelopes,
       (SELECT count(*) FROM el) AS raw_events,
       (SELECT count(*) FROM e) AS parsed_events,
       (SELECT count(*) FROM e WHERE {_IN_RANGE_SQL} AND NOT {_SHORT_SKU_SQL}) AS kept_events
"""

# Event rows loaded into the analytics table.
BATCHED_OLAP_SINK_SQL = EVENTS_SQL + "SELECT recv_id, idx, time, event FROM e"

# Kept events and distinct devices per UTC hour and scrubbed event name.
TRACKING_EVENT_HOURLY_COUNTS_SQL = EVENTS_SQL + f"""
SELECT strftime(make_timestamp(time * 1000), '%Y-%m-%d %H') AS hour, {scrub_sql('event')} AS event_clean,
       count(*) AS events,
       count(DISTINCT CASE WHEN {prop_sql('$device_id')} <> '' THEN {prop_sql('$device_id')} END) AS devices
FROM e WHERE {_IN_RANGE_SQL} AND NOT {_SHORT_SKU_SQL}
GROUP BY 1, 2
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_events(read_table(spark, folder, "tracking_envelopes"))


def tracking_explode(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_explode(read_table(spark, folder, "tracking_envelopes"))


def time_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.time_range_filter(_events(spark, folder)).select("recv_id", "idx", "time")


def scrub_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ft.scrub_text_columns(_events(spark, folder)).select("recv_id", "idx", "event_clean", "keyword_clean")


def normalize_device_columns(spark: SparkSession, folder: str) -> DataFrame:
    out = ft.normalize_device_columns(_events(spark, folder))
    return out.select("recv_id", "idx", "screen_width", "screen_height", "wifi", "is_login_id", "is_first_day")


def campaign_code_split(spark: SparkSession, folder: str) -> DataFrame:
    return ft.campaign_code_split(_events(spark, folder)).select("recv_id", "idx", "bd", "bd_channel", "bd_activity")


def product_id_resolve(spark: SparkSession, folder: str) -> DataFrame:
    return ft.product_id_resolve(_events(spark, folder)).select("recv_id", "idx", "sku_id", "spu_id")


def json_property_columns(spark: SparkSession, folder: str) -> DataFrame:
    out = ft.json_property_columns(_events(spark, folder))
    return out.select("recv_id", "idx", *ft.DEFAULT_PROPERTY_COLUMNS)


def dim_enrich(spark: SparkSession, folder: str) -> DataFrame:
    events = ft.product_id_resolve(_events(spark, folder)).select("recv_id", "idx", "spu_id")
    return tracking.dim_enrich(events, read_table(spark, folder, "product_dim"))


def tracking_wide_row(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.wide_row(_events(spark, folder), read_table(spark, folder, "product_dim"))


def etl_counters(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.etl_counters(read_table(spark, folder, "tracking_envelopes"))


def tracking_event_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_event_hourly_counts(_events(spark, folder))


def batched_olap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The event rows the analytics-store loader receives."""
    return _events(spark, folder).select("recv_id", "idx", "time", F.col("event"))

# Envelopes (idx -1) and events that are not loaded, with the first reason that applies.
TRACKING_QUARANTINE_JOB_SQL = EVENTS_SQL + f""",
bad AS (SELECT t.recv_id, CASE WHEN json_valid(t.body) AND json_type(CASE WHEN json_valid(t.body) THEN t.body END) = 'OBJECT' THEN 'sa' ELSE 'body' END AS reason,
               t.body AS raw
        FROM tracking_envelopes t LEFT JOIN arr USING (recv_id) WHERE arr.l IS NULL),
lost AS (SELECT el.recv_id, el.idx, CAST(el.e AS VARCHAR) AS raw,
                CASE WHEN e.recv_id IS NULL THEN 'event' WHEN NOT ({_IN_RANGE_SQL}) THEN 'time' WHEN {_SHORT_SKU_SQL} THEN 'sku' END AS reason
         FROM el LEFT JOIN e ON e.recv_id = el.recv_id AND e.idx = el.idx)
SELECT recv_id, -1 AS idx, reason, raw FROM bad
UNION ALL SELECT recv_id, idx, reason, raw FROM lost WHERE reason IS NOT NULL
"""
