"""Operational reports: payment latency per channel, order status flow, sensor hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import cdc, payments, reports, routing
from rillflow.plans.cdc import CURRENT_SQL
from rillflow.sources.tables import read_table

# Order changes entering each status per UTC commit day (replayed copies once).
ORDER_STATUS_DAILY_SQL = """
WITH c AS (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) * FROM db_changes
           WHERE db = 'shopdb' AND tbl = 'order_info'),
s AS (SELECT strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS dt,
             CASE WHEN op = 'd' THEN 'deleted' ELSE json_extract_string(after, '$.order_status') END AS status,
             op, json_extract_string(before, '$.order_status') AS b, json_extract_string(after, '$.order_status') AS a
      FROM c)
SELECT dt, status, count(*) AS changes FROM s
WHERE status IS NOT NULL AND (op = 'd' OR b IS NULL OR b <> a)
GROUP BY dt, status
"""

# Readings per sensor and UTC hour.
SENSOR_HOURLY_STATS_SQL = """
SELECT id, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H') AS hour, count(*) AS readings,
       count(*) FILTER (WHERE vc IS NULL) AS missing, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def payment_match_latency(spark: SparkSession, folder: str) -> DataFrame:
    matches = payments.payment_reconcile(read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts"))
    return reports.payment_match_latency(matches)


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    records = cdc.changelog_scan(read_table(spark, folder, "db_changes"), "shopdb", ["order_info"])
    return reports.order_status_daily(records)


def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_hourly_stats(read_table(spark, folder, "sensor_readings"))


# New devices per UTC day of their first claim and their return on the next day or within a week.
NEW_DEVICE_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT ON (shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS v FROM app_log_lines),
p AS (SELECT shard, log_offset, json_extract_string(v, '$.common.mid') AS mid,
             json_extract_string(v, '$.common.is_new') AS is_new,
             CASE WHEN json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT) END AS ts
      FROM m WHERE json_type(v) = 'OBJECT'),
u AS (SELECT * FROM p WHERE mid IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT mid, floor(arg_min(ts, (ts, shard, log_offset)) / 86400000) AS first_day FROM u WHERE is_new = '1' GROUP BY mid),
d AS (SELECT DISTINCT mid, floor(ts / 86400000) AS day FROM u),
r AS (SELECT f.mid, f.first_day, bool_or(d.day = f.first_day + 1) AS next_day, count(d.day) AS later_days
      FROM f LEFT JOIN d ON d.mid = f.mid AND d.day > f.first_day AND d.day <= f.first_day + 7
      GROUP BY f.mid, f.first_day)
SELECT strftime(make_timestamp(CAST(first_day AS BIGINT) * 86400000000), '%Y-%m-%d') AS dt, count(*) AS new_devices,
       count(*) FILTER (WHERE next_day) AS returned_next_day,
       count(*) FILTER (WHERE later_days > 0) AS returned_within_7_days
FROM r GROUP BY first_day
"""


def new_device_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_device_retention(read_table(spark, folder, "app_log_lines"))


# Status of orders that are paid, and of those that are shipped as well.
SOLD_STATUS = ("1", "2")

# Sales per day and brand; dimension rows are the newest routed message of each table and key.
BRAND_SALES_REPORT_SQL = "WITH " + CURRENT_SQL.format(name="o", table="order_info") + "," + CURRENT_SQL.format(
    name="d", table="order_detail") + """,
rule AS (SELECT * FROM routing_rules
         QUALIFY row_number() OVER (PARTITION BY source_table, operate_type ORDER BY rule_id DESC) = 1),
msg AS (SELECT DISTINCT ON (topic, shard, log_offset) shard, log_offset, CASE WHEN json_valid(value) THEN value END AS v
        FROM topic_msgs WHERE topic = 'ods_base_db'),
routed AS (SELECT sink_table, json_extract_string(v, '$.data.' || coalesce(nullif(sink_pk, ''), 'id')) AS pk,
                  json_extract_string(v, '$.data.tm_id') AS tm_id, json_extract_string(v, '$.data.tm_name') AS tm_name,
                  string_split(sink_columns, ',') AS names, TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) AS ts, shard, log_offset
           FROM msg JOIN rule ON source_table = json_extract_string(v, '$.table') AND operate_type = json_extract_string(v, '$.type')
           WHERE json_type(v, '$.data') = 'OBJECT' AND lower(sink_type) = 'hbase'),
dim AS (SELECT sink_table, pk, CASE WHEN list_contains(names, 'tm_id') THEN tm_id END AS tm_id,
               CASE WHEN list_contains(names, 'tm_name') THEN tm_name END AS tm_name
        FROM routed WHERE pk IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sink_table, pk ORDER BY ts DESC NULLS LAST, shard DESC, log_offset DESC) = 1),
line AS (SELECT json_extract_string(o.after, '$.create_time')[1:10] AS dt, json_extract_string(d.after, '$.order_id') AS order_id,
                json_extract_string(d.after, '$.sku_id') AS sku_id, json_extract_string(d.after, '$.sku_num') AS n,
                json_extract_string(d.after, '$.order_price') AS price
         FROM d JOIN o ON json_extract_string(d.after, '$.order_id') =
                          coalesce(json_extract_string(o.after, '$.id'), json_extract_string(o.before, '$.id'))
         WHERE json_extract_string(o.after, '$.order_status') IN ('1', '2')),
sold AS (SELECT dt, tm_id, count(DISTINCT order_id) AS orders, CAST(sum(CAST(n AS BIGINT)) AS BIGINT) AS units,
                CAST(sum(CAST(n AS BIGINT) * CAST(price AS DECIMAL(18, 5))) AS DECIMAL(38, 5)) AS revenue
         FROM line LEFT JOIN (SELECT pk, tm_id FROM dim WHERE sink_table = 'dim_sku_info') ON pk = sku_id
         WHERE regexp_full_match(n, '[+-]?[0-9]+') AND regexp_full_match(price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         GROUP BY dt, tm_id)
SELECT dt, sold.tm_id, tm.tm_name, orders, units, revenue
FROM sold LEFT JOIN (SELECT pk, tm_name FROM dim WHERE sink_table = 'dim_base_trademark') tm ON tm.pk = sold.tm_id
"""


def brand_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    lines = cdc.paid_order_wide(read_table(spark, folder, "db_changes"), SOLD_STATUS)
    dimensions = routing.dimension_rows(read_table(spark, folder, "topic_msgs"), read_table(spark, folder, "routing_rules"))
    return reports.brand_sales_report(lines, dimensions)


_CURRENT_ORDERS_SQL = CURRENT_SQL.format(name="o", table="order_info")

# Pairs of products in the same sold order.
BOUGHT_TOGETHER_REPORT_SQL = "WITH " + _CURRENT_ORDERS_SQL + "," + CURRENT_SQL.format(name="d", table="order_detail") + """,
l AS (SELECT DISTINCT o.id AS order_id, json_extract_string(d.after, '$.sku_id') AS sku_id
      FROM d JOIN o ON json_extract_string(d.after, '$.order_id') = o.id
      WHERE json_extract_string(o.after, '$.order_status') IN ('1', '2') AND json_extract_string(d.after, '$.sku_id') IS NOT NULL),
n AS (SELECT sku_id, count(*) AS n FROM l GROUP BY sku_id)
SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together, count(*) / any_value(na.n) AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM l) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id JOIN n na ON na.sku_id = a.sku_id JOIN n nb ON nb.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id
"""

# Customers by their last sold order, the number of orders and what they spent.
CUSTOMER_SEGMENTS_JOB_SQL = "WITH " + _CURRENT_ORDERS_SQL + """,
t AS (SELECT TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) AS user_id,
             TRY_CAST(json_extract_string(after, '$.create_time') AS TIMESTAMP) AS create_time,
             TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(18, 5)) AS amount
      FROM o WHERE json_extract_string(after, '$.order_status') IN ('1', '2')),
c AS (SELECT user_id, max(create_time) AS last_order, count(*) AS orders, sum(amount) AS spend
      FROM t WHERE user_id IS NOT NULL AND create_time IS NOT NULL AND amount IS NOT NULL GROUP BY user_id)
SELECT *, """ + ", ".join(f"1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS {score}" for value, score in (
    ("last_order", "r_score"), ("orders", "f_score"), ("spend", "m_score"))) + " FROM c"


def bought_together_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bought_together(cdc.paid_order_wide(read_table(spark, folder, "db_changes"), SOLD_STATUS))


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segments(cdc.cdc_table(read_table(spark, folder, "db_changes")), SOLD_STATUS)
