"""Change-capture reports over ``db_changes``, ``topic_msgs`` and ``routing_rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import binlog, cdc, routing
from rillflow.sources.tables import read_table

# Current change per id of one changelog table (commit order, deletes removed).
CURRENT_SQL = """
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY binlog_file DESC, binlog_pos DESC, row_in_event DESC) AS rn
    FROM (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) *,
                 coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id
          FROM db_changes WHERE tbl = '{table}')
    WHERE id IS NOT NULL
  ) WHERE rn = 1 AND op <> 'd'
)"""

# Typed current order table.
CDC_TABLE_SQL = "WITH " + CURRENT_SQL.format(name="o", table="order_info") + """
SELECT TRY_CAST(id AS BIGINT) AS id,
       TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(after, '$.create_time') AS TIMESTAMP) AS create_time,
       TRY_CAST(json_extract_string(after, '$.operate_time') AS TIMESTAMP) AS operate_time,
       TRY_CAST(json_extract_string(after, '$.province_id') AS INTEGER) AS province_id,
       json_extract_string(after, '$.order_status') AS order_status,
       TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(18, 5)) AS total_amount
FROM o
"""

# The typed current order table cast to the sink's text columns.
CONFORM_TO_SCHEMA_SQL = "WITH " + CURRENT_SQL.format(name="o", table="order_info") + """,
t AS (SELECT TRY_CAST(id AS BIGINT) AS id,
             TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) AS user_id,
             TRY_CAST(json_extract_string(after, '$.create_time') AS TIMESTAMP) AS create_time,
             TRY_CAST(json_extract_string(after, '$.operate_time') AS TIMESTAMP) AS operate_time,
             TRY_CAST(json_extract_string(after, '$.province_id') AS INTEGER) AS province_id,
             json_extract_string(after, '$.order_status') AS order_status,
             TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(18, 5)) AS total_amount
      FROM o)
SELECT CAST(id AS VARCHAR) AS order_id, CAST(user_id AS VARCHAR) AS buyer_id,
       strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created, strftime(operate_time, '%Y-%m-%d %H:%M:%S') AS updated,
       CAST(province_id AS VARCHAR) AS province, order_status AS status, CAST(total_amount AS VARCHAR) AS amount
FROM t
"""

# Current details of current paid orders.
PAID_ORDER_WIDE_SQL = ("WITH " + CURRENT_SQL.format(name="o", table="order_info") + ","
                       + CURRENT_SQL.format(name="d", table="order_detail") + """
SELECT d.id, json_extract_string(d.after, '$.order_id') AS order_id,
       json_extract_string(o.after, '$.user_id') AS user_id,
       json_extract_string(o.after, '$.province_id') AS province_id,
       json_extract_string(d.after, '$.sku_id') AS sku_id, json_extract_string(d.after, '$.sku_name') AS sku_name,
       json_extract_string(d.after, '$.sku_num') AS sku_num,
       json_extract_string(d.after, '$.order_price') AS order_price,
       json_extract_string(o.after, '$.create_time') AS create_time,
       json_extract_string(o.after, '$.operate_time') AS operate_time
FROM d JOIN o ON json_extract_string(d.after, '$.order_id') =
                 coalesce(json_extract_string(o.after, '$.id'), json_extract_string(o.before, '$.id'))
WHERE json_extract_string(o.after, '$.order_status') = '1'
""")

# Trailing one-day revenue per group of current revenue orders.
TRAILING_REVENUE_SQL = "WITH " + CURRENT_SQL.format(name="c", table="order_copy") + """,
u0 AS (SELECT TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
              TRY_CAST(json_extract_string(after, '$.createtimestamp') AS BIGINT) AS ts,
              TRY_CAST(json_extract_string(after, '$.true_cost') AS BIGINT) AS cost,
              TRY_CAST(json_extract_string(after, '$.groupbase') AS BIGINT) AS groupbase
       FROM c
       WHERE regexp_full_match(json_extract_string(after, '$.createtimestamp'), '[+-]?[0-9]+')
         AND regexp_full_match(json_extract_string(after, '$.true_cost'), '[+-]?[0-9]+')
         AND regexp_full_match(json_extract_string(after, '$.groupbase'), '[+-]?[0-9]+')),
u AS (SELECT * FROM u0 WHERE ts IS NOT NULL AND cost IS NOT NULL AND groupbase IS NOT NULL)
SELECT id, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS t, groupbase,
       CAST(sum(cost) OVER (PARTITION BY groupbase ORDER BY ts RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS sum_cost
FROM u
"""

_VALID_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM topic_msgs WHERE topic = 'ods_base_db'),
p AS (SELECT shard, log_offset, json_extract_string(v, '$.table') AS source_table,
             json_extract_string(v, '$.type') AS operate_type
      FROM m
      WHERE json_type(v) = 'OBJECT' AND json_extract_string(v, '$.table') IS NOT NULL
        AND json_type(v, '$.data') = 'OBJECT'
        AND len(list_filter(json_extract(v, '$.data.*'), lambda x: json_type(x) <> 'NULL')) > 0)
"""

# Valid change messages.
CDC_VALIDITY_FILTER_SQL = _VALID_SQL + "SELECT shard, log_offset, source_table, operate_type FROM p"

# Valid change messages tagged with their newest routing rule's sink.
CONFIG_ROUTE_SQL = _VALID_SQL + """,
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY rule_id DESC) AS rn
                     FROM routing_rules) WHERE rn = 1)
SELECT p.shard, p.log_offset, p.source_table, p.operate_type, lower(r.sink_type) AS sink_type, r.sink_table
FROM p JOIN r ON p.source_table = r.source_table AND p.operate_type = r.operate_type
"""

# Binlog messages that carry row changes.
BINLOG_DML_FILTER_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM topic_msgs WHERE topic = 'ods_binlog')
SELECT shard, log_offset, json_extract_string(v, '$.table') AS source_table,
       json_extract_string(v, '$.type') AS change_type,
       CAST(CASE WHEN json_type(v, '$.data') = 'ARRAY'
                 THEN len(list_filter(json_extract(v, '$.data[*]'), lambda x: json_type(x) <> 'NULL')) ELSE 0 END
            AS INTEGER) AS row_count
FROM m
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.isDdl') = 'BOOLEAN' AND NOT CAST(json_extract(v, '$.isDdl') AS BOOLEAN)
"""


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "db_changes")


def _topics(spark: SparkSession, folder: str):
    return read_table(spark, folder, "topic_msgs"), read_table(spark, folder, "routing_rules")


def cdc_changelog_scan(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.changelog_scan(_changes(spark, folder), "shopdb")


def cdc_table(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.cdc_table(_changes(spark, folder))


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.conform_to_schema(cdc.cdc_table(_changes(spark, folder)), cdc.ORDER_SINK_COLUMNS)


def paid_order_wide(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.paid_order_wide(_changes(spark, folder))


def trailing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.trailing_revenue(_changes(spark, folder))


def cdc_validity_filter(spark: SparkSession, folder: str) -> DataFrame:
    return routing.cdc_validity_filter(read_table(spark, folder, "topic_msgs"))


def config_route(spark: SparkSession, folder: str) -> DataFrame:
    return routing.config_route(*_topics(spark, folder))


def column_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    return routing.column_whitelist(*_topics(spark, folder))


def dim_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return routing.dimension_rows(*_topics(spark, folder))


def binlog_dml_filter(spark: SparkSession, folder: str) -> DataFrame:
    return binlog.binlog_dml_filter(read_table(spark, folder, "topic_msgs"))


def binlog_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return binlog.binlog_flatten(read_table(spark, folder, "topic_msgs"))


# One delimited line per non-null changed row of each binlog message.
BINLOG_FLATTEN_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM topic_msgs WHERE topic = 'ods_binlog'),
b AS (SELECT shard, log_offset, v,
             coalesce(json_extract_string(v, '$.id'), 'null') || ',' || coalesce(json_extract_string(v, '$.es'), 'null')
             || ',' || coalesce(json_extract_string(v, '$.ts'), 'null') || ',' || coalesce(json_extract_string(v, '$.type'), 'null')
             || '-->' || coalesce(json_extract_string(v, '$.sqlType.id'), 'null') AS head,
             json_extract(v, '$.data[*]') AS rows
      FROM m WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.isDdl') = 'BOOLEAN'
                   AND NOT CAST(json_extract(v, '$.isDdl') AS BOOLEAN)),
r AS (SELECT shard, log_offset, head, CAST(i AS INTEGER) AS row_pos, rows[i + 1] AS e
      FROM b, range(CASE WHEN rows IS NULL THEN 0 ELSE len(rows) END) AS t(i))
SELECT shard, log_offset, row_pos,
       head || array_to_string(list_transform(range(len(json_keys(e))), lambda j:
           ',' || json_keys(e)[j + 1] || '-->' || coalesce(json_extract_string(json_extract(e, '$.*')[j + 1], '$'), 'null')), '')
       AS line
FROM r WHERE json_type(e) <> 'NULL'
"""

# Binlog lines with the UTC day of the message's business time.
BINLOG_ARCHIVE_JOB_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, shard, log_offset) shard, log_offset,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM topic_msgs WHERE topic = 'ods_binlog'),
b AS (SELECT v,
             coalesce(json_extract_string(v, '$.id'), 'null') || ',' || coalesce(json_extract_string(v, '$.es'), 'null')
             || ',' || coalesce(json_extract_string(v, '$.ts'), 'null') || ',' || coalesce(json_extract_string(v, '$.type'), 'null')
             || '-->' || coalesce(json_extract_string(v, '$.sqlType.id'), 'null') AS head,
             json_extract(v, '$.data[*]') AS rows, TRY_CAST(json_extract_string(v, '$.es') AS BIGINT) AS es
      FROM m WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.isDdl') = 'BOOLEAN'
                   AND NOT CAST(json_extract(v, '$.isDdl') AS BOOLEAN)),
r AS (SELECT head, es, rows[i + 1] AS e FROM b, range(CASE WHEN rows IS NULL THEN 0 ELSE len(rows) END) AS t(i))
SELECT strftime(make_timestamp(es * 1000), '%Y-%m-%d') AS dt,
       head || array_to_string(list_transform(range(len(json_keys(e))), lambda j:
           ',' || json_keys(e)[j + 1] || '-->' || coalesce(json_extract_string(json_extract(e, '$.*')[j + 1], '$'), 'null')), '')
       AS line
FROM r WHERE json_type(e) <> 'NULL'
"""

# Current orders with the chosen status, as stored text, stamped with the fixed processing time.
CDC_SNAPSHOT_JOB_SQL = """
WITH c AS (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) * FROM db_changes WHERE tbl = 'order_info'),
l AS (SELECT * FROM (
        SELECT *, coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
               row_number() OVER (PARTITION BY coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id'))
                                  ORDER BY binlog_file DESC, binlog_pos DESC, row_in_event DESC) AS rn
        FROM c) WHERE rn = 1 AND op <> 'd')
SELECT k AS id, json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.order_status') AS order_status,
       json_extract_string(after, '$.total_amount') AS total_amount, TIMESTAMP '2025-03-17 00:00:00' AS proc_ts
FROM l WHERE json_extract_string(after, '$.order_status') = '1'
"""

# The keyed order table after every change: text columns of the current after image.
JDBC_UPSERT_SINK_SQL = """
WITH c AS (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) * FROM db_changes WHERE tbl = 'order_info'),
l AS (SELECT * FROM (
        SELECT *, coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
               row_number() OVER (PARTITION BY coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id'))
                                  ORDER BY binlog_file DESC, binlog_pos DESC, row_in_event DESC) AS rn
        FROM c) WHERE rn = 1 AND op <> 'd' AND k IS NOT NULL)
SELECT k AS id, json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.create_time') AS create_time,
       json_extract_string(after, '$.operate_time') AS operate_time, json_extract_string(after, '$.province_id') AS province_id,
       json_extract_string(after, '$.order_status') AS order_status, json_extract_string(after, '$.total_amount') AS total_amount
FROM l
"""


def cdc_gap_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of lost or misordered changes in the whole captured log."""
    return cdc.change_gaps(read_table(spark, folder, "db_changes"))


def _members_sql(image: str) -> str:
    value = f"json_extract_string({image}, '$.\"' || k || '\"')"
    return f"list_sort(list_filter(list_transform(coalesce(json_keys({image}), []), lambda k: k || '=' || {value}), lambda x: x IS NOT NULL))"


# Changes that contradict the one before them.
CDC_GAP_AUDIT_JOB_SQL = f"""
WITH c AS (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) *,
                  coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id FROM db_changes),
m AS (SELECT *, {_members_sql("before")} AS was, {_members_sql("after")} AS image FROM c WHERE id IS NOT NULL),
p AS (SELECT *, lag(op) OVER w AS last_op, lag(image) OVER w AS last_image FROM m
      WINDOW w AS (PARTITION BY db, tbl, id ORDER BY binlog_file, binlog_pos, row_in_event)),
f AS (SELECT *, CASE WHEN op IN ('u', 'd') AND coalesce(last_op, 'd') = 'd' THEN 'missing'
                     WHEN op = 'c' AND coalesce(last_op, 'd') <> 'd' THEN 'unexpected'
                     WHEN op IN ('u', 'd') AND was <> last_image THEN 'different' END AS problem FROM p)
SELECT binlog_file AS seq_file, binlog_pos AS seq_pos, row_in_event AS seq_row, db, tbl, id, problem FROM f WHERE problem IS NOT NULL
"""
