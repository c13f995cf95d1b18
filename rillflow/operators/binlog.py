"""Binlog messages: dropping schema changes and flattening changed rows into delimited lines.

A binlog message is ``{data[...], database, es, id, isDdl, mysqlType, old, pkNames, sql, sqlType,
table, ts, type}``; ``data`` holds one object per changed row, with text values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.json import parse_object
from rillflow.functions.time import day_label
from rillflow.operators.filters import parsed_once, unique_copies

BINLOG_TOPIC = "ods_binlog"
MESSAGE_ID = ["topic", "shard", "log_offset"]

# ``isDdl`` must be a JSON boolean; with any other value the message is not a row change.
_BINLOG = ("id string, es string, ts string, type string, table string, isDdl boolean, "
           "data array<string>, sqlType map<string, string>")


def binlog_messages(msgs: DataFrame, topic: str = BINLOG_TOPIC) -> DataFrame:
    """Distinct binlog messages whose ``isDdl`` is boolean false, with parsed members."""
    m = unique_copies(msgs.where(F.col("topic") == topic).select("topic", "shard", "log_offset", "value"),
                      MESSAGE_ID)
    parsed = m.select("shard", "log_offset", parse_object(F.col("value"), _BINLOG).alias("b"))
    return parsed_once(parsed.where(~F.col("b.isDdl")).select("shard", "log_offset", "b.*"))


def binlog_dml_filter(msgs: DataFrame) -> DataFrame:
    rows = F.coalesce("data", F.array().cast("array<string>"))
    count = F.size(F.filter(rows, lambda e: e.isNotNull())).cast("int")
    return binlog_messages(msgs).select("shard", "log_offset", F.col("table").alias("source_table"),
                                        F.col("type").alias("change_type"), count.alias("row_count"))


def binlog_lines(msgs: DataFrame, sep: str = ",") -> DataFrame:
    """One line per non-null ``data`` entry: ``id, es, ts, type-->sqlType.id``, then
    ``name-->value`` per member in source order (a null value is written ``null``)."""
    b = binlog_messages(msgs)
    sql_id = F.col("sqlType")["id"]
    header = F.concat_ws(sep, F.coalesce("id", F.lit("null")), F.coalesce("es", F.lit("null")),
                         F.coalesce("ts", F.lit("null")),
                         F.concat(F.coalesce("type", F.lit("null")), F.lit("-->"),
                                  F.coalesce(sql_id, F.lit("null"))))
    rows = b.select("shard", "log_offset", "es", header.alias("__head"),
                    F.posexplode("data").alias("row_pos", "__e"))
    rows = rows.where(F.col("__e").isNotNull())
    members = F.map_entries(F.from_json(F.col("__e"), "map<string,string>"))
    tail = F.array_join(F.transform(members, lambda kv: F.concat(
        F.lit(sep), kv["key"], F.lit("-->"), F.coalesce(kv["value"], F.lit("null")))), "")
    return rows.select("shard", "log_offset", F.col("row_pos").cast("int").alias("row_pos"),
                       F.concat(F.col("__head"), F.coalesce(tail, F.lit(""))).alias("line"),
                       F.col("es").try_cast("bigint").alias("es_ms"))


def binlog_flatten(msgs: DataFrame, sep: str = ",") -> DataFrame:
    return binlog_lines(msgs, sep).select("shard", "log_offset", "row_pos", "line")


def archive_lines(msgs: DataFrame, sep: str = ",") -> DataFrame:
    """Flattened lines with ``dt``: the UTC day of the message's business time ``es`` (epoch ms)."""
    lines = binlog_lines(msgs, sep)
    return lines.select(day_label("es_ms").alias("dt"), "line")
