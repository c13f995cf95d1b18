"""App-log operators: parsing, new-visitor repair, start/page split and display rows.

App logs are JSON objects with a ``common`` block (device ``mid``, ``is_new`` flag, ...), an epoch-ms
``ts`` and either a ``start`` or a ``page`` block, optionally with ``displays``. A member of an
unexpected type never blanks the other members of the same message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.json import parse_object
from rillflow.functions.time import day_label
from rillflow.operators.filters import parsed_once, unique_copies

MESSAGE_ID = ["shard", "log_offset"]

_LOG = ("ts bigint, common struct<mid: string, is_new: string, uid: string>, page struct<page_id: string, item: string>, "
        "start map<string, string>, displays array<string>")
_DISPLAY = "display_type string, item string, item_type string, pos_id string"


def parse_app_log(df: DataFrame, value: str = "value", keep_value: bool = False) -> DataFrame:
    """Adds the typed fields of an app log to each row.

    ``parsed`` is true when ``value`` is a JSON object. ``ts`` is null unless it is a JSON integer.
    ``start_keys`` counts the members of ``start`` (null when it is not an object) and
    ``display_count`` the entries of ``displays`` (null when it is not an array), which stay available
    as ``_displays``. The parsed columns come out of a generator (:func:`parsed_once`), so later
    filters never re-run the parsing.
    """
    log = df.withColumn("__t", parse_object(F.col(value), _LOG))
    out = (log.withColumn("parsed", F.col("__t").isNotNull())
              .withColumn("mid", F.col("__t.common.mid"))
              .withColumn("is_new", F.col("__t.common.is_new"))
              .withColumn("uid", F.col("__t.common.uid"))
              .withColumn("ts", F.col("__t.ts"))
              .withColumn("page_id", F.col("__t.page.page_id"))
              .withColumn("page_item", F.col("__t.page.item"))
              .withColumn("start_keys", F.when(F.col("__t.start").isNotNull(), F.size(F.map_keys("__t.start"))))
              .withColumn("display_count", F.when(F.col("__t.displays").isNotNull(), F.size("__t.displays")))
              .withColumn("_displays", F.col("__t.displays"))).drop("__t")
    if not keep_value:
        out = out.drop(value)
    return parsed_once(out)


def is_start(start_keys: Column | str = "start_keys") -> Column:
    """A log belongs to the start stream when its ``start`` object has at least one member."""
    c = F.col(start_keys) if isinstance(start_keys, str) else start_keys
    return F.coalesce(c > 0, F.lit(False))


def json_log_scan(lines: DataFrame) -> DataFrame:
    """Typed fields of every landed message, repeats kept; works on a batch or a stream."""
    p = parse_app_log(lines.select("log_offset", "shard", "value"))
    return p.select("log_offset", "shard", "parsed", "mid", "is_new", "uid", "ts", "page_id",
                    "start_keys", "display_count")


def parsed_logs(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Narrow parsed fields of JSON-object messages, replayed copies still included."""
    cols = ["shard", "log_offset", "mid", "is_new", "ts", "page_id", "start_keys", *(extra or [])]
    p = parse_app_log(lines.select("shard", "log_offset", "value")).where(F.col("parsed"))
    return p.select(*cols)


def unique_parsed_logs(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Parsed JSON-object messages, one per ``(shard, log_offset)``.

    Messages are parsed and narrowed before the de-duplicating shuffle, so only the needed fields
    (not the raw text) cross the network.
    """
    return unique_copies(parsed_logs(lines, extra), MESSAGE_ID)


def first_claims(msgs: DataFrame) -> DataFrame:
    """Per device, the ``(ts, shard, log_offset)`` of its first exact ``"1"`` claim.

    A grouped ``min``, pre-aggregated on every mapper; replayed copies do not change a minimum, so
    the input need not be de-duplicated first.
    """
    order = F.struct("ts", "shard", "log_offset")
    return (msgs.where((F.col("is_new") == "1") & F.col("mid").isNotNull() & F.col("ts").isNotNull())
                .groupBy("mid").agg(F.min(order).alias("__first")))


def repair_new_visitor(msgs: DataFrame, claims: DataFrame | None = None, by_day: bool = False,
                       zone: str = "UTC") -> DataFrame:
    """Adds ``is_new_raw`` and the repaired ``is_new``.

    Per device ``mid`` in ``(ts, shard, log_offset)`` order, only the first exact ``"1"`` claim keeps
    ``"1"``; later ``"1"`` claims become ``"0"``. With ``by_day`` a later claim is rewritten only when
    it falls on a later local day than the first claim. Other values pass through unchanged.

    The per-device first claims are joined back on ``mid``; adaptive execution broadcasts them when
    they are small and otherwise splits the partition of a hot device across tasks, so no single
    task holds one device's whole history.
    """
    claims = first_claims(msgs) if claims is None else claims
    order = F.struct("ts", "shard", "log_offset")
    joined = msgs.withColumnRenamed("is_new", "is_new_raw").join(claims, "mid", "left")
    later = order > F.col("__first")
    if by_day:
        later = later & (day_label("ts", "milliseconds", zone) > day_label(F.col("__first.ts"),
                                                                            "milliseconds", zone))
    repaired = F.when((F.col("is_new_raw") == "1") & F.col("__first").isNotNull() & later,
                      F.lit("0")).otherwise(F.col("is_new_raw"))
    return joined.withColumn("is_new", repaired).drop("__first")


def new_visitor_fix(lines: DataFrame, by_day: bool = False, zone: str = "UTC") -> DataFrame:
    """Repaired new-visitor flags of every message with a device id and an integer ``ts``."""
    parsed = parsed_logs(lines).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    msgs = unique_copies(parsed, MESSAGE_ID)
    out = repair_new_visitor(msgs, first_claims(parsed), by_day=by_day, zone=zone)
    return out.select("shard", "log_offset", "mid", "ts", "is_new_raw", "is_new")


def log_split(lines: DataFrame) -> DataFrame:
    """Stream label (``start`` or ``page``) of every JSON-object message."""
    msgs = unique_parsed_logs(lines)
    return msgs.select("shard", "log_offset",
                       F.when(is_start(), F.lit("start")).otherwise(F.lit("page")).alias("stream"))


def explode_displays(msgs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-null ``displays`` entry of page-stream messages (needs ``_displays``).

    ``pos`` counts null entries too; the entry's own ``page_id`` is never used.
    """
    pages = msgs.where(~is_start())
    rows = (pages.select(*keep, F.posexplode("_displays").alias("pos", "__e"))
                 .where(F.col("__e").isNotNull())
                 .withColumn("__d", F.from_json(F.col("__e"), _DISPLAY)))
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"),
                       F.col("__d.display_type").alias("display_type"),
                       F.col("__d.item").alias("item"),
                       F.col("__d.item_type").alias("item_type"),
                       F.expr("try_cast(__d.pos_id AS INT)").alias("pos_id"))


def display_explode(lines: DataFrame) -> DataFrame:
    """Display rows of page logs, stamped with the parent's ``page.page_id``."""
    msgs = unique_parsed_logs(lines, extra=["_displays"])
    out = explode_displays(msgs, keep=["shard", "log_offset", "page_id"])
    return out.select("shard", "log_offset", "pos", "page_id", "display_type", "item", "item_type",
                      "pos_id")


def daily_new_devices(lines: DataFrame) -> DataFrame:
    """Per UTC day: active devices, devices with a repaired new-visitor flag, and start logs."""
    parsed = parsed_logs(lines).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    msgs = unique_copies(parsed, MESSAGE_ID)
    repaired = repair_new_visitor(msgs, first_claims(parsed)).withColumn("dt", day_label("ts"))
    return repaired.groupBy("dt").agg(
        F.count_distinct("mid").alias("active_devices"),
        F.count_distinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices"),
        F.count_if(is_start()).alias("start_logs"))


def page_display_counts(lines: DataFrame) -> DataFrame:
    """Display impressions and distinct items per UTC day, page and display type."""
    msgs = unique_parsed_logs(lines, extra=["_displays"]).where(F.col("ts").isNotNull())
    rows = explode_displays(msgs, keep=["ts", "page_id"]).withColumn("dt", day_label("ts"))
    return rows.groupBy("dt", "page_id", "display_type").agg(
        F.count(F.lit(1)).alias("displays"), F.count_distinct("item").alias("items"))
