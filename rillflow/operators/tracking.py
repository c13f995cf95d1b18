"""Tracking ETL: unpacking SDK envelopes into events and building the wide tracking row.

An envelope's ``body`` is a JSON object whose ``sa`` member is *text* holding a JSON array of events.
Each element is parsed on its own, so a malformed element drops alone. An element is an event when
it is an object with an integer ``time`` (epoch ms), a non-null ``event`` and an object
``properties``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import tracking as ft
from rillflow.functions.json import once, parse_array, parse_object, text_member
from rillflow.functions.text import scrub
from rillflow.functions.time import DEFAULT_NOW, epoch_to_wall_clock, instant_to_wall_clock
from rillflow.operators.filters import parsed_once

_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt"}
_ELEMENT = "time bigint, event string, properties string, _corrupt string"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Product-type codes and the display labels they map to; other codes pass through unchanged.
PRODUCT_TYPE_LABELS = {"LITE_COURSE": "轻课", "TRAINING": "训练营"}

def envelope_elements(envelopes: DataFrame) -> DataFrame:
    """One row per element of every well-formed envelope: ``recv_id``, ``idx`` and the raw element.

    Bodies that are not JSON objects, lack ``sa``, or whose ``sa`` is not JSON-array text give no rows.
    """
    # Spark would put a filter before a plain explode, and so parse every body again.
    return envelope_rows(envelopes).where(F.col("idx").isNotNull()).drop("__parsed")


def parse_elements(elements: DataFrame) -> DataFrame:
    """Adds ``is_event`` and, for events, ``time``, ``event``, ``properties`` (raw) and ``props``."""
    e = F.from_json(F.col("__elem"), _ELEMENT, _CORRUPT)
    # Properties held as text look the same in ``__e``, but are no object.
    parsed = elements.withColumn("__e", e).withColumn("__o", parse_object(F.col("__elem"), "properties map<string, string>"))
    ok = (F.col("__e").isNotNull() & F.col("__e._corrupt").isNull() & F.col("__e.time").isNotNull()
          & F.col("__e.event").isNotNull() & F.col("__o.properties").isNotNull())
    return parsed_once(parsed.withColumn("is_event", F.coalesce(ok, F.lit(False)))
                             .withColumn("time", F.col("__e.time"))
                             .withColumn("event", F.col("__e.event"))
                             .withColumn("properties", F.col("__e.properties"))
                             .withColumn("props", F.from_json(F.col("__e.properties"), ft.PROPERTIES_SCHEMA))
                             .drop("__e", "__o"))


def tracking_events(envelopes: DataFrame) -> DataFrame:
    """Well-formed tracking events: ``recv_id, recv_ts, idx, time, event, properties, props``."""
    return (parse_elements(envelope_elements(envelopes)).where(F.col("is_event"))
            .select("recv_id", "recv_ts", "idx", "time", "event", "properties", "props"))


def tracking_explode(envelopes: DataFrame) -> DataFrame:
    """Events with ``pid`` and the number of distinct property keys."""
    ev = tracking_events(envelopes)
    return ev.select("recv_id", "idx", "time", "event", ft.prop("pid").alias("pid"),
                     F.size(F.array_distinct(F.json_object_keys("properties"))).cast("int").alias("n_props"))


def _epoch_ms(now: dt.datetime) -> int:
    return int(now.timestamp() * 1000)


def in_time_range(now: dt.datetime = DEFAULT_NOW, past_ms: int = 10 * DAY_MS,
                  future_ms: int = HOUR_MS, time: str = "time") -> Column:
    """``now - past <= time < now + future`` in epoch milliseconds."""
    t = _epoch_ms(now)
    return (F.col(time) >= F.lit(t - past_ms)) & (F.col(time) < F.lit(t + future_ms))


def time_range_filter(events: DataFrame, now: dt.datetime = DEFAULT_NOW, past_ms: int = 10 * DAY_MS,
                      future_ms: int = HOUR_MS) -> DataFrame:
    return events.where(in_time_range(now, past_ms, future_ms))


def product_types(dim: DataFrame) -> DataFrame:
    """Current type per product: rows without an id are ignored and the latest ``updated_at`` wins."""
    return (dim.where(F.col("spuid").isNotNull() & (F.col("spuid") != ""))
               .groupBy("spuid").agg(F.max_by("sputype", "updated_at").alias("sputype")))


def type_label(code: Column) -> Column:
    label = F.coalesce(code, F.lit(""))
    for raw, shown in PRODUCT_TYPE_LABELS.items():
        label = F.when(code == raw, F.lit(shown)).otherwise(label)
    return label


def dim_enrich(events: DataFrame, dim: DataFrame, key: str = "spu_id",
               row_id: tuple[str, ...] = ("recv_id", "idx")) -> DataFrame:
    """Left lookup of ``spu_type`` for every event; no event is dropped.

    Events with an empty product id cannot match. Rather than sharing one empty (or null) join key,
    which would pile them onto a single join task, each gets a key made from its own ``row_id`` on a
    side of the join that no dimension row is on. The dimension side is one row per product;
    adaptive execution broadcasts it when its run-time size is under the broadcast threshold and
    uses a shuffled join otherwise.
    """
    types = product_types(dim).select(F.lit(0).alias("__side"), F.col("spuid").alias("__k"), "sputype")
    empty = F.col(key).isNull() | (F.col(key) == "")
    own = F.concat_ws("-", *[F.col(c).cast("string") for c in row_id])
    keyed = events.withColumn("__side", F.when(empty, F.lit(1)).otherwise(F.lit(0))) \
                  .withColumn("__k", F.when(empty, own).otherwise(F.col(key)))
    joined = keyed.join(types, ["__side", "__k"], "left")
    label = F.when(F.col("__side") == 1, F.lit("")).otherwise(type_label(F.col("sputype")))
    return joined.withColumn("spu_type", label).drop("__side", "__k", "sputype")


def wide_row(events: DataFrame, dim: DataFrame, now: dt.datetime = DEFAULT_NOW, zone: str = "UTC",
             past_ms: int = 10 * DAY_MS, future_ms: int = HOUR_MS, project: str = "shop") -> DataFrame:
    """The 42-column tracking wide row (plus ``recv_id`` and ``idx``) from parsed events.

    Steps: time-range filter, text scrubbing, property promotion, device normalisation, campaign
    split, product id resolution (dropping short SKU fallbacks) and the product-type lookup.
    ``project`` is the value of the column of that name. ``dt``, ``dtt`` and ``hour`` are the load partitions of ``now``, not of the event time.
    """
    ev = time_range_filter(events, now, past_ms, future_ms)
    ev = ft.normalize_device_columns(ft.product_id_resolve(ev))
    ev = ft.campaign_code_split(ev)
    ev = dim_enrich(ev, dim)
    load = instant_to_wall_clock(F.lit(now).cast("timestamp"), zone)
    p = ft.prop
    t = ft.text_or_empty
    return ev.select(
        "recv_id", "idx",
        F.date_format(load, "yyyy-MM-dd").alias("dt"),
        F.date_format(epoch_to_wall_clock("time", "milliseconds", zone), "yyyy-MM-dd HH:mm:ss").alias("time"),
        scrub("event").alias("event"),
        F.lit(project).alias("project"),
        t(p("pid")).alias("pid"), t(p("platform")).alias("platform"), t(p("$ip")).alias("ip"),
        t(p("$lib_version")).alias("lib_version"), t(p("$lib")).alias("lib"),
        t(p("$country")).alias("country"), "screen_width", "screen_height",
        t(p("$app_version")).alias("app_version"),
        t(scrub(p("$latest_search_keyword"))).alias("latest_search_keyword"),
        t(p("$os")).alias("os"), t(p("$os_version")).alias("os_version"),
        "wifi", "is_login_id", "is_first_day",
        t(p("$latest_traffic_source_type")).alias("latest_traffic_source_type"),
        t(p("$browser")).alias("browser"), t(p("$browser_version")).alias("browser_version"),
        t(p("$bot_name")).alias("bot_name"), t(p("$province")).alias("province"),
        t(p("$city")).alias("city"), t(p("$latest_referrer")).alias("latest_referrer"),
        t(p("$latest_referrer_host")).alias("latest_referrer_host"),
        t(p("$network_type")).alias("network_type"), t(p("$device_id")).alias("device_id"),
        t(p("$manufacturer")).alias("manufacturer"), t(p("$model")).alias("model"),
        t(p("$carrier")).alias("carrier"), t(p("business")).alias("business"),
        F.col("properties").alias("extra_01"),
        F.date_format(load, "yyyy-MM-dd").alias("dtt"),
        F.date_format(load, "HH").alias("hour"),
        "sku_id", "spu_id", "spu_type",
        F.col("bd").alias("_bd"), F.col("bd_channel").alias("_bd_channel"),
        F.col("bd_activity").alias("_bd_activity"))


def envelope_rows(envelopes: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every envelope with each of its elements, keeping envelopes without elements as one row.

    ``__parsed`` marks bodies that hold a JSON-array ``sa``; ``idx`` is null on the row of an
    envelope without elements. With ``keep_body``, ``__is_object`` tells whether the body is a JSON object, and
    ``__body`` keeps one that isn't parsed. Works on a stream as well as a batch.
    """
    def read(found: Column) -> Column:
        return F.struct(found.isNotNull().alias("is_object"), parse_array(text_member(found["sa"])).alias("events"))
    rows = envelopes.withColumn("__b", once(parse_object(F.col("body"), "sa variant"), read))
    parsed = F.col("__b.events").isNotNull()
    rows = rows.select("recv_id", "recv_ts", parsed.alias("__parsed"), F.posexplode_outer("__b.events").alias("idx", "__elem"),
                       *([F.col("__b.is_object").alias("__is_object"), F.when(~parsed, F.col("body")).alias("__body")] if keep_body else []))
    return rows.withColumn("idx", F.col("idx").cast("int"))


def rejected_rows(rows: DataFrame, now: dt.datetime = DEFAULT_NOW, past_ms: int = 10 * DAY_MS, future_ms: int = HOUR_MS) -> DataFrame:
    """What of parsed :func:`envelope_rows` (with bodies) isn't loaded: ``recv_id``, ``idx``, ``reason`` and ``raw``.

    An envelope has ``idx`` -1 and the reason 'body' (no JSON object) or 'sa' (no text of a JSON array in it), an
    element 'event' (no well-formed event), 'time' (out of range) or 'sku' (too short). ``raw`` is the body or
    element as it came, so that it can be mended and loaded again.
    """
    is_element = F.col("idx").isNotNull()
    reason = (F.when(~is_element, F.when(~F.col("__parsed"), F.when(F.col("__is_object"), "sa").otherwise("body")))
              .when(~F.col("is_event"), "event").when(~in_time_range(now, past_ms, future_ms), "time").when(ft.short_sku(), "sku"))
    quoted = F.to_json(F.array("__elem"))
    element = F.when(F.col("__elem").isNull(), "null").when(F.get_json_object("__elem", "$").isNull(), F.expr("substring(q, 2, length(q) - 2)")).otherwise(F.col("__elem"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).withColumn("q", quoted)
            .select("recv_id", F.coalesce("idx", F.lit(-1)).alias("idx"), "reason", F.when(is_element, element).otherwise(F.col("__body")).alias("raw")))


def counter_columns(now: dt.datetime = DEFAULT_NOW, past_ms: int = 10 * DAY_MS,
                    future_ms: int = HOUR_MS) -> list[Column]:
    """The five job counters as aggregate expressions over parsed :func:`envelope_rows`."""
    head = F.col("idx").isNull() | (F.col("idx") == 0)
    has_elem = F.col("idx").isNotNull()
    kept = has_elem & F.col("is_event") & in_time_range(now, past_ms, future_ms) & ~ft.short_sku()
    return [F.count_if(head).alias("raw_envelopes"),
            F.count_if(head & F.col("__parsed")).alias("parsed_envelopes"),
            F.count_if(has_elem).alias("raw_events"),
            F.count_if(has_elem & F.col("is_event")).alias("parsed_events"),
            F.count_if(F.coalesce(kept, F.lit(False))).alias("kept_events")]


def etl_counters(envelopes: DataFrame, now: dt.datetime = DEFAULT_NOW, past_ms: int = 10 * DAY_MS,
                 future_ms: int = HOUR_MS) -> DataFrame:
    """Raw and parsed envelopes, and raw, parsed and kept events, as one row.

    ``recv_id`` identifies an envelope. Each envelope is exploded with ``posexplode_outer``, so one
    with a missing or empty array still gives a row; a single partial-then-final aggregation then
    counts everything, with no join and no shuffle of the envelope bodies.
    """
    return parse_elements(envelope_rows(envelopes)).agg(*counter_columns(now, past_ms, future_ms))


def tracking_event_hourly_counts(events: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Kept events and distinct non-empty devices per UTC event hour and scrubbed event name."""
    kept = time_range_filter(events, now).where(~ft.short_sku())
    rows = kept.select(
        F.date_format(epoch_to_wall_clock("time"), "yyyy-MM-dd HH").alias("hour"),
        scrub("event").alias("event_clean"),
        F.when(ft.prop("$device_id") != "", ft.prop("$device_id")).alias("__device"))
    return rows.groupBy("hour", "event_clean").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("__device").alias("devices"))
