"""Column clean-up steps for tracking events (``properties`` parsed to the ``props`` struct)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.text import scrub

# Property keys the tracking SDK sends and the wide row reads, in the order the SDK documents them.
PROPERTY_KEYS = [
    "pid", "platform", "business", "bd", "_bd", "sku_id", "skuid", "spu_id", "spuid",
    "$screen_width", "$screen_height", "$wifi", "$is_login_id", "$is_first_day", "$ip", "$lib",
    "$lib_version", "$app_version", "$country", "$province", "$city", "$os", "$os_version",
    "$browser", "$browser_version", "$bot_name", "$latest_search_keyword",
    "$latest_traffic_source_type", "$latest_referrer", "$latest_referrer_host", "$network_type",
    "$device_id", "$manufacturer", "$model", "$carrier",
]

# Every property is read as text first, so a malformed value can be told from a missing one and
# never blanks its siblings. A repeated key keeps its later value.
PROPERTIES_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PROPERTY_KEYS])

# Default promoted columns: output column -> property key.
DEFAULT_PROPERTY_COLUMNS = {
    "pid": "pid", "platform": "platform", "business": "business", "province": "$province",
    "city": "$city", "device_id": "$device_id", "network_type": "$network_type",
}


def prop(name: str, props: str = "props") -> Column:
    return F.col(props).getField(name)


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def json_property_columns(df: DataFrame, columns: dict[str, str] | None = None,
                          props: str = "props") -> DataFrame:
    """Promotes properties to top-level text columns; missing or null gives ``""``."""
    columns = columns or DEFAULT_PROPERTY_COLUMNS
    for out, key in columns.items():
        df = df.withColumn(out, text_or_empty(prop(key, props)))
    return df


def scrub_text_columns(df: DataFrame, event: str = "event", props: str = "props") -> DataFrame:
    """``event_clean`` and ``keyword_clean`` with tabs, line feeds and carriage returns removed."""
    return (df.withColumn("event_clean", scrub(event))
              .withColumn("keyword_clean", text_or_empty(scrub(prop("$latest_search_keyword", props)))))


def _ceil_number(col: Column) -> Column:
    number = F.when(col.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), col.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    rounded = F.when(finite, F.ceil(number)).try_cast("bigint")
    return F.coalesce(rounded, F.lit(0).cast("bigint"))


def _flag(col: Column) -> Column:
    return F.when(F.lower(col) == "true", F.lit(1)).otherwise(F.lit(0)).cast("int")


def normalize_device_columns(df: DataFrame, props: str = "props") -> DataFrame:
    """Screen sizes rounded up to whole numbers (0 when missing or not numeric) and device flags
    as 0/1 (1 only for boolean true or the text 'true' in any case)."""
    return (df.withColumn("screen_width", _ceil_number(prop("$screen_width", props)))
              .withColumn("screen_height", _ceil_number(prop("$screen_height", props)))
              .withColumn("wifi", _flag(prop("$wifi", props)))
              .withColumn("is_login_id", _flag(prop("$is_login_id", props)))
              .withColumn("is_first_day", _flag(prop("$is_first_day", props))))


def campaign_code_split(df: DataFrame, props: str = "props") -> DataFrame:
    """``bd`` (``bd``, else ``_bd``, else ``""``) split at dashes into ``bd_channel`` (first three parts,
    when there are 3 or 4) and ``bd_activity`` (fourth part, when there are exactly 4).

    Trailing empty parts are removed first; inner empty parts count.
    """
    bd = F.coalesce(prop("bd", props), prop("_bd", props), F.lit(""))
    parts = F.split(F.regexp_replace(bd, "-+$", ""), "-", -1)
    n = F.size(parts)
    channel = F.when(n.isin(3, 4), F.array_join(F.slice(parts, 1, 3), "-")).otherwise(F.lit(""))
    activity = F.when(n == 4, F.element_at(parts, 4)).otherwise(F.lit(""))
    return df.withColumn("bd", bd).withColumn("bd_channel", channel).withColumn("bd_activity", activity)


def product_id_resolve(df: DataFrame, props: str = "props") -> DataFrame:
    """``sku_id`` and ``spu_id`` from their alternative keys; drops events whose SKU fallback is short.

    ``spu_id`` is ``spu_id``, else ``spuid``, else the first 12 characters of the ``sku_id`` value,
    else of the ``skuid`` value. A fallback SKU shorter than 12 characters drops the event.
    """
    sku_key, skuid_key = prop("sku_id", props), prop("skuid", props)
    spu_direct = F.coalesce(prop("spu_id", props), prop("spuid", props))
    spu = F.coalesce(spu_direct, F.substring(F.coalesce(sku_key, skuid_key), 1, 12), F.lit(""))
    return (df.where(~short_sku(props))
              .withColumn("sku_id", F.coalesce(sku_key, skuid_key, F.lit("")))
              .withColumn("spu_id", spu))


def short_sku(props: str = "props") -> Column:
    """True for events that :func:`product_id_resolve` drops."""
    spu_direct = F.coalesce(prop("spu_id", props), prop("spuid", props))
    fallback = F.coalesce(prop("sku_id", props), prop("skuid", props))
    return spu_direct.isNull() & fallback.isNotNull() & (F.length(fallback) < 12)
