"""How devices move through the shop: visits, the purchase path and the campaigns that led to payments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions import tracking as ft
from rillflow.functions.time import day_label
from rillflow.operators.applog import MESSAGE_ID, explode_displays, is_start, parsed_logs, unique_parsed_logs
from rillflow.operators.filters import parsed_once
from rillflow.operators.scan import running_max
from rillflow.operators.tracking import tracking_events
from rillflow.operators.windows import DAY_MS, HOUR_MS, session_starts

PURCHASE_PATH = ("home", "good_list", "good_detail", "cart", "trade", "payment")
PAYMENT_EVENT = "pay_success"
_ORDER = ["ts", *MESSAGE_ID]


def page_views(lines: DataFrame) -> DataFrame:
    """Page-stream messages that name a device and an integer time, one for each message id."""
    used = ~is_start() & F.col("mid").isNotNull() & F.col("ts").isNotNull()
    return parsed_logs(lines).where(used).select(*_ORDER, "mid", "page_id").dropDuplicates(MESSAGE_ID)


def device_visits(lines: DataFrame, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Page views of each device grouped into visits that end after ``gap_ms`` without a view.

    Views exactly one gap apart share a visit, and a visit may cross midnight. Visit starts are found
    hour by hour, so a device with very many views is spread over many tasks.
    """
    views = session_starts(page_views(lines), ["mid"], "ts", _ORDER, gap_ms, HOUR_MS, "visit_start")
    at = F.struct(*_ORDER)
    return views.groupBy("mid", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("views"),
        F.min_by("page_id", at).alias("entry_page"), F.max_by("page_id", at).alias("exit_page"))


def page_funnel_daily(lines: DataFrame, path: Sequence[str] = PURCHASE_PATH) -> DataFrame:
    """Per UTC day and step of ``path``, the devices that reached the step's page after all steps before it.

    Each step is a grouped minimum over the views of its page that come after the device's previous
    step. All steps read one shuffle of the parsed views, and no task gathers the views of a device.
    """
    views = page_views(lines).withColumn("dt", day_label("ts")).withColumn("at", F.struct(*_ORDER))
    reached, counts = None, []
    for step, page in enumerate(path, 1):
        seen = views.where(F.col("page_id") == page).select("mid", "dt", "at")
        if reached is not None:
            seen = seen.join(reached, ["mid", "dt"]).where(F.col("at") > F.col("before"))
        reached = seen.groupBy("mid", "dt").agg(F.min("at").alias("before"))
        counts.append(reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices")).withColumn("step", F.lit(step)))
    steps = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(page).alias("page_id")) for step, page in enumerate(path, 1)])
    days = views.select("dt").distinct().select("dt", F.inline(steps))
    return (days.join(reduce(DataFrame.unionByName, counts), ["dt", "step"], "left")
                .select("dt", "step", "page_id", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")))


def campaign_attribution(envelopes: DataFrame, lookback_ms: int = 7 * DAY_MS) -> DataFrame:
    """Every payment with the last campaign its device came through, at most ``lookback_ms`` earlier.

    A payment that carries a campaign itself is credited to that one. Without a campaign in time,
    ``touch_time`` is null and the campaign columns are empty. The last campaign so far is a running
    maximum taken day by day, so a device with very many events is spread over many tasks.
    """
    events = ft.campaign_code_split(ft.scrub_text_columns(tracking_events(envelopes)))
    events = events.select("recv_id", "idx", "time", ft.prop("$device_id").alias("device_id"), "bd_channel", "bd_activity",
                           (F.col("event_clean") == PAYMENT_EVENT).alias("paid"))
    events = parsed_once(events).where((F.col("device_id") != "") & (F.col("paid") | (F.col("bd_channel") != "")))
    order = ["time", "recv_id", "idx"]
    touch = F.when(F.col("bd_channel") != "", F.struct(*order, "bd_channel", "bd_activity"))
    rows = events.select("device_id", *order, "paid", touch.alias("touch"), F.floor(F.col("time") / DAY_MS).alias("day"))
    rows = running_max(rows, ["device_id"], "day", [F.col(c) for c in order], "touch", "last").where("paid")
    credit = F.when(F.col("last.time") >= F.col("time") - lookback_ms, F.col("last"))
    return rows.withColumn("credit", credit).select(
        "recv_id", "idx", "device_id", "time", F.col("credit.time").alias("touch_time"),
        ft.text_or_empty(F.col("credit.bd_channel")).alias("bd_channel"),
        ft.text_or_empty(F.col("credit.bd_activity")).alias("bd_activity"))


def display_click_through(lines: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Per UTC day, display type and position: products shown (``impressions``), and how many of them were then ``opened``.

    Opening a product's page counts for the last time it was shown on the same device in an earlier message, unless that was
    more than ``within_ms`` before. That last time is found day by day, so a device with very many
    messages is spread over many tasks.
    """
    logs = unique_parsed_logs(lines, extra=["page_item", "_displays"]).where(~is_start() & F.col("mid").isNotNull() & F.col("ts").isNotNull())
    shown = explode_displays(logs, keep=["mid", *_ORDER]).where((F.col("item_type") == "sku_id") & F.col("item").isNotNull())
    shown = shown.select("mid", "item", *_ORDER, "pos", F.struct(*_ORDER, "pos", "display_type", "pos_id").alias("display"))
    # An opened page comes before what the same message shows.
    opened = logs.where((F.col("page_id") == "good_detail") & F.col("page_item").isNotNull()).select(
        "mid", F.col("page_item").alias("item"), *_ORDER, F.lit(-1).alias("pos"), F.lit(None).cast(shown.schema["display"].dataType).alias("display"))
    both = shown.unionByName(opened).withColumn("__day", F.floor(F.col("ts") / DAY_MS))
    seen = running_max(both, ["mid", "item"], "__day", [F.col(c) for c in (*_ORDER, "pos")], "display", "last")
    credited = seen.where(F.col("display").isNull() & (F.col("last.ts") >= F.col("ts") - within_ms))
    # A display is credited once, however often its product is opened.
    credits = credited.groupBy("mid", "item", F.col("last").alias("display")).agg(F.lit(0).alias("shown"), F.lit(1).alias("opened"))
    counted = shown.select("display", F.lit(1).alias("shown"), F.lit(0).alias("opened")).unionByName(credits.drop("mid", "item"))
    return counted.groupBy(day_label("display.ts").alias("dt"), "display.display_type", "display.pos_id").agg(
        F.sum("shown").alias("impressions"), F.sum("opened").alias("opened"))
