"""Operational reports built on the reconciled, repaired and current data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.time import day_label, epoch_to_wall_clock
from rillflow.operators.scan import running_sum

_INTEGER = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def payment_match_latency(matches: DataFrame) -> DataFrame:
    """Per pay channel (trimmed, lower case) and UTC day of the pay: matches and the spread of
    receipt time minus pay time in seconds (negative when the receipt came first)."""
    m = matches.select(F.lower(F.trim("pay_channel")).alias("channel"),
                       day_label("pay_time", "seconds").alias("dt"),
                       (F.col("receipt_time") - F.col("pay_time")).alias("lag_s"))
    return m.groupBy("channel", "dt").agg(
        F.count(F.lit(1)).alias("matches"), F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"), F.avg("lag_s").alias("avg_lag_s"))


def order_status_daily(records: DataFrame) -> DataFrame:
    """Per UTC commit day and status: order changes that moved an order into that status (inserts,
    snapshots and updates whose status differs from the before image), and deletes as ``deleted``."""
    before = F.col("before")["order_status"]
    after = F.col("after")["order_status"]
    status = F.when(F.col("op") == "d", F.lit("deleted")).otherwise(after)
    entered = (F.col("op") == "d") | before.isNull() | (before != after)
    rows = records.where(entered & status.isNotNull()).select(
        day_label("ts_ms").alias("dt"), status.alias("status"))
    return rows.groupBy("dt", "status").agg(F.count(F.lit(1)).alias("changes"))


def sensor_hourly_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: readings, readings without a value, and the value's min, max and mean."""
    r = readings.where(F.col("ts").isNotNull()).select(
        "id", F.date_format(epoch_to_wall_clock("ts"), "yyyy-MM-dd HH").alias("hour"), "vc")
    return r.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("vc").isNull()).alias("missing"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"))


def new_device_retention(lines: DataFrame) -> DataFrame:
    """Per UTC day of a device's first new-visitor claim: devices first claimed that day, those
    active again on the next day, and those active again within the next seven days.

    Activity is reduced to distinct ``(device, day)`` pairs before it meets the one-row-per-device
    first claims, so a device with many messages costs no more than one with a message a day.
    """
    from rillflow.operators.applog import first_claims, parsed_logs

    parsed = parsed_logs(lines).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    first = first_claims(parsed).select("mid", F.floor(F.col("__first.ts") / 86_400_000).alias("first_day"))
    days = parsed.select("mid", F.floor(F.col("ts") / 86_400_000).alias("day")).distinct()
    later = days.join(first, "mid").where((F.col("day") > F.col("first_day")) & (F.col("day") <= F.col("first_day") + 7))
    per_device = later.groupBy("mid", "first_day").agg(
        F.max(F.col("day") == F.col("first_day") + 1).alias("next_day"))
    joined = first.join(per_device, ["mid", "first_day"], "left")
    return (joined.groupBy("first_day")
                  .agg(F.count(F.lit(1)).alias("new_devices"),
                       F.count_if(F.coalesce(F.col("next_day"), F.lit(False))).alias("returned_next_day"),
                       F.count_if(F.col("next_day").isNotNull()).alias("returned_within_7_days"))
                  .select(F.date_format(F.date_from_unix_date(F.col("first_day").cast("int")), "yyyy-MM-dd")
                          .alias("dt"), "new_devices", "returned_next_day", "returned_within_7_days"))


def brand_sales_report(lines: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Orders, units and revenue per day of the order and brand.

    ``lines`` are paid order lines as text and ``dimensions`` the rows ``(sink_table, pk, data)`` of the
    dimension tables. Lines of unknown products stay, under a null brand. Brand names are looked up
    after the sums, once for each row of the report.
    """
    def dimension(table: str, key: str, member: str) -> DataFrame:
        rows = dimensions.where(F.col("sink_table") == table)
        return rows.select(F.col("pk").alias(key), F.col("data")[member].alias(member))
    sold = lines.where(F.col("sku_num").rlike(_INTEGER) & F.col("order_price").rlike(_DECIMAL)).select(
        F.substring("create_time", 1, 10).alias("dt"), "order_id", "sku_id",
        F.col("sku_num").try_cast("bigint").alias("n"), F.col("order_price").try_cast("decimal(18,5)").alias("price"))
    sales = sold.join(dimension("dim_sku_info", "sku_id", "tm_id"), "sku_id", "left").groupBy("dt", "tm_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("n").alias("units"),
        F.sum(F.col("n").cast("decimal(19,0)") * F.col("price")).cast("decimal(38,5)").alias("revenue"))
    named = sales.join(dimension("dim_base_trademark", "tm_id", "tm_name"), "tm_id", "left")
    return named.select("dt", "tm_id", "tm_name", "orders", "units", "revenue")


def bought_together(lines: DataFrame) -> DataFrame:
    """Per ordered pair of products that share an order: the orders with both (``together``), their share of the orders with the
    first product (``confidence``), and how many times more often they meet than by chance (``lift``).

    Each pair is counted once, then written both ways.
    """
    bought = lines.where(F.col("sku_id").isNotNull()).groupBy("order_id", "sku_id").agg(F.lit(1).alias("one")).drop("one")
    a, b = bought.alias("a"), bought.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.sku_id") < F.col("b.sku_id"))).groupBy(
        F.col("a.sku_id").alias("one"), F.col("b.sku_id").alias("two")).agg(F.count(F.lit(1)).alias("together"))
    ways = F.inline(F.array(F.struct(F.col("one").alias("sku_id"), F.col("two").alias("other_sku_id")),
                            F.struct(F.col("two").alias("sku_id"), F.col("one").alias("other_sku_id"))))
    orders = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    everything = bought.agg(F.count_distinct("order_id").alias("all"))  # one row
    both = (pairs.select("together", ways).join(orders, "sku_id")
                 .join(orders.select(F.col("sku_id").alias("other_sku_id"), F.col("n").alias("other_n")), "other_sku_id").crossJoin(everything))
    return both.select("sku_id", "other_sku_id", "together", (F.col("together") / F.col("n")).alias("confidence"),
                       (F.col("together") * F.col("all") / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"))


def _with_score(rows: DataFrame, value: str, stretch: Column, out: str) -> DataFrame:
    """Rates ``value`` from 1 to 5 by the share of rows with a smaller one. ``stretch`` grows with the value and cuts
    the values into pieces that are counted in parallel."""
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("__stretch", stretch)
    ranked = running_sum(counts, [], "__stretch", [F.col(value)], "n", "upto").crossJoin(rows.agg(F.count(F.lit(1)).alias("all")))
    return rows.join(ranked.select(value, F.expr("CAST(1 + 5 * (upto - n) DIV all AS INT)").alias(out)), value)


def customer_segments(orders: DataFrame, sold: tuple[str, ...]) -> DataFrame:
    """Per customer with a ``sold`` order: the last order, their number and value, and a score from 1 to 5 for each of these.

    A score tells into which fifth of all customers a value falls; equal values get equal scores.
    """
    used = orders.where(F.col("order_status").isin(list(sold))).dropna(subset=["user_id", "create_time", "total_amount"])
    customers = used.groupBy("user_id").agg(F.max("create_time").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                                            F.sum("total_amount").cast("decimal(38,5)").alias("spend"))
    scored = _with_score(customers, "last_order", F.datediff(F.to_date("last_order"), F.lit("1970-01-01")), "r_score")
    scored = _with_score(scored, "orders", F.floor(F.col("orders") / 1000), "f_score")
    scored = _with_score(scored, "spend", F.floor(F.col("spend") / 100), "m_score")
    return scored.select("user_id", "last_order", "orders", "spend", "r_score", "f_score", "m_score")
