"""Payment reconciliation: pairing pay events with provider receipts by transaction id.

Per ``tx_id``, pays and receipts are walked together in ``(event_time, pays first, line_no)`` order.
Each side holds at most one pending record: an arriving record matches the other side's pending one
(which is consumed, and the arriving one is not kept) or else replaces its own side's pending one.

That walk has a closed form over *runs* of consecutive same-side records. A run starts with the
other side pending exactly when the previous run ended with something pending; it then matches its
first record with the previous run's last record. A run ends with something pending unless it is a
single record that was consumed by a match. So, counting from the most recent run that is the
first of its ``tx_id`` or has two or more records (which always ends pending), single-record runs
alternate between ending pending and not. Everything is chunked window scans and grouping; no
record stream is replayed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import look_back, run_numbers

PAY, RECEIPT = 0, 1


def pays(order_events: DataFrame) -> DataFrame:
    """Pay events with a usable transaction id (non-null and non-empty)."""
    return (order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                               & (F.col("tx_id") != ""))
                        .select("tx_id", "order_id", "line_no", "event_time"))


def receipts_with_id(receipts: DataFrame) -> DataFrame:
    """Receipts with a non-empty transaction id."""
    return (receipts.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
                    .select("tx_id", "line_no", "pay_channel", "event_time"))


def tagged(pays: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the same columns, ``side`` telling them apart."""
    return (pays.select("tx_id", F.lit(PAY).alias("side"), "line_no", "event_time", "order_id", F.lit(None).cast("string").alias("pay_channel")),
            receipts.select("tx_id", F.lit(RECEIPT).alias("side"), "line_no", "event_time", F.lit(None).cast("bigint").alias("order_id"), "pay_channel"))


def _records(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    p, r = tagged(pays(order_events), receipts_with_id(receipts))
    return p.unionByName(r)


def _run_records(rec: DataFrame) -> DataFrame:
    key = F.struct("event_time", "side", "line_no")
    record = F.struct("side", "line_no", "event_time", "order_id", "pay_channel")
    return rec.groupBy("tx_id", "__run").agg(
        F.count(F.lit(1)).alias("__len"), F.min_by(record, key).alias("__first"),
        F.max_by(record, key).alias("__last"))


def _runs(order_events: DataFrame, receipts: DataFrame, chunk_s: int = 3600, runs_per_chunk: int = 1024) -> DataFrame:
    """One row per run of same-side records: its first and last record and whether a match starts it.

    Every step is a chunked scan (:mod:`rillflow.operators.scan`), so a transaction id holding a large
    share of the records is spread over many tasks: records are chunked by event hour and runs by
    blocks of ``runs_per_chunk``.
    """
    rec = _records(order_events, receipts).withColumn("__c", F.floor(F.col("event_time") / chunk_s))
    rec = run_numbers(rec, ["tx_id"], "__c", ["event_time", "side", "line_no"], "side", "__run")
    runs = _run_records(rec).withColumn("__rc", F.floor(F.col("__run") / runs_per_chunk))
    anchor = F.when((F.col("__run") == 1) | (F.col("__len") >= 2), F.col("__run"))
    runs = look_back(runs, ["tx_id"], "__rc", ["__run"], "__last", anchor, "__prev_last", "__anchor")
    # The run before ended with something pending if it is an even number of runs after the last anchor.
    return runs.withColumn("__match", F.coalesce((F.col("__run") - 1 - F.col("__anchor")) % 2 == 0, F.lit(False)))


def payment_reconcile(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per match of a pay and a receipt with the same ``tx_id``."""
    m = _runs(order_events, receipts).where(F.col("__match"))
    pay = F.when(F.col("__first.side") == PAY, F.col("__first")).otherwise(F.col("__prev_last"))
    rcp = F.when(F.col("__first.side") == RECEIPT, F.col("__first")).otherwise(F.col("__prev_last"))
    m = m.select("tx_id", pay.alias("p"), rcp.alias("r"))
    return m.select("tx_id", F.col("p.order_id").alias("order_id"), F.col("p.line_no").alias("pay_line_no"),
                    F.col("r.line_no").alias("receipt_line_no"), F.col("r.pay_channel").alias("pay_channel"),
                    F.col("p.event_time").alias("pay_time"), F.col("r.event_time").alias("receipt_time"))


def payment_unmatched(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays and receipts that take part in no match (replaced while pending, or still pending)."""
    matches = payment_reconcile(order_events, receipts)
    lines = F.array(F.struct(F.lit("pay").alias("side"), F.col("pay_line_no").alias("line_no")),
                    F.struct(F.lit("receipt").alias("side"), F.col("receipt_line_no").alias("line_no")))
    matched = matches.select(F.inline(lines))
    rec = (pays(order_events).select(F.lit("pay").alias("side"), "line_no", "tx_id", "event_time")
           .unionByName(receipts_with_id(receipts).select(F.lit("receipt").alias("side"), "line_no",
                                                          "tx_id", "event_time")))
    return rec.join(matched, ["side", "line_no"], "left_anti")


def window_join(order_events: DataFrame, receipts: DataFrame, size_s: int = 5) -> DataFrame:
    """Every pay/receipt pair with equal ``tx_id`` whose event times share a tumbling window.

    The window start is part of the equi-join key, so the join shuffles on ``(tx_id, window)``.
    """
    def windowed(df: DataFrame, line: str) -> DataFrame:
        start = F.floor(F.col("event_time") / size_s) * size_s
        return df.select("tx_id", F.col("line_no").alias(line), start.cast("bigint").alias("__w"))
    p = windowed(pays(order_events), "pay_line_no")
    r = windowed(receipts_with_id(receipts), "receipt_line_no")
    j = p.join(r, ["tx_id", "__w"])
    return j.select("tx_id", "pay_line_no", "receipt_line_no",
                    F.timestamp_seconds("__w").alias("window_start"),
                    F.timestamp_seconds(F.col("__w") + size_s).alias("window_end"))


def window_join_streams(order_events: DataFrame, receipts: DataFrame, size_s: int, delay: str) -> DataFrame:
    """:func:`window_join` of two streams. The window is part of the join, so the watermark bounds what is kept."""
    def windowed(df: DataFrame, line: str) -> DataFrame:
        timed = df.select("tx_id", F.col("line_no").alias(line), F.timestamp_seconds("event_time").alias("event_ts")).withWatermark("event_ts", delay)
        return timed.select("tx_id", line, F.window("event_ts", f"{size_s} seconds").alias("w"))
    pairs = windowed(pays(order_events), "pay_line_no").join(windowed(receipts_with_id(receipts), "receipt_line_no"), ["tx_id", "w"])
    return pairs.select("tx_id", "pay_line_no", "receipt_line_no", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
