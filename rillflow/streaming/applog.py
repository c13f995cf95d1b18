"""The app-log layering job: repair new-visitor flags and publish start, page and display topics.

The repair keeps, per device, the first message that claims to be new, in ``(ts, shard,
log_offset)`` order. Every micro-batch appends its claim messages (few: about one per device) to a
claims table beside the checkpoint, and the first claim of each device it touches is the minimum
over that table. A claim that arrives late but is earlier than the device's previous first claim
takes over, and the message that held the claim is published again with ``is_new = "0"``. Every
output is keyed, so the latest publication of a record wins and the final result equals the batch
result for any trigger, arrival order, stop and restart. All of it is DataFrame work on the batch:
no per-device Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.applog import explode_displays, is_start, parse_app_log
from rillflow.session import join_path
from rillflow.sources.topics import publish
from rillflow.streaming.sinks import partitions_of_input, read_batches, write_batch

RECORD_COLUMNS = ["stream", "shard", "log_offset", "pos", "mid", "is_new", "page_id"]
RECORD_KEYS = ["stream", "shard", "log_offset", "pos"]
TOPICS = {"start": "app_starts", "page": "app_pages", "display": "app_displays"}
_PARSED = ["shard", "log_offset", "value", "mid", "ts", "is_new", "start_keys", "page_id", "_displays"]


def with_repaired_flag(value: Column, is_new: Column, is_new_raw: Column) -> Column:
    """The message text with ``common.is_new`` replaced when the repair changed it.

    Only rewritten messages are re-serialised (through variants, which keep every member and its
    type); the rest are published byte for byte.
    """
    top = F.from_json(value, "map<string,variant>")
    common = F.from_json(F.to_json(top["common"]), "map<string,variant>")
    fixed = F.map_concat(F.map_filter(common, lambda k, v: k != "is_new"),
                         F.create_map(F.lit("is_new"), is_new.cast("variant")))
    rewritten = F.to_json(F.transform_values(
        top, lambda k, v: F.when(k == "common", F.to_variant_object(fixed)).otherwise(v)))
    changed = is_new_raw.isNotNull() & is_new.isNotNull() & (is_new != is_new_raw)
    # A repeated member can't be held by a variant; then only the flag's text is changed.
    patched = F.regexp_replace(value, r'("is_new"\s*:\s*)"1"', '$1"0"')
    return F.when(changed, F.coalesce(rewritten, patched)).otherwise(value)


def layered_records(msgs: DataFrame) -> DataFrame:
    """Start, page and display records, with their published text, of parsed messages carrying the
    raw (``is_new_raw``) and repaired (``is_new``) flags."""
    p = msgs.withColumn("__out", with_repaired_flag(F.col("value"), F.col("is_new"), F.col("is_new_raw")))
    logs = p.select(F.when(is_start(), F.lit("start")).otherwise(F.lit("page")).alias("stream"),
                    "shard", "log_offset", F.lit(-1).alias("pos"), "mid", "is_new", "page_id",
                    F.col("__out").alias("published"))
    displays = explode_displays(p, keep=["shard", "log_offset", "mid", "is_new", "page_id"])
    display_json = F.to_json(F.struct("page_id", "display_type", "item", "item_type", "pos_id", "pos", "mid",
                                      "is_new"))
    disp = displays.select(F.lit("display").alias("stream"), "shard", "log_offset", "pos", "mid", "is_new",
                           "page_id", display_json.alias("published"))
    return logs.unionByName(disp)


def repair_batch(msgs: DataFrame, claims_dir: str, batch_id: int) -> DataFrame:
    """Repaired messages of one micro-batch plus re-publications of displaced first claims.

    ``msgs`` are parsed JSON-object messages; the batch's claims are appended to ``claims_dir``
    (replacing a failed attempt of the same batch) before the devices' first claims are read.
    """
    spark = msgs.sparkSession
    order = F.struct("ts", "shard", "log_offset")
    keyed = msgs.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    write_batch(keyed.where(F.col("is_new") == "1").select("mid", "ts", "shard", "log_offset", "value"),
                claims_dir, batch_id)
    touched = keyed.select("mid").distinct()
    claims = read_batches(spark, claims_dir).join(touched, "mid", "left_semi")
    first = claims.groupBy("mid").agg(F.min(order).alias("__first"))
    earlier = (claims.where(F.col("batch_id") < batch_id).groupBy("mid")
                     .agg(F.min_by(F.struct("ts", "shard", "log_offset", "value"), order).alias("__prev")))
    displaced = (earlier.join(first, "mid")
                        .where(F.col("__first") < F.struct("__prev.ts", "__prev.shard", "__prev.log_offset"))
                        .select("mid", "__prev.*"))
    redo = parse_app_log(displaced.select("shard", "log_offset", "value"), keep_value=True)
    redo = (redo.drop("mid").join(displaced.select("shard", "log_offset", "mid"), ["shard", "log_offset"])
                .select(*_PARSED).withColumnRenamed("is_new", "is_new_raw")
                .withColumn("is_new", F.lit("0")))
    joined = keyed.withColumnRenamed("is_new", "is_new_raw").join(first, "mid", "left")
    later = F.col("__first").isNotNull() & (order != F.col("__first"))
    repaired = joined.withColumn("is_new", F.when((F.col("is_new_raw") == "1") & later, F.lit("0"))
                                          .otherwise(F.col("is_new_raw"))).drop("__first")
    unkeyed = (msgs.where(F.col("mid").isNull() | F.col("ts").isNull())
                   .withColumnRenamed("is_new", "is_new_raw").withColumn("is_new", F.col("is_new_raw")))
    cols = [c if c != "is_new" else "is_new_raw" for c in _PARSED] + ["is_new"]
    return repaired.select(*cols).unionByName(unkeyed.select(*cols)).unionByName(redo.select(*cols))


def layering_sink(out: str, topics: dict[str, str] = TOPICS):
    """``foreachBatch`` function: keyed records, topic texts (``topics`` names each stream's topic),
    quarantined rejects."""
    records_dir, topics_dir = join_path(out, "records"), join_path(out, "topics")
    quarantine_dir, claims_dir = join_path(out, "quarantine"), join_path(out, "claims")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with partitions_of_input(batch):
            layer(batch, batch_id)

    def layer(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("shard", "log_offset", "value").distinct()  # replays and copies count once
        parsed = parse_app_log(lines, keep_value=True).persist()
        try:
            msgs = parsed.where(F.col("parsed")).select(*_PARSED)
            records = layered_records(repair_batch(msgs, claims_dir, batch_id)).persist()
            write_batch(records.select(*RECORD_COLUMNS, F.lit(False).alias("_deleted")), records_dir, batch_id)
            topic = F.create_map(*[x for k, v in topics.items() for x in (F.lit(k), F.lit(v))])[F.col("stream")]
            key = F.concat_ws("-", F.col("shard").cast("string"), F.col("log_offset").cast("string"),
                              F.col("pos").cast("string"))
            publish(records.select(topic.alias("topic"), key.alias("key"), F.col("published").alias("value")),
                    topics_dir, batch_id)
            write_batch(parsed.where(~F.col("parsed")).select("shard", "log_offset", "value"),
                        quarantine_dir, batch_id)
            records.unpersist()
        finally:
            parsed.unpersist()
    return sink
