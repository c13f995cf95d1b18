"""Streaming jobs over landed topics and tables.

Each function runs its Structured Streaming query over everything available (``availableNow``)
into a fresh folder under the session's shared checkpoint folder and returns its result read back.
Given an interval as ``every``, a job runs until it is stopped.
Called again with the same folders, a job resumes from its checkpoint; every sink is keyed or
batch-id partitioned, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import text as text_fn
from rillflow.functions.time import DEFAULT_NOW, day_label, epoch_to_instant
from rillflow.operators import ads, applog, binlog, control, payments, routing, sensors, tracking, windows
from rillflow.operators.filters import unique_copies
from rillflow.operators.windows import window_sum
from rillflow.session import join_path, work_dir
from rillflow.sources import dimensions, files, jdbc, olap, topics
from rillflow.sources.tables import read_table, stream_table
from rillflow.streaming import applog as applog_stream
from rillflow.streaming import cdc as cdc_stream
from rillflow.streaming import ordered, orders, recompute, sessions
from rillflow.streaming import sensors as sensor_stream
from rillflow.streaming.sinks import count_load, read_batches, read_latest, run_stream, session_settings, write_batch

# Unpacked tracking envelopes and app logs take many times the room of their files, so each task takes a small piece of a file.
UNPACKED_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}
TRACKING_SPLITS = {"spark.sql.files.maxPartitionBytes": "4m"}  # about 20 times the room

LATE_MS = 900_000  # how long the streams in order of event time wait for late rows

# Default query of the stream-SQL job: readings of at least 10 over the registered view.
DEFAULT_READINGS_SQL = "SELECT reading_id, id, ts, vc FROM readings WHERE vc >= 10"

# The same selection on the table, as a batch.
STREAM_SQL_QUERY_SQL = "SELECT reading_id, id, ts, vc FROM sensor_readings WHERE vc >= 10"


def consume_topic(spark: SparkSession, folder: str, table: str, out: str, start: str = "earliest",
                  max_files: int | None = None,
                  every: str | None = None) -> DataFrame:
    """Consumes a landed topic into Parquet files under ``out`` (resumable) and reads them back."""
    ckpt = join_path(out, "_checkpoint")
    stream = topics.read_topic_stream(spark, folder, table, start=start, checkpoint=ckpt, max_files=max_files)
    data = join_path(out, "data")
    run_stream(stream, ckpt, path=data, every=every)
    return spark.read.parquet(data)


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "topic_source")
    return consume_topic(spark, folder, "app_log_lines", out).select("shard", "log_offset", "recv_ts", "value")


def topic_sink(spark: SparkSession, folder: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publishes each JSON-object app log to ``start_log`` or ``page_log``, keyed ``shard-log_offset``."""
    lines = read_table(spark, folder, "app_log_lines")
    p = applog.parse_app_log(lines.select("shard", "log_offset", "value"), keep_value=True)
    msgs = unique_copies(p.where(F.col("parsed")).select("shard", "log_offset", "value", "start_keys"),
                         ["shard", "log_offset"])
    out = msgs.select(F.when(applog.is_start(), F.lit("start_log")).otherwise(F.lit("page_log")).alias("topic"),
                      F.concat_ws("-", F.col("shard").cast("string"), F.col("log_offset").cast("string")).alias("key"),
                      "value")
    path = work_dir(spark, "topic_sink")
    topics.publish(out, path, bootstrap_servers=bootstrap_servers)
    return topics.read_published(spark, path).select("topic", F.col("key").alias("source_key"), "value")


def app_log_layering(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                     every: str | None = None) -> DataFrame:
    """Runs (or resumes) the layering job into ``out`` and returns the keyed records."""
    ckpt = join_path(out, "_checkpoint")
    # Every output is keyed by message, so replays need no streaming de-duplication state.
    lines = topics.read_topic_stream(spark, folder, "app_log_lines", checkpoint=ckpt, max_files=max_files,
                                     dedupe=False)
    with session_settings(spark, UNPACKED_SPLITS):
        run_stream(lines, ckpt, sink=applog_stream.layering_sink(out), every=every)
    return read_latest(spark, join_path(out, "records"), applog_stream.RECORD_KEYS, applog_stream.RECORD_COLUMNS)


def app_log_layering_job(spark: SparkSession, folder: str) -> DataFrame:
    return app_log_layering(spark, folder, work_dir(spark, "app_log_layering"))


def stream_sql_query(spark: SparkSession, folder: str, sql: str = DEFAULT_READINGS_SQL,
                     view: str = "readings") -> DataFrame:
    """Registers the readings stream as ``view``, runs ``sql`` over it and appends the result."""
    stream = stream_table(spark, folder, "sensor_readings")
    stream.createOrReplaceTempView(view)
    result = spark.sql(sql)
    out = work_dir(spark, "stream_sql")
    run_stream(result, join_path(out, "_checkpoint"), path=join_path(out, "data"))
    return spark.read.parquet(join_path(out, "data"))


def event_time_watermark(spark: SparkSession, folder: str, delay: str = "20 seconds",
                         size: str = "10 seconds") -> DataFrame:
    """Tumbling sums over a readings stream with a declared event time and tolerated disorder.

    Windows are emitted once the watermark passes their end; readings that arrive after their
    window was closed are dropped. Over a bounded replay, the windows still open at the end are not
    emitted, as on a live stream.
    """
    stream = stream_table(spark, folder, "sensor_readings").where(F.col("ts").isNotNull())
    timed = stream.withColumn("event_ts", epoch_to_instant("ts")).withWatermark("event_ts", delay)
    sums = window_sum(timed, "event_ts", "vc", size)
    out = work_dir(spark, "watermark")
    run_stream(sums, join_path(out, "_checkpoint"), path=join_path(out, "data"))
    return spark.read.parquet(join_path(out, "data"))


# ---------------------------------------------------------------------------------------------
# Change-capture jobs
# ---------------------------------------------------------------------------------------------

def _order_changes(spark: SparkSession, folder: str, tables, max_files: int | None = None) -> DataFrame:
    return cdc_stream.change_stream(stream_table(spark, folder, "db_changes", max_files), tables)


def cdc_snapshot(spark: SparkSession, folder: str, out: str, status: str = "1",
                 now=DEFAULT_NOW, max_files: int | None = None,
                 every: str | None = None) -> DataFrame:
    """Streams ``order_info`` changes into its current state and keeps rows with ``status``."""
    snap = cdc_stream.snapshot_dir(out)
    run_stream(_order_changes(spark, folder, ["order_info"], max_files), join_path(out, "_checkpoint"),
               sink=cdc_stream.snapshot_sink(snap, cdc_stream.ORDER_INFO_TEXT), every=every)
    return cdc_stream.snapshot_with_status(spark, snap, status, now)


def cdc_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return cdc_snapshot(spark, folder, work_dir(spark, "cdc_snapshot"))


def jdbc_upsert(spark: SparkSession, folder: str, out: str, db: jdbc.Database | None = None,
                table: str = "order_info", max_files: int | None = None,
                every: str | None = None) -> DataFrame:
    """Streams ``order_info`` changes into a database table keyed by ``id`` and reads it back."""
    db = db or jdbc.embedded_database(join_path(out, "db"))
    sink = cdc_stream.jdbc_upsert_sink(db, table, cdc_stream.ORDER_INFO_TEXT)
    run_stream(_order_changes(spark, folder, ["order_info"], max_files), join_path(out, "_checkpoint"),
               sink=sink, options={"maxFilesPerTrigger": max_files} if max_files else None, every=every)
    return jdbc.read_keyed(spark, db, table, cdc_stream.ORDER_INFO_TEXT)


def jdbc_upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    return jdbc_upsert(spark, folder, work_dir(spark, "jdbc_upsert"))


def order_wide_upsert(spark: SparkSession, folder: str, out: str, db: jdbc.Database | None = None,
                      paid: str = "1", max_files: int | None = None,
                      every: str | None = None) -> DataFrame:
    """Streams the order changelog and keeps the paid-order wide table current in a database."""
    db = db or jdbc.embedded_database(join_path(out, "db"))
    changes = _order_changes(spark, folder, ["order_info", "order_detail"], max_files)
    run_stream(changes, join_path(out, "_checkpoint"), sink=cdc_stream.order_wide_sink(out, db, paid), every=every)
    return jdbc.read_keyed(spark, db, "order_wide", cdc_stream.WIDE_COLUMNS)


def order_wide_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_wide_upsert(spark, folder, work_dir(spark, "order_wide"))


# ---------------------------------------------------------------------------------------------
# Routing, archiving and loading jobs
# ---------------------------------------------------------------------------------------------

def load_dimensions(spark: SparkSession, rows: DataFrame, rules: DataFrame, db: jdbc.Database) -> list[tuple]:
    """Creates and merges every dimension table named by the rules; returns ``(table, pk)`` pairs.

    Rows carry ``sink_table, pk, data, ts, shard, log_offset``. The rule table is configuration of
    fixed size, so its few dimension entries are read on the Spark driver to name the tables.
    """
    cur = routing.current_rules(rules)
    dims = (cur.where((F.col("operate_type") == "insert") & (F.col("sink_type") == routing.DIMENSION_SINK))
               .select("sink_table", "sink_columns", "sink_pk").collect())
    layout = {}
    for r in dims:
        layout.setdefault(r.sink_table, (r.sink_columns, r.sink_pk))
    rows = rows.persist()
    for table, (columns, pk) in layout.items():
        dimensions.merge_dimension_rows(spark, rows.where(F.col("sink_table") == table), db, table, columns, pk)
    rows.unpersist()
    return [(t, pk) for t, (_, pk) in layout.items()]


def read_dimensions(spark: SparkSession, db: jdbc.Database, tables: list[tuple]) -> DataFrame:
    out = None
    for table, pk in tables:
        df = dimensions.read_dimension(spark, db, table, pk)
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], "sink_table string, pk string, data map<string,string>")
    return out


def dim_table_sink(spark: SparkSession, folder: str, db: jdbc.Database | None = None) -> DataFrame:
    """Creates each dimension table and merges the change messages routed to it, keyed by its rule's
    primary key; returns the tables read back as ``(sink_table, pk, data)``."""
    msgs, rules = read_table(spark, folder, "topic_msgs"), read_table(spark, folder, "routing_rules")
    db = db or jdbc.embedded_database(join_path(work_dir(spark, "dimensions"), "db"))
    rows = routing.dimension_rows_with_order(msgs, rules)
    tables = load_dimensions(spark, rows, rules, db)
    return read_dimensions(spark, db, tables)


def db_layering(spark: SparkSession, folder: str, out: str, db: jdbc.Database | None = None,
                max_files: int | None = None,
                every: str | None = None) -> DataFrame:
    """Consumes the change topic, routes messages by the current rules and writes dimension tables
    and fact topics; returns the routed messages. Rules are re-read for every micro-batch."""
    db = db or jdbc.embedded_database(join_path(out, "db"))
    ckpt = join_path(out, "_checkpoint")
    stream = topics.read_topic_stream(spark, folder, "topic_msgs", checkpoint=ckpt, max_files=max_files)
    routed_dir, topics_dir = join_path(out, "routed"), join_path(out, "topics")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(spark, folder, "routing_rules")
        routed = routing.routed_messages(batch, rules).select(
            "shard", "log_offset", "sink_type", "sink_table", routing.whitelist().alias("data"), "ts",
            F.col("data").alias("__full"), "sink_pk").persist()
        write_batch(routed.select("shard", "log_offset", "sink_type", "sink_table", "data",
                                  F.lit(False).alias("_deleted")), routed_dir, batch_id)
        dims = routed.where(F.col("sink_type") == routing.DIMENSION_SINK)
        pk_name = F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk"))
        load_dimensions(spark, dims.select("sink_table", F.col("__full")[pk_name].alias("pk"), "data", "ts",
                                           "shard", "log_offset").where(F.col("pk").isNotNull()), rules, db)
        facts = routed.where(F.col("sink_type") == "kafka")
        topics.publish(facts.select(F.col("sink_table").alias("topic"),
                                    F.concat_ws("-", F.col("shard").cast("string"),
                                                F.col("log_offset").cast("string")).alias("key"),
                                    F.to_json("data").alias("value")), topics_dir, batch_id)
        routed.unpersist()

    run_stream(stream, ckpt, sink=sink, every=every)
    return read_latest(spark, routed_dir, ["shard", "log_offset"],
                       ["shard", "log_offset", "sink_type", "sink_table", "data"])


def db_layering_job(spark: SparkSession, folder: str) -> DataFrame:
    return db_layering(spark, folder, work_dir(spark, "db_layering"))


def binlog_archive(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                   every: str | None = None) -> DataFrame:
    """Archives flattened binlog rows as text in day folders (by business time); reads them back."""
    ckpt = join_path(out, "_checkpoint")
    stream = topics.read_topic_stream(spark, folder, "topic_msgs", checkpoint=ckpt, max_files=max_files)
    lines = binlog.archive_lines(stream)
    q = files.stream_day_buckets(lines, join_path(out, "archive"), ckpt, available_now=every is None, every=every)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return files.read_day_buckets(spark, join_path(out, "archive"))


def binlog_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    return binlog_archive(spark, folder, work_dir(spark, "binlog_archive"))


def bucketed_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each reading as ``id,ts,vc`` into the folder of its UTC day and reads the files back."""
    readings = read_table(spark, folder, "sensor_readings").where(F.col("ts").isNotNull())
    lines = readings.select(day_label("ts").alias("dt"),
                            F.concat_ws(",", F.col("id"), F.col("ts").cast("string"),
                                        F.coalesce(F.col("vc").cast("string"), F.lit(""))).alias("line"))
    path = join_path(work_dir(spark, "day_buckets"), "files")
    files.write_day_buckets(lines, path)
    return files.read_day_buckets(spark, path)


def jdbc_append_sink(spark: SparkSession, folder: str, db: jdbc.Database | None = None,
                     table: str = "sensor_readings") -> DataFrame:
    """Inserts every reading into a database table and reads the table back."""
    db = db or jdbc.embedded_database(join_path(work_dir(spark, "jdbc_append"), "db"))
    jdbc.append(read_table(spark, folder, "sensor_readings"), db, table)
    return jdbc.jdbc_scan(spark, db, table=table, to_camel=False, partition_column="reading_id")


def jdbc_append_stream(spark: SparkSession, folder: str, out: str, db: jdbc.Database | None = None,
                       table: str = "sensor_readings", max_files: int | None = None,
                       every: str | None = None) -> DataFrame:
    """The streaming form: every micro-batch of readings is appended (at-least-once)."""
    db = db or jdbc.embedded_database(join_path(out, "db"))
    stream = stream_table(spark, folder, "sensor_readings", max_files)
    run_stream(stream, join_path(out, "_checkpoint"), sink=lambda df, _: jdbc.append(df, db, table), every=every)
    return jdbc.jdbc_scan(spark, db, table=table, to_camel=False)


def batched_olap(spark: SparkSession, folder: str, out: str, max_rows: int = olap.MAX_ROWS,
                 max_files: int | None = None,
                 every: str | None = None) -> DataFrame:
    """Loads tracking events into the analytics store in micro-batches and reads the table back."""
    env = stream_table(spark, folder, "tracking_envelopes", max_files)
    events = tracking.tracking_events(env).select("recv_id", "idx", "time", "event")
    table = join_path(out, "table")
    run_stream(events, join_path(out, "_checkpoint"), sink=olap.bulk_loader(table, max_rows=max_rows), every=every)
    return olap.read_loaded(spark, table)


def batched_olap_sink(spark: SparkSession, folder: str) -> DataFrame:
    return batched_olap(spark, folder, work_dir(spark, "olap"))


def tracking_etl(spark: SparkSession, folder: str, out: str, now=DEFAULT_NOW,
                 max_files: int | None = None,
                 every: str | None = None) -> DataFrame:
    """Whole tracking job: envelopes to wide rows, bulk-loaded per micro-batch, with counters.

    The counters are published as observed metrics of the streaming query (``tracking_counters`` in
    each progress report) and kept per micro-batch (see :func:`tracking_counts`). What isn't loaded goes to a
    quarantine table (see :func:`tracking_quarantine`). The product dimension is loaded before the first batch
    and reloaded whole once it is older than the refresh interval.
    """
    env = stream_table(spark, folder, "tracking_envelopes", max_files)
    rows = tracking.parse_elements(tracking.envelope_rows(env, keep_body=True))
    observed = rows.observe("tracking_counters", *tracking.counter_columns(now))
    table, counters, loads, quarantine = (join_path(out, leaf) for leaf in ("table", "counters", "loads", "quarantine"))
    dim = DimensionCache(lambda: read_table(spark, folder, "product_dim"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.agg(*tracking.counter_columns(now)), counters, batch_id)
        write_batch(tracking.rejected_rows(batch, now), quarantine, batch_id)
        kept = read_batches(spark, counters).where(F.col("batch_id") == batch_id).first()["kept_events"]
        events = batch.where(F.col("idx").isNotNull() & F.col("is_event"))
        count_load(lambda wide: write_batch(wide, table, batch_id), tracking.wide_row(events, dim.get(), now), kept, loads, batch_id)
        batch.unpersist()

    with session_settings(spark, TRACKING_SPLITS):  # files are cut by the session that reads them, at every batch
        run_stream(observed, join_path(out, "_checkpoint"), sink=sink, every=every)
    return olap.read_loaded(spark, table)


def tracking_counts(spark: SparkSession, out: str) -> DataFrame:
    """Totals of a tracking job so far, also after one of its batches failed: envelopes and events, raw and parsed,
    events to keep, and rows received, written and failed in loading."""
    both = read_batches(spark, join_path(out, "counters")).unionByName(read_batches(spark, join_path(out, "loads")), allowMissingColumns=True)
    return both.drop("batch_id").agg(*[F.sum(c).alias(c) for c in both.columns if c != "batch_id"])


def tracking_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """What a tracking job has not loaded, with the reason (see ``operators.tracking.rejected_rows``)."""
    return read_batches(spark, join_path(out, "quarantine")).drop("batch_id")


def tracking_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all tracking events and returns what could not be loaded."""
    out = work_dir(spark, "tracking_quarantine")
    tracking_etl(spark, folder, out)
    return tracking_quarantine(spark, out)


def tracking_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    return tracking_etl(spark, folder, work_dir(spark, "tracking_etl"))


class DimensionCache:
    """A small dimension read once and replaced whole when older than ``refresh_seconds``."""

    def __init__(self, load, refresh_seconds: int = 4 * 3600):
        self._load, self._refresh, self._df, self._at = load, refresh_seconds, None, 0.0

    def get(self) -> DataFrame:
        import time as _time
        if self._df is None or _time.monotonic() - self._at > self._refresh:
            if self._df is not None:
                self._df.unpersist()
            self._df = self._load().persist()
            self._at = _time.monotonic()
        return self._df


def running_record_count_stream(spark: SparkSession, folder: str, out: str, keys=("id",),
                                max_files: int | None = None,
                                every: str | None = None) -> DataFrame:
    """Streaming record counts per key; counts live in the checkpointed state and survive restarts."""
    stream = stream_table(spark, folder, "sensor_readings", max_files)
    counts = sensors.running_record_count(stream, keys)
    result = join_path(out, "counts")
    run_stream(counts, join_path(out, "_checkpoint"), output_mode="update",
               sink=lambda df, bid: write_batch(df.withColumn("_deleted", F.lit(False)), result, bid), every=every)
    return read_latest(spark, result, list(keys), [*keys, "n"])


def ad_click_count_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                          every: str | None = None) -> DataFrame:
    """Streaming click counts per province and ad, updated every trigger and resumable."""
    counts = ads.ad_click_count(stream_table(spark, folder, "ad_clicks", max_files))
    result = join_path(out, "counts")
    run_stream(counts, join_path(out, "_checkpoint"), output_mode="update",
               sink=lambda df, bid: write_batch(df.withColumn("_deleted", F.lit(False)), result, bid), every=every)
    return read_latest(spark, result, ["province", "ad_id"], ["province", "ad_id", "clicks"])


def resumable_jump_alerts(spark: SparkSession, topic_folder: str, out: str, threshold: int = 10,
                          max_files: int | None = None,
                          every: str | None = None) -> DataFrame:
    """Topic-to-topic jump alerts over ``id,ts,vc`` text lines keyed by reading id.

    ``topic_folder`` holds a landed topic table ``sensor_lines`` with ``key`` and ``value`` columns.
    """
    stream = stream_table(spark, topic_folder, "sensor_lines", max_files)
    parsed = sensor_stream.parse_lines(stream)
    run_stream(parsed, join_path(out, "_checkpoint"), sink=sensor_stream.alert_sink(out, threshold), every=every)
    return sensor_stream.read_alerts(spark, out)


# ---------------------------------------------------------------------------------------------
# Streaming forms of ordered per-key operators
# ---------------------------------------------------------------------------------------------

def run_in_order(result: Callable[[str], DataFrame], out: str, end: DataFrame | None = None, grace: int = 0,
                 every: str | None = None) -> DataFrame:
    """Runs a stream of :mod:`rillflow.streaming.ordered` into ``out`` and returns its rows so far.

    ``result`` makes the stream from its folder of clock ticks. Rows newer than the watermark wait in the
    state for the next run. If the input has ended, ``end`` gives its last event time; the clock then moves on
    to ``grace`` after it, and what waited comes out.
    """
    clock, ckpt, data = (join_path(out, leaf) for leaf in ("_clock", "_checkpoint", "data"))
    rows = result(clock)
    run_stream(rows, ckpt, path=data, every=every, settings=ordered.STATE_STORE)
    last = end.first()[0] if end is not None else None
    if last is not None:
        ordered.tick(rows.sparkSession, clock, last + grace)
        run_stream(result(clock), ckpt, path=data, settings=ordered.STATE_STORE)
    return rows.sparkSession.read.schema(rows.schema).parquet(data)


def readings_in_order(spark: SparkSession, folder: str, out: str, walk: ordered.Walk, memory: str, output: str, late_ms: int,
                      ended: bool, hold_ms: int = 0, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Applies ``walk`` to each sensor's readings in order, waiting ``late_ms`` for late ones."""
    def result(clock: str) -> DataFrame:
        readings = stream_table(spark, folder, "sensor_readings", max_files).where(F.col("ts").isNotNull())
        timed = ordered.timed(readings, "ts", f"{late_ms} milliseconds", clock)
        return ordered.in_order(timed, ["id"], ["ts", "reading_id"], walk, memory, output)
    end = read_table(spark, folder, "sensor_readings").agg(F.max("ts")) if ended else None
    return run_in_order(result, out, end, late_ms + hold_ms, every).where(F.col("id").isNotNull())


def trailing_max_stream(spark: SparkSession, folder: str, out: str, range_ms: int = windows.DAY_MS, late_ms: int = LATE_MS,
                        ended: bool = False, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Every reading once, with its sensor's highest value in the range before it, as soon as no reading of
    that time or an earlier one can come any more."""
    return readings_in_order(spark, folder, out, ordered.trailing_maxima(range_ms), ordered.MAXIMA_MEMORY, ordered.MAXIMA_OUTPUT,
                             late_ms, ended, max_files=max_files, every=every)


def rising_alert_stream(spark: SparkSession, folder: str, out: str, hold_ms: int = 5_000, late_ms: int = LATE_MS,
                        ended: bool = False, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Rising alerts as event time passes their deadlines, whether or not the sensor sends another reading."""
    return readings_in_order(spark, folder, out, ordered.rising(hold_ms), ordered.RISING_MEMORY, ordered.RISING_OUTPUT,
                             late_ms, ended, hold_ms, max_files, every)


def sensor_outages(spark: SparkSession, folder: str, out: str, limit_ms: int = 300_000, late_ms: int = LATE_MS,
                   ended: bool = False, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Silences of sensors for more than ``limit_ms``: ``id``, the ``last_ts`` before it, its ``alert_time``, and
    ``back_ts`` when the sensor is heard again.

    An alert comes out once event time passes it. A sensor without a value is still alive.
    """
    found = readings_in_order(spark, folder, out, ordered.outages(limit_ms), ordered.OUTAGE_MEMORY, ordered.OUTAGE_OUTPUT,
                              late_ms, ended, max_files=max_files, every=every)
    return found.groupBy("id", "last_ts", "alert_time").agg(F.max("back_ts").alias("back_ts"))  # an outage comes again when it ends


def sensor_outage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outages in all readings, taking them as ended."""
    return sensor_outages(spark, folder, work_dir(spark, "sensor_outages"), ended=True)


def ad_click_billing(spark: SparkSession, folder: str, out: str, pause_s: int = 3600, late_ms: int = 3 * 3_600_000,
                     ended: bool = False, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Per UTC day and ad, the clicks and those to charge: of a user's clicks on an ad, the first and every one at least
    ``pause_s`` after the last charged one."""
    def result(clock: str) -> DataFrame:
        clicks = stream_table(spark, folder, "ad_clicks", max_files).select("user_id", "ad_id", "ts")
        timed = ordered.timed(clicks, "ts", f"{late_ms} milliseconds", clock, "seconds")
        return ordered.in_order(timed, ["user_id", "ad_id"], ["ts"], ordered.charged_clicks(pause_s), ordered.CLICK_MEMORY,
                                ordered.CLICK_OUTPUT, "seconds")
    end = read_table(spark, folder, "ad_clicks").agg(F.max("ts")) if ended else None
    counted = run_in_order(result, out, end, -(-late_ms // 1000), every).where(F.col("ad_id").isNotNull())
    return counted.groupBy(F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("dt"), "ad_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("charged").alias("charged"))


def ad_click_billing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks to charge in the whole click log, taking it as ended."""
    return ad_click_billing(spark, folder, work_dir(spark, "ad_click_billing"), ended=True)


def payment_reconcile_stream(spark: SparkSession, folder: str, out: str, expire_ms: int | None = None, late_ms: int = LATE_MS,
                             ended: bool = False, max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Matches of pay and receipt streams. A transaction keeps one pending record at most, besides records
    newer than the watermark; it is dropped ``expire_ms`` after its own time if that is given."""
    def result(clock: str) -> DataFrame:
        pays = payments.pays(stream_table(spark, folder, "order_events", max_files))
        receipts = payments.receipts_with_id(stream_table(spark, folder, "receipts", max_files))
        # Each side has its own watermark, and the slower one counts.
        sides = [ordered.timed(side, "event_time", f"{late_ms} milliseconds", clock, "seconds") for side in payments.tagged(pays, receipts)]
        return ordered.in_order(sides[0].unionByName(sides[1]), ["tx_id"], ["event_time", "side", "line_no"], ordered.matching(expire_ms),
                                ordered.MATCH_MEMORY, ordered.MATCH_OUTPUT, "seconds")
    both = [read_table(spark, folder, t).select("event_time") for t in ("order_events", "receipts")]
    end = both[0].union(both[1]).agg(F.max("event_time")) if ended else None
    return run_in_order(result, out, end, -(-late_ms // 1000), every)


def cumulative_sum_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                          every: str | None = None) -> DataFrame:
    """Running sums per sensor on a stream; each batch rewrites only rows from a sensor's earliest
    new reading on, seeded with the published sum just before it."""
    stream = stream_table(spark, folder, "sensor_readings", max_files).where(F.col("ts").isNotNull())
    sink = recompute.seeded_prefix_sink(out, windows.cumulative_sum, "sum_vc", "bigint", recompute.add_running)
    run_stream(stream, join_path(out, "_checkpoint"), sink=sink, every=every)
    return recompute.read_result(spark, out, ["reading_id"], ["reading_id", "id", "ts", "sum_vc"])


def running_top_k_stream(spark: SparkSession, folder: str, out: str, k: int = 3,
                         max_files: int | None = None,
                         every: str | None = None) -> DataFrame:
    """Running top-k per sensor on a stream; each batch rewrites only rows from a sensor's earliest
    new reading on, seeded with the published top-k just before it."""
    stream = stream_table(spark, folder, "sensor_readings", max_files).where(F.col("ts").isNotNull())
    sink = recompute.seeded_prefix_sink(out, lambda rows: sensors.running_top_k(rows, k), "top_vc", "array<int>",
                                        recompute.top_of_both(k))
    run_stream(stream, join_path(out, "_checkpoint"), sink=sink, every=every)
    return recompute.read_result(spark, out, ["reading_id"], ["reading_id", "id", "top_vc"])


def control_switch_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                          every: str | None = None) -> DataFrame:
    """Labels a readings stream by the control table as it stands at each micro-batch."""
    stream = stream_table(spark, folder, "sensor_readings", max_files)
    result = join_path(out, "modes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        controls = read_table(spark, folder, "control_signals")
        modes = control.control_switch(batch, controls).withColumn("_deleted", F.lit(False))
        write_batch(modes, result, batch_id)

    run_stream(stream, join_path(out, "_checkpoint"), sink=sink, every=every)
    return read_latest(spark, result, ["reading_id"], ["reading_id", "mode"])


def log_split_outputs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Writes the start and page streams to separate folders (``stream=start``, ``stream=page``) under
    ``out``, which must not exist yet."""
    applog.log_split(read_table(spark, folder, "app_log_lines")).write.mode("error").partitionBy(
        "stream").parquet(out)
    return spark.read.parquet(out)


def trailing_revenue_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                            every: str | None = None) -> DataFrame:
    """Trailing revenue kept exact over a stream of revenue-order changes."""
    changes = cdc_stream.change_stream(stream_table(spark, folder, "db_changes", max_files), ["order_copy"])
    run_stream(changes, join_path(out, "_checkpoint"), sink=cdc_stream.trailing_revenue_sink(out), every=every)
    return read_latest(spark, join_path(out, "result"), ["id"], ["id", "t", "groupbase", "sum_cost"])


# ---------------------------------------------------------------------------------------------
# Windowed streams with watermarks
# ---------------------------------------------------------------------------------------------

def tumbling_sum_stream(spark: SparkSession, folder: str, out: str, size: str = "10 seconds",
                        delay: str = "20 seconds", max_files: int | None = None,
                        every: str | None = None) -> DataFrame:
    """Tumbling sums on a readings stream: each micro-batch publishes the windows it changed, so those
    still open at the end are there too. The watermark only bounds the state."""
    stream = stream_table(spark, folder, "sensor_readings", max_files).where(F.col("ts").isNotNull())
    timed = stream.withColumn("event_ts", epoch_to_instant("ts")).withWatermark("event_ts", delay)
    result = join_path(out, "data")
    run_stream(window_sum(timed, "event_ts", "vc", size), join_path(out, "_checkpoint"), output_mode="update",
               sink=lambda df, bid: write_batch(df.withColumn("_deleted", F.lit(False)), result, bid), every=every)
    return read_latest(spark, result, ["window_start", "window_end"], ["window_start", "window_end", "total"])


def session_sum_stream(spark: SparkSession, folder: str, out: str, gap_ms: int = 5_000, max_files: int | None = None,
                       every: str | None = None) -> DataFrame:
    """Keyless event-time sessions on a readings stream, those still open included. A late reading may join two
    sessions, however late it is."""
    stream = stream_table(spark, folder, "sensor_readings", max_files).where(F.col("ts").isNotNull())
    run_stream(stream, join_path(out, "_checkpoint"), sink=sessions.span_sink(out, gap_ms), every=every)
    return sessions.read_sessions(spark, out, gap_ms)


def window_join_stream(spark: SparkSession, folder: str, out: str, size_s: int = 5, late_ms: int = LATE_MS,
                       max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Pay/receipt pairs per tumbling window joined as two streams. Records leave the state once both sides
    have passed their window by ``late_ms``."""
    orders = stream_table(spark, folder, "order_events", max_files)
    receipts = stream_table(spark, folder, "receipts", max_files)
    run_stream(payments.window_join_streams(orders, receipts, size_s, f"{late_ms} milliseconds"), join_path(out, "_checkpoint"),
               path=join_path(out, "data"), every=every)
    return spark.read.parquet(join_path(out, "data"))


def sliding_token_count_stream(spark: SparkSession, folder: str, out: str, size: str = "10 seconds",
                               slide: str = "5 seconds") -> DataFrame:
    """Token counts per processing-time sliding window over a documents stream: each micro-batch's
    tokens are stamped with the batch's processing time."""
    docs = stream_table(spark, folder, "documents").select("doc_id", "text")
    tokens = text_fn.tokenize(docs, "text", keep=["doc_id"]).withColumn("time", F.current_timestamp())
    counts = windows.sliding_count(tokens, "time", "token", size, slide)
    result = join_path(out, "counts")
    run_stream(counts, join_path(out, "_checkpoint"), output_mode="update",
               sink=lambda df, bid: write_batch(df.withColumn("_deleted", F.lit(False)), result, bid))
    return read_latest(spark, result, ["window_start", "token"], ["window_start", "window_end", "token", "n"])


# Every distinct landed app-log message, unchanged.
TOPIC_SOURCE_SQL = """
SELECT DISTINCT ON (shard, log_offset) shard, log_offset, CAST(timezone('UTC', recv_ts) AS TIMESTAMP) AS recv_ts, value
FROM app_log_lines
"""

# Every reading with a time, as an id,ts,vc line in the folder of its UTC day.
BUCKETED_FILE_SINK_SQL = """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS line
FROM sensor_readings WHERE ts IS NOT NULL
"""


# ---------------------------------------------------------------------------------------------
# Orders over time
# ---------------------------------------------------------------------------------------------

def order_history(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                  every: str | None = None) -> DataFrame:
    """Streams order changes into a history with the time span in which each version was current."""
    versions = orders.order_versions(stream_table(spark, folder, "db_changes", max_files))
    run_stream(versions, join_path(out, "_checkpoint"), sink=orders.order_history_sink(out), every=every)
    return recompute.read_result(spark, out, orders.SEQ, orders.HISTORY_COLUMNS)


def order_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_history(spark, folder, work_dir(spark, "order_history"))


def order_timeouts(spark: SparkSession, folder: str, out: str, limit_s: int = 600, max_files: int | None = None,
                   every: str | None = None) -> DataFrame:
    """Streams order events and raises alerts for orders not paid within ``limit_s``, and for late payments."""
    times = orders.order_times(stream_table(spark, folder, "order_events", max_files))
    run_stream(times, join_path(out, "_checkpoint"), output_mode="update", sink=orders.order_timeout_sink(out, limit_s),
               every=every)
    return orders.read_order_alerts(spark, out, limit_s)


def order_timeout_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_timeouts(spark, folder, work_dir(spark, "order_timeouts"))


# Every version of an order, valid until the order's next change.
ORDER_HISTORY_JOB_SQL = """
WITH c AS (SELECT DISTINCT ON (binlog_file, binlog_pos, row_in_event) *,
                  coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id
           FROM db_changes WHERE tbl = 'order_info'),
v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY binlog_file, binlog_pos, row_in_event) AS valid_to
      FROM c WHERE id IS NOT NULL)
SELECT binlog_file AS seq_file, binlog_pos AS seq_pos, row_in_event AS seq_row, id,
       json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.create_time') AS create_time,
       json_extract_string(after, '$.operate_time') AS operate_time, json_extract_string(after, '$.province_id') AS province_id,
       json_extract_string(after, '$.order_status') AS order_status, json_extract_string(after, '$.total_amount') AS total_amount,
       ts_ms AS valid_from, valid_to
FROM v WHERE op <> 'd'
"""

# Orders not paid within 600 seconds, and payments after that.
ORDER_TIMEOUT_JOB_SQL = """
WITH o AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS created,
                  min(event_time) FILTER (WHERE event_type = 'pay') AS paid
           FROM order_events GROUP BY order_id)
SELECT order_id, 'timeout' AS alert, created, created + 600 AS alert_time FROM o
WHERE created IS NOT NULL AND (paid IS NULL OR paid > created + 600)
UNION ALL
SELECT order_id, 'late_pay', created, paid FROM o WHERE paid > created + 600
"""

# Silences of over five minutes between a sensor's readings, or up to the last reading of all.
SENSOR_OUTAGE_JOB_SQL = """
WITH r AS (SELECT DISTINCT id, ts FROM sensor_readings WHERE ts IS NOT NULL),
n AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS back_ts, max(ts) OVER () AS newest FROM r)
SELECT id, ts AS last_ts, ts + 300000 AS alert_time, back_ts FROM n WHERE coalesce(back_ts, newest) > ts + 300000
"""

# Per day and ad, all clicks and the charged ones: each user's first and every one an hour or more after the last charged.
AD_CLICK_BILLING_JOB_SQL = """
WITH RECURSIVE c AS (
  SELECT user_id, ad_id, min(ts) AS ts FROM ad_clicks GROUP BY ALL
  UNION ALL
  SELECT c.user_id, c.ad_id, min(a.ts) FROM c JOIN ad_clicks a ON a.user_id = c.user_id AND a.ad_id = c.ad_id AND a.ts >= c.ts + 3600
  GROUP BY c.user_id, c.ad_id
),
charged AS (SELECT ts // 86400 AS day, ad_id, count(*) AS charged FROM c GROUP BY ALL),
clicks AS (SELECT ts // 86400 AS day, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT strftime(DATE '1970-01-01' + CAST(day AS INTEGER), '%Y-%m-%d') AS dt, ad_id, clicks, coalesce(charged, 0) AS charged
FROM clicks LEFT JOIN charged USING (day, ad_id)
"""
