import os
import random
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillflow.plans import cdc, sensors, streams, tracking
from rillflow.session import work_dir
from tests import tracking_model as m
from tests.oracle import assert_same_rows


def test_dim_table_sink_matches_dimension_rows(spark, odd):
    got = {(r.sink_table, r.pk, tuple(sorted(r.data.items()))) for r in streams.dim_table_sink(spark, odd).collect()}
    want = {(r.sink_table, r.pk, tuple(sorted(r.data.items()))) for r in cdc.dim_table_rows(spark, odd).collect()}
    assert got == want


def test_binlog_archive_job_lines(spark, odd):
    got = streams.binlog_archive(spark, odd, work_dir(spark, "archive-test"))
    lines = sorted(r.line for r in got.collect())
    want = sorted(r.line for r in cdc.binlog_flatten(spark, odd).collect())
    assert lines == want
    assert all(r.dt is None or len(r.dt) == 10 for r in got.collect())


def test_bucketed_file_sink(spark, odd):
    got = {(r.dt, r.line) for r in streams.bucketed_file_sink(spark, odd).collect()}
    pdf = pd.read_parquet(f"{odd}/sensor_readings.parquet")
    pdf = pdf[pdf.ts.notna()]
    import datetime as dt
    want = {(dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).strftime("%Y-%m-%d"),
             f"{i},{t},{'' if pd.isna(v) else int(v)}") for i, t, v in zip(pdf.id, pdf.ts, pdf.vc)}
    assert got == want


def test_batched_olap_sink(spark, odd):
    got = {tuple(r) for r in streams.batched_olap(spark, odd, work_dir(spark, "olap-test")).collect()}
    env = pd.read_parquet(f"{odd}/tracking_envelopes.parquet")
    assert got == {(r, i, t, e) for r, i, t, e, p in m.events(env)}


def test_bulk_loads_flush_by_row_count(spark, tmp_path):
    from rillflow.sources import olap
    olap.bulk_loader(str(tmp_path), max_rows=10)(spark.range(0, 95, 1, 1), 0)
    loads = olap.read_loaded(spark, str(tmp_path)).groupBy("_metadata.file_path").count().collect()
    assert sorted(r["count"] for r in loads) == [5, *[10] * 9]


def test_tracking_etl_job(spark, odd):
    got = streams.tracking_etl(spark, odd, work_dir(spark, "etl-test"))
    want = {(r.recv_id, r.idx) for r in tracking.tracking_wide_row(spark, odd).collect()}
    assert {(r.recv_id, r.idx) for r in got.collect()} == want


def test_running_counts_resume_after_restart(spark, odd):
    src = pd.read_parquet(f"{odd}/sensor_readings.parquet")
    root = tempfile.mkdtemp(prefix="rillflow-readings-")
    table = os.path.join(root, "sensor_readings.parquet")
    os.makedirs(table)
    out = work_dir(spark, "counts-test")
    halves = [src.iloc[::2], src.iloc[1::2]]
    halves[0].to_parquet(os.path.join(table, "a.parquet"), index=False)
    streams.running_record_count_stream(spark, root, out)
    halves[1].to_parquet(os.path.join(table, "b.parquet"), index=False)
    got = {r.id: r.n for r in streams.running_record_count_stream(spark, root, out).collect()}
    assert got == {r.id: r.n for r in sensors.running_record_count(spark, odd).collect()}


def test_ad_click_counts_stream_equal_batch(spark, odd):
    from rillflow.plans import ads
    got = {(r.province, r.ad_id, r.clicks) for r in streams.ad_click_count_stream(spark, odd, work_dir(spark, "ads-test")).collect()}
    assert got == {tuple(r) for r in ads.ad_click_count(spark, odd).collect()}


def test_resumable_jump_alerts_with_restart(spark, odd):
    src = pd.read_parquet(f"{odd}/sensor_readings.parquet").sort_values("reading_id")
    root = tempfile.mkdtemp(prefix="rillflow-topic-")
    table = os.path.join(root, "sensor_lines.parquet")
    os.makedirs(table)
    lines = pd.DataFrame({
        "key": src.reading_id.astype(str),
        "value": [f"{i},{t},{'' if pd.isna(v) else int(v)}" for i, t, v in zip(src.id, src.ts, src.vc)]})
    out = work_dir(spark, "jump-test")
    chunks = [lines.iloc[i::3] for i in range(3)]
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(table, f"p{i}.parquet"), index=False)
        got = streams.resumable_jump_alerts(spark, root, out, max_files=1)
    want = {tuple(r) for r in sensors.jump_alert(spark, odd).collect()}
    assert {tuple(r) for r in got.collect()} == want


def _split_table(odd, name, pieces, seed=3):
    src = pd.read_parquet(f"{odd}/{name}.parquet").sample(frac=1.0, random_state=seed)
    root = tempfile.mkdtemp(prefix="rillflow-split-")
    table = os.path.join(root, f"{name}.parquet")
    os.makedirs(table)
    return root, table, [src.iloc[i::pieces] for i in range(pieces)]


def test_payment_reconcile_stream_out_of_order(spark, odd):
    from rillflow.plans import payments
    out = work_dir(spark, "pay-stream")
    o_root, o_table, o_parts = _split_table(odd, "order_events", 3)
    r_table = os.path.join(o_root, "receipts.parquet")
    os.makedirs(r_table)
    r_parts = [pd.read_parquet(f"{odd}/receipts.parquet").sample(frac=1.0, random_state=5).iloc[i::3] for i in range(3)]
    for i in range(3):
        o_parts[i].to_parquet(os.path.join(o_table, f"p{i}.parquet"), index=False)
        r_parts[2 - i].to_parquet(os.path.join(r_table, f"p{i}.parquet"), index=False)
        got = streams.payment_reconcile_stream(spark, o_root, out, late_ms=30 * 86_400_000, ended=i == 2, max_files=1)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in payments.payment_reconcile(spark, odd).collect()}


def test_sensor_streams_equal_batch(spark, odd):
    root, table, parts = _split_table(odd, "sensor_readings", 3)
    outs = {n: work_dir(spark, n) for n in ("csum", "topk", "ctl")}
    ctl = pd.read_parquet(f"{odd}/control_signals.parquet")
    ctl.to_parquet(os.path.join(root, "control_signals.parquet"), index=False)
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(table, f"p{i}.parquet"), index=False)
        csum = streams.cumulative_sum_stream(spark, root, outs["csum"], max_files=1)
        topk = streams.running_top_k_stream(spark, root, outs["topk"], max_files=1)
        ctl_modes = streams.control_switch_stream(spark, root, outs["ctl"], max_files=1)
    norm = lambda df: {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}
    assert norm(csum) == norm(sensors.cumulative_sum(spark, odd))
    assert norm(topk) == norm(sensors.running_top_k(spark, odd))
    from rillflow.plans import payments
    assert norm(ctl_modes) == norm(payments.control_switch(spark, odd))


def test_trailing_revenue_stream_equals_batch(spark, odd):
    root, table, parts = _split_table(odd, "db_changes", 3, seed=9)
    out = work_dir(spark, "revenue-stream")
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(table, f"p{i}.parquet"), index=False)
        got = streams.trailing_revenue_stream(spark, root, out, max_files=1)
    want = {tuple(r) for r in cdc.trailing_revenue(spark, odd).collect()}
    assert {tuple(r) for r in got.collect()} == want


def test_log_split_outputs(spark, odd):
    out = os.path.join(work_dir(spark, "split").replace("file:", ""), "streams")
    got = streams.log_split_outputs(spark, odd, out)
    assert {d for d in os.listdir(out) if d.startswith("stream=")} == {"stream=page", "stream=start"}
    assert got.count() == streams.applog.log_split(streams.read_table(spark, odd, "app_log_lines")).count()


def test_tracking_job_counters_add_up(spark, odd):
    out = work_dir(spark, "etl-counters")
    root, table, parts = _split_table(odd, "tracking_envelopes", 2)
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(table, f"p{i}.parquet"), index=False)
    pd.read_parquet(f"{odd}/product_dim.parquet").to_parquet(os.path.join(root, "product_dim.parquet"), index=False)
    streams.tracking_etl(spark, root, out, max_files=1)
    sums = spark.read.parquet(os.path.join(out, "counters")).drop("batch_id").groupBy().sum().collect()[0]
    assert tuple(sums) == tuple(tracking.etl_counters(spark, odd).collect()[0])


def test_rejected_events_are_set_aside(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same_rows(streams.tracking_quarantine_job(spark, folder), folder, tracking.TRACKING_QUARANTINE_JOB_SQL)


def test_counts_after_a_failed_batch(spark, odd, monkeypatch):
    out = work_dir(spark, "etl-failed")
    wide_row = streams.tracking.wide_row
    monkeypatch.setattr(streams.tracking, "wide_row", lambda *a: wide_row(*a).withColumn("pid", F.raise_error(F.lit("store is full"))))
    with pytest.raises(Exception, match="store is full"):
        streams.tracking_etl(spark, odd, out)
    counts = streams.tracking_counts(spark, out).first()
    assert counts.failed == counts.received == counts.kept_events > 0 and counts.written == 0
    monkeypatch.undo()
    loaded = streams.tracking_etl(spark, odd, out).count()
    counts = streams.tracking_counts(spark, out).first()
    assert (counts.received, counts.written, counts.failed) == (loaded, loaded, 0)
    rejected = streams.tracking_quarantine(spark, out).selectExpr("count_if(idx = -1) AS envelopes", "count_if(idx >= 0) AS events").first()
    assert tuple(rejected) == (counts.raw_envelopes - counts.parsed_envelopes, counts.raw_events - counts.kept_events)


def test_windowed_streams(spark, odd, sf001):
    from rillflow.plans import payments
    tum = streams.tumbling_sum_stream(spark, odd, work_dir(spark, "tum"))
    batch = {tuple(r) for r in sensors.tumbling_sum(spark, odd).collect()}
    got = {tuple(r) for r in tum.collect()}
    assert got == batch
    ses = {tuple(r) for r in streams.session_sum_stream(spark, odd, work_dir(spark, "ses")).collect()}
    assert ses == {tuple(r) for r in sensors.session_sum(spark, odd).collect()}
    wj = streams.window_join_stream(spark, odd, work_dir(spark, "wj"))
    assert {tuple(r) for r in wj.collect()} == {tuple(r) for r in payments.window_join(spark, odd).collect()}
    slide = streams.sliding_token_count_stream(spark, sf001, work_dir(spark, "slide"))
    from rillflow.plans import text
    tokens = text.tokenize(spark, sf001).count()
    assert sum(r.n for r in slide.collect()) == 2 * tokens


def test_pretty_printed_binlog_documents(spark, tmp_path):
    from rillflow.operators import binlog
    from rillflow.sources.files import read_json_documents
    # a made-up, pretty-printed binlog message
    (tmp_path / "m.json").write_text('{\n  "data": [{"id": "1", "name": "x"}],\n  "database": "demo",\n'
                                     '  "es": 1000, "id": 7, "isDdl": false,\n  "sqlType": {"id": 4},\n'
                                     '  "table": "t", "ts": 1001, "type": "INSERT"\n}\n')
    doc = read_json_documents(spark, str(tmp_path))
    as_topic = doc.selectExpr("'ods_binlog' AS topic", "0 AS shard", "CAST(1 AS BIGINT) AS log_offset",
                              "to_json(struct(*)) AS value")
    lines = [r.line for r in binlog.binlog_flatten(as_topic).collect()]
    assert lines == ["7,1000,1001,INSERT-->4,id-->1,name-->x"]


def test_envelopes_of_one_file_are_unpacked_by_several_tasks(spark, tmp_path, sf001):
    rng = random.Random(1)
    # Bodies made up for the test: long texts that are no JSON, so that each comes out as rejected.
    bodies = [rng.randbytes(500_000).hex() for _ in range(24)]
    rows = pd.DataFrame({"recv_id": range(24), "recv_ts": pd.Timestamp("2025-03-16", tz="UTC"), "body": bodies})
    rows.to_parquet(tmp_path / "tracking_envelopes.parquet", row_group_size=1, compression=None, index=False)
    shutil.copy(f"{sf001}/product_dim.parquet", tmp_path)
    out, cores = work_dir(spark, "envelopes"), spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        streams.tracking_etl(spark, str(tmp_path), out)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if cores is None else spark.conf.set("spark.sql.files.minPartitionNum", cores)
    rejected = streams.tracking_quarantine(spark, out)
    assert rejected.count() == 24
    assert len(rejected.inputFiles()) > 1
