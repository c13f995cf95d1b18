import json
import os

import pandas as pd

from rillflow.plans import applog, streams
from rillflow.session import work_dir
from rillflow.streaming.sinks import session_settings
from tests.oracle import assert_same_rows


def test_topic_source_reads_each_message_once(spark, odd):
    got = streams.topic_source(spark, odd)
    pdf = pd.read_parquet(f"{odd}/app_log_lines.parquet").drop_duplicates(["shard", "log_offset"])
    rows = {(r.shard, r.log_offset): r.value for r in got.collect()}
    assert len(rows) == got.count() == len(pdf)
    assert rows == {(s, o): v for s, o, v in zip(pdf.shard, pdf.log_offset, pdf.value)}


def test_topic_sink_round_trip(spark, odd):
    got = streams.topic_sink(spark, odd).collect()
    split = {(r.shard, r.log_offset): r.stream for r in applog.log_split(spark, odd).collect()}
    assert len(got) == len(split)
    pdf = pd.read_parquet(f"{odd}/app_log_lines.parquet")
    values = {f"{s}-{o}": v for s, o, v in zip(pdf.shard, pdf.log_offset, pdf.value)}
    for r in got:
        shard, offset = r.source_key.split("-")
        assert r.topic == ("start_log" if split[(int(shard), int(offset))] == "start" else "page_log")
        assert json.loads(r.value) == json.loads(values[r.source_key])


def batch_layering(spark, folder):
    rep = {(r.shard, r.log_offset): r for r in applog.new_visitor_fix(spark, folder).collect()}
    split = {(r.shard, r.log_offset): r.stream for r in applog.log_split(spark, folder).collect()}
    scan = {(r.shard, r.log_offset): r for r in applog.json_log_scan(spark, folder).collect()}
    want = set()
    for key, stream in split.items():
        s = scan[key]
        is_new = rep[key].is_new if key in rep else s.is_new
        want.add((stream, key[0], key[1], -1, s.mid, is_new, s.page_id))
    for d in applog.display_explode(spark, folder).collect():
        s = scan[(d.shard, d.log_offset)]
        key = (d.shard, d.log_offset)
        is_new = rep[key].is_new if key in rep else s.is_new
        want.add(("display", d.shard, d.log_offset, d.pos, s.mid, is_new, d.page_id))
    return want


def test_layering_job_equals_batch_across_restarts(spark, odd):
    out = work_dir(spark, "layering-test")
    first = streams.app_log_layering(spark, odd, out, max_files=1)
    again = streams.app_log_layering(spark, odd, out, max_files=1)
    want = batch_layering(spark, odd)
    assert {tuple(r) for r in first.collect()} == want
    assert {tuple(r) for r in again.collect()} == want
    published = spark.read.parquet(os.path.join(out, "topics")).collect()
    assert {r.topic for r in published} <= {"app_starts", "app_pages", "app_displays"}


def test_stream_sql_equals_batch(spark, sf001):
    assert_same_rows(streams.stream_sql_query(spark, sf001), sf001, streams.STREAM_SQL_QUERY_SQL)


def test_layering_job_with_late_files_and_restart(spark, odd):
    import tempfile
    src = pd.read_parquet(f"{odd}/app_log_lines.parquet")
    shuffled = src.sample(frac=1.0, random_state=7).reset_index(drop=True)
    root = tempfile.mkdtemp(prefix="rillflow-landed-")
    table = os.path.join(root, "app_log_lines.parquet")
    os.makedirs(table)
    parts = [shuffled.iloc[i::4] for i in range(4)]
    out = work_dir(spark, "layering-restart")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(table, f"part-{i}.parquet"), index=False)
    streams.app_log_layering(spark, root, out, max_files=1)
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(os.path.join(table, f"part-{i}.parquet"), index=False)
    final = streams.app_log_layering(spark, root, out, max_files=1)
    assert {tuple(r) for r in final.collect()} == batch_layering(spark, odd)


def test_layering_job_has_more_tasks_for_more_input(spark, tmp_path):
    table = tmp_path / "app_log_lines.parquet"
    table.mkdir()
    for i in range(40):  # lines made up for the test, no JSON, so that each comes out as rejected
        rows = pd.DataFrame({"log_offset": range(5), "shard": i, "recv_ts": pd.Timestamp("2025-03-16", tz="UTC"), "value": "cut off {"})
        rows.astype({"shard": "int32"}).to_parquet(table / f"part-{i}.parquet", index=False)
    out, shuffles = work_dir(spark, "layering-large"), spark.conf.get("spark.sql.shuffle.partitions")
    assert streams.app_log_layering(spark, str(tmp_path), out).count() == 0
    rejected = spark.read.parquet(os.path.join(out, "quarantine"))
    assert rejected.count() == 200
    assert len(rejected.inputFiles()) > int(shuffles)
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffles


def test_tracking_job_takes_small_pieces_of_a_large_file(spark, tmp_path):
    # Bodies made up for the test, no JSON, so that each comes out as rejected.
    now = pd.Timestamp("2025-03-16", tz="UTC")
    rows = pd.DataFrame({"recv_id": range(12), "recv_ts": now, "client_ip": "", "body": [os.urandom(500_000).hex() for _ in range(12)]})
    rows.to_parquet(tmp_path / "tracking_envelopes.parquet", index=False, row_group_size=1, compression=None)
    pd.DataFrame({"spuid": ["p"], "sputype": ["t"], "updated_at": now}).to_parquet(tmp_path / "product_dim.parquet", index=False)
    out = work_dir(spark, "tracking-large")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        streams.tracking_etl(spark, str(tmp_path), out)
    rejected = streams.tracking_quarantine(spark, out)
    assert rejected.count() == 12
    assert len(rejected.inputFiles()) >= 3


def _split_changes(odd, pieces=4):
    import tempfile
    src = pd.read_parquet(f"{odd}/db_changes.parquet")
    shuffled = src.sample(frac=1.0, random_state=11).reset_index(drop=True)
    root = tempfile.mkdtemp(prefix="rillflow-changes-")
    table = os.path.join(root, "db_changes.parquet")
    os.makedirs(table)
    parts = [shuffled.iloc[i::pieces] for i in range(pieces)]
    return root, table, parts


def test_cdc_snapshot_job_out_of_order_batches(spark, odd):
    from rillflow.plans import cdc
    root, table, parts = _split_changes(odd)
    out = work_dir(spark, "snapshot-test")
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(table, f"part-{i}.parquet"), index=False)
        got = streams.cdc_snapshot(spark, root, out, max_files=1)
    want = {(str(r.id), str(r.user_id) if r.user_id is not None else None, r.order_status)
            for r in cdc.cdc_table(spark, odd).collect() if r.order_status == "1"}
    assert {(r.id, r.user_id, r.order_status) for r in got.collect()} == want


def test_order_wide_job_equals_batch_join(spark, odd):
    from rillflow.plans import cdc
    root, table, parts = _split_changes(odd, 3)
    out = work_dir(spark, "wide-test")
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(table, f"part-{i}.parquet"), index=False)
        got = streams.order_wide_upsert(spark, root, out, max_files=1)
    want = {tuple(r) for r in cdc.paid_order_wide(spark, odd).collect()}
    assert {tuple(r) for r in got.collect()} == want


def test_topic_source_latest_skips_existing_messages(spark, odd):
    import datetime as dt
    import tempfile
    root = tempfile.mkdtemp(prefix="rillflow-latest-")
    table = os.path.join(root, "app_log_lines.parquet")
    os.makedirs(table)
    pd.read_parquet(f"{odd}/app_log_lines.parquet").to_parquet(os.path.join(table, "old.parquet"), index=False)
    out = work_dir(spark, "latest")
    assert streams.consume_topic(spark, root, "app_log_lines", out, start="latest").count() == 0
    later = pd.DataFrame({"log_offset": [10**9], "shard": [0],
                          "recv_ts": [pd.Timestamp(dt.datetime.now(dt.timezone.utc) + dt.timedelta(minutes=5))],
                          "value": ['{"ts":1}']}).astype({"shard": "int32"})
    later["recv_ts"] = later["recv_ts"].astype("datetime64[us, UTC]")
    later.to_parquet(os.path.join(table, "new.parquet"), index=False)
    got = streams.consume_topic(spark, root, "app_log_lines", out, start="latest").collect()
    assert [(r.log_offset, r.value) for r in got] == [(10**9, '{"ts":1}')]


def test_live_trigger_flushes_on_interval(spark, odd):
    from rillflow.sources.tables import stream_table
    from rillflow.streaming.sinks import read_batches, start_live, write_batch
    out = work_dir(spark, "live")
    q = start_live(stream_table(spark, odd, "sensor_readings"), os.path.join(out, "_checkpoint"),
                   lambda df, bid: write_batch(df, os.path.join(out, "rows"), bid), every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert read_batches(spark, os.path.join(out, "rows")).count() == len(pd.read_parquet(f"{odd}/sensor_readings.parquet"))
