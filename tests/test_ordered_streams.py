"""Streams in order of event time. All readings and payments here are made up for the tests."""

import os
import random
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import Row
from pyspark.sql.types import StructType

from rillflow.functions.time import epoch_to_instant
from rillflow.operators import payments as payment_ops
from rillflow.operators import windows
from rillflow.plans import payments, sensors, streams
from rillflow.session import work_dir
from rillflow.sources.tables import stream_table
from rillflow.streaming import ordered
from rillflow.streaming.sinks import run_stream
from tests.oracle import assert_same_rows

READINGS = {"reading_id": "int64", "id": "str", "ts": "int64", "vc": "Int32"}


def land(folder, name, part, rows, columns=READINGS):
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    pd.DataFrame(rows, columns=list(columns)).astype(columns).to_parquet(os.path.join(table, f"p{part}.parquet"), index=False)


@pytest.mark.parametrize("walk", [ordered.rising(), ordered.trailing_maxima(1), ordered.matching(), ordered.outages(1), ordered.charged_clicks(1)])
def test_processor_starts_where_the_library_is_not_installed(walk):
    processor = ordered._InOrder(walk, StructType(), "last INT", ["ts"], 1)
    load = "import pickle, sys; print(pickle.load(sys.stdin.buffer).order)"
    found = subprocess.run([sys.executable, "-I", "-c", load], input=CloudPickleSerializer().dumps(processor), capture_output=True, check=True)
    assert found.stdout.strip() == b"['ts']"


def test_alert_fires_while_its_sensor_is_silent(spark, tmp_path):
    folder, out = str(tmp_path), work_dir(spark, "rise")

    def alerts():
        found = streams.rising_alert_stream(spark, folder, out, late_ms=1000)
        return sorted(tuple(r) for r in found.collect())
    land(folder, "sensor_readings", 0, [(1, "a", 10_000, 5), (2, "b", 10_000, 5), (3, "b", 11_000, 4)])
    assert alerts() == []
    land(folder, "sensor_readings", 1, [(4, "b", 15_900, 4)])
    assert alerts() == []  # event time is at 14,900 only
    land(folder, "sensor_readings", 2, [(5, "b", 16_000, 4)])  # no reading of "a", and the job was restarted
    assert alerts() == [("a", 15_000)]
    land(folder, "sensor_readings", 3, [(6, "a", 15_500, 1), (7, "a", 20_000, 9), (8, "b", 40_000, 1)])
    assert alerts() == [("a", 15_000), ("a", 25_000)]


def test_rows_come_out_once_their_time_is_complete(spark, tmp_path):
    folder, out = str(tmp_path), work_dir(spark, "max")

    def maxima():
        return sorted(tuple(r) for r in streams.trailing_max_stream(spark, folder, out, range_ms=100, late_ms=50).collect())
    land(folder, "sensor_readings", 0, [(1, "a", 1000, 5), (2, "a", 1000, None), (3, "a", 1060, 1)])
    first = [(1, "a", 1000, 5), (2, "a", 1000, 5)]
    assert maxima() == first
    land(folder, "sensor_readings", 1, [(4, "a", 1030, 7), (5, "a", 1005, 99)])  # out of order; the last one is too late
    assert maxima() == first
    land(folder, "sensor_readings", 2, [(6, "b", 3000, 1)])
    assert maxima() == [*first, (3, "a", 1060, 7), (4, "a", 1030, 7)]


def test_watermark_drops_late_readings(spark, tmp_path):
    folder = str(tmp_path)
    for part, ts in enumerate((1_000, 60_000, 61_000, 2_000, 120_000)):  # the fourth comes after its window was closed
        land(folder, "sensor_readings", part, [(part, "a", ts, 10 ** part)])
        os.utime(tmp_path / "sensor_readings.parquet" / f"p{part}.parquet", (part + 1, part + 1))
    stream = stream_table(spark, folder, "sensor_readings", max_files=1)
    sums = windows.window_sum(stream.withColumn("event_ts", epoch_to_instant("ts")).withWatermark("event_ts", "20 seconds"), "event_ts", "vc", "10 seconds")
    data = work_dir(spark, "late")
    run_stream(sums, work_dir(spark, "late-checkpoint"), path=data)
    assert sorted(r.total for r in spark.read.parquet(data).collect()) == [1, 110]


@pytest.mark.parametrize("job, batch", [(streams.rising_alert_stream, sensors.rising_alert), (streams.trailing_max_stream, sensors.trailing_max)])
def test_whole_table_in_any_order(spark, odd, tmp_path, job, batch):
    rows = pd.read_parquet(f"{odd}/sensor_readings.parquet").sample(frac=1.0, random_state=3)
    out = work_dir(spark, "in-order")
    os.makedirs(tmp_path / "sensor_readings.parquet")
    for i in range(3):
        rows.iloc[i::3].to_parquet(tmp_path / "sensor_readings.parquet" / f"p{i}.parquet", index=False)
        got = job(spark, str(tmp_path), out, late_ms=30 * 86_400_000, ended=i == 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch(spark, odd).collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outages(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same_rows(streams.sensor_outage_job(spark, folder), folder, streams.SENSOR_OUTAGE_JOB_SQL)


def test_outage_is_raised_before_the_sensor_is_back(spark, tmp_path):
    folder, out = str(tmp_path), work_dir(spark, "outage")

    def found():
        return sorted(tuple(r) for r in streams.sensor_outages(spark, folder, out, limit_ms=100, late_ms=10).collect())
    land(folder, "sensor_readings", 0, [(1, "a", 1000, None), (2, "b", 1000, 1), (3, "b", 1100, 1), (4, "b", 1111, 1)])
    assert found() == [("a", 1000, 1100, None)]
    land(folder, "sensor_readings", 1, [(5, "a", 1150, 1), (6, "b", 1170, 1)])
    assert found() == [("a", 1000, 1100, 1150)]


def test_walks_carry_their_memory_over_any_cut():
    rng = random.Random(1)
    reading, record = Row("reading_id", "ts", "vc"), Row("event_time", "side", "line_no", "order_id", "pay_channel")
    readings = [reading(i, t * 100, rng.choice([None, 1, 2, 3])) for i, t in enumerate(sorted(rng.choices(range(400), k=300)))]
    records = [record(t, rng.randrange(2), i, i, "x") for i, t in enumerate(sorted(rng.choices(range(90), k=60)))]
    for make, rows, at in ((lambda: ordered.rising(500), readings, "ts"), (lambda: ordered.trailing_maxima(700), readings, "ts"),
                           (lambda: ordered.outages(300), readings, "ts"), (lambda: ordered.matching(), records, "event_time")):
        last = rows[-1][at] + 10_000
        _, whole, _ = make()(("k",), None, rows, last)
        memory, parts, walk = None, [], make()
        for until in range(0, last + 1, 50):
            memory, out, _ = walk(("k",), memory, [r for r in rows if until - 50 < r[at] <= until], until)
            parts += out
        final = {r[:3] if at == "ts" and len(r) == 4 and "last_ts" in r.__fields__ else r: r for r in parts}
        assert sorted(final.values(), key=str) == sorted(whole, key=str)


def test_expired_records_match_nothing():
    record = Row("side", "line_no", "event_time", "order_id", "pay_channel")
    walk = ordered.matching(expire_ms=5000)
    memory, _, wake = walk(("t",), None, [record(0, 1, 100, 9, None)], 100_000)
    assert wake == 105_001
    assert walk(("t",), memory, [record(1, 2, 106, None, "x")], 106_000)[1] == []
    assert walk(("t",), memory, [record(1, 2, 105, None, "x")], 105_000)[1] == [("t", 9, 1, 2, "x", 100, 105)]
    assert walk(("t",), memory, [], wake) == (None, [], None)


def test_window_join_drops_records_of_closed_windows(spark, tmp_path):
    folder, ckpt, data = str(tmp_path), work_dir(spark, "join"), work_dir(spark, "joined")
    pays = {"line_no": "int64", "order_id": "int64", "event_type": "str", "tx_id": "str", "event_time": "int64"}
    receipts = {"line_no": "int64", "tx_id": "str", "pay_channel": "str", "event_time": "int64"}
    held = []
    for part, start in enumerate((0, 10_000, 20_000)):
        land(folder, "order_events", part, [(start + i, i, "pay", f"t{i}", start + i) for i in range(50)], pays)
        land(folder, "receipts", part, [(start + i, f"t{i}", "x", start + i + i % 2) for i in range(50)], receipts)
        joined = payment_ops.window_join_streams(stream_table(spark, folder, "order_events"), stream_table(spark, folder, "receipts"), 5, "10 seconds")
        query = run_stream(joined, ckpt, path=data)
        held.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert max(held) <= 100  # one part's records, not all those before
    assert {tuple(r) for r in spark.read.parquet(data).collect()} == {tuple(r) for r in payments.window_join(spark, folder).collect()}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def default_state_store(spark):
    """The session as it is where nobody has chosen a state store."""
    chosen = spark.conf.get(STATE_STORE)
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, plain)
    yield plain
    spark.conf.set(STATE_STORE, chosen)


def test_outages_in_a_session_with_the_default_state_store(spark, tmp_path, default_state_store):
    land(str(tmp_path), "sensor_readings", 0, [(1, "a", 1000, 5), (2, "a", 401_000, 5), (3, "b", 1000, 1)])
    found = streams.sensor_outage_job(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("a", 1000, 301_000, 401_000), ("b", 1000, 301_000, None)]
    assert spark.conf.get(STATE_STORE) == default_state_store


def test_click_billing_in_a_session_with_the_default_state_store(spark, tmp_path, default_state_store):
    clicks = {"user_id": "int64", "ad_id": "int64", "province": "str", "city": "str", "ts": "int64"}
    land(str(tmp_path), "ad_clicks", 0, [(1, 7, "p", "c", 1000), (1, 7, "p", "c", 1001), (1, 7, "p", "c", 4600)], clicks)
    assert [tuple(r) for r in streams.ad_click_billing_job(spark, str(tmp_path)).collect()] == [("1970-01-01", 7, 3, 2)]
