import pandas as pd
import pytest

from rillflow.operators import sensors as ops
from rillflow.plans import sensors
from tests.oracle import assert_same_rows

CASES = [
    ("filter_project", sensors.FILTER_PROJECT_SQL),
    ("event_time_columns", sensors.EVENT_TIME_COLUMNS_SQL),
    ("ingest_time_columns", sensors.INGEST_TIME_COLUMNS_SQL),
    ("render_messages", sensors.RENDER_MESSAGES_SQL),
    ("tumbling_sum", sensors.TUMBLING_SUM_SQL),
    ("session_sum", sensors.SESSION_SUM_SQL),
    ("trailing_max", sensors.TRAILING_MAX_SQL),
    ("cumulative_sum", sensors.CUMULATIVE_SUM_SQL),
    ("running_top_k", sensors.RUNNING_TOP_K_SQL),
    ("jump_alert", sensors.JUMP_ALERT_SQL),
    ("running_record_count", sensors.RUNNING_RECORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(sensors, name)(spark, folder), folder, sql)


def brute_rising(pdf: pd.DataFrame, hold: int = 5000):
    out = set()
    pdf = pdf[pdf.vc.notna()].sort_values(["id", "ts", "reading_id"])
    for sid, g in pdf.groupby("id"):
        last, deadline = 0, None
        for ts, vc in zip(g.ts, g.vc):
            if deadline is not None and ts > deadline:
                out.add((sid, deadline))
                deadline = None
            if vc > last and deadline is None:
                deadline = ts + hold
            elif vc <= last:
                deadline = None
            last = vc
        if deadline is not None:
            out.add((sid, deadline))
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_rising_alert_matches_sequential_model(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    pdf = pd.read_parquet(f"{folder}/sensor_readings.parquet")
    got = {(r.id, r.deadline) for r in sensors.rising_alert(spark, folder).collect()}
    assert got == brute_rising(pdf)


def test_rising_alert_edges(spark):
    rows = [  # made-up readings: fall exactly at, and just after, the deadline; a re-arming rise
        (1, "a", 0, 5), (2, "a", 5000, 3),
        (3, "b", 0, 5), (4, "b", 5001, 3),
        (5, "c", 0, 5), (6, "c", 3000, 6), (7, "c", 6000, 7), (8, "c", 6500, 1),
        (9, "d", 0, 1), (10, "d", 1, None),
    ]
    df = spark.createDataFrame(rows, "reading_id bigint, id string, ts bigint, vc int")
    got = {(r.id, r.deadline) for r in ops.rising_alert(df, chunk_ms=1000).collect()}
    assert got == {("b", 5000), ("c", 5000), ("d", 5000)}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_monitor_matches_parts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    pdf = pd.read_parquet(f"{folder}/sensor_readings.parquet")
    used = pdf[pdf.vc.notna()]
    mon = {r.id: r for r in sensors.sensor_alert_monitor(spark, folder).collect()}
    assert set(mon) == set(used.id)
    rising = brute_rising(pdf)
    for sid, g in used.groupby("id"):
        row = mon[sid]
        assert row.readings == len(g)
        assert row.last_ts == g.ts.max()
        assert row.top_vc == sorted(g.vc.astype(int), reverse=True)[:3]
        assert row.rising_alerts == sum(1 for s, _ in rising if s == sid)


def test_chunked_scans_cross_chunk_boundaries(spark):
    rows = [(i, "s", i * 700, v) for i, v in enumerate([1, 30, 30, None, 5, 50, 49, 2, 70])]
    df = spark.createDataFrame(rows, "reading_id bigint, id string, ts bigint, vc int")
    tops = {r.reading_id: r.top_vc for r in ops.running_top_k(df, chunk_ms=1000).collect()}
    assert tops[8] == [70, 50, 49] and tops[2] == [30, 30, 1] and 3 not in tops
    jumps = {r.reading_id: r.diff for r in ops.jump_alert(df, chunk_ms=1000).collect()}
    assert jumps == {1: 29, 4: -25, 5: 45, 7: -47, 8: 68}
