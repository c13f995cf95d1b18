"""Small cases worked out by hand: window frames, sessions, top-k and binlog lines."""

import json

import pytest

from rillflow.operators import binlog, sensors, tracking, windows
from rillflow.operators.applog import json_log_scan

# Made-up readings for the test: seconds after midnight UTC, pump and level.
DAY_MS = 1_741_219_200_000
LEVELS = [(2, "north", 5), (3, "south", 40), (6, "north", 9), (12, "north", 7), (19, "south", 40), (26, "south", 11)]


@pytest.fixture
def levels(spark):
    rows = [(i, pump, DAY_MS + second * 1000, level) for i, (second, pump, level) in enumerate(LEVELS)]
    return spark.createDataFrame(rows, "reading_id bigint, id string, ts bigint, vc int")


def test_windows(levels):
    highest = {r.reading_id: r.max_v for r in windows.trailing_max(levels).collect()}
    assert highest == {0: 5, 1: 40, 2: 9, 3: 9, 4: 40, 5: 40}
    assert sorted(r.total for r in windows.tumbling_sum(levels).collect()) == [11, 47, 54]
    assert sorted(r.total for r in windows.session_sum(levels).collect()) == [7, 11, 40, 54]


def test_running_top_three(levels):
    got = {r.reading_id: r.top_vc for r in sensors.running_top_k(levels).collect()}
    assert got == {0: [5], 1: [40], 2: [9, 5], 3: [9, 7, 5], 4: [40, 40], 5: [40, 40, 11]}


def topic(spark, name, *values):
    rows = [(name, 0, i, v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, shard int, log_offset bigint, value string")


def test_binlog_lines(spark):
    # Made-up messages; the second holds its rows as text, the third has text after its end.
    message = {"id": 71, "es": 5000, "ts": 5003, "type": "UPDATE", "table": "pump", "isDdl": False, "sqlType": {"id": -5},
               "data": [{"id": "8", "site": None}, None, {"id": "9"}]}
    msgs = topic(spark, "ods_binlog", message, message | {"data": '[{"id": "1"}]'}, json.dumps(message) + " more")
    assert [r.line for r in binlog.binlog_flatten(msgs).orderBy("row_pos").collect()] == [
        "71,5000,5003,UPDATE-->-5,id-->8,site-->null", "71,5000,5003,UPDATE-->-5,id-->9"]


def test_app_logs_must_be_json_objects(spark):
    values = ['{"ts": 1, "start": {"a": 1}, "common": {"mid": "m"}, "displays": [{}, null]}',
              '{"ts": 1, "start": "{\\"a\\": 1}", "common": "{\\"mid\\": \\"m\\"}", "displays": "[1]"}',
              "{'ts': 1}", '{"ts": 1} xyz', '{"v": NaN}', '{"ts": 1, "ts": 2}', "[1]", "null", ""]
    lines = topic(spark, "x", *values)
    got = [tuple(r)[2:] for r in json_log_scan(lines).orderBy("log_offset").collect()]
    no = (False, *[None] * 7)
    assert got == [(True, "m", None, None, 1, None, 1, 2), (True, None, None, None, 1, None, None, None), no, no, no,
                   (True, None, None, None, 2, None, None, None), no, no, no]


def test_tracking_events_need_text_of_an_array_and_an_object(spark):
    event = {"time": 5, "event": "open", "properties": {"pid": "p"}}
    bodies = [{"sa": json.dumps([event, event | {"properties": '{"pid": "p"}'}])}, {"sa": [event]}]
    rows = spark.createDataFrame([(i, None, json.dumps(b)) for i, b in enumerate(bodies)], "recv_id bigint, recv_ts timestamp, body string")
    assert [(r.recv_id, r.idx) for r in tracking.tracking_explode(rows).collect()] == [(0, 0)]
