import pytest

from rillflow.operators import applog as ops
from rillflow.plans import applog
from tests.oracle import assert_same_rows

CASES = [
    ("json_log_scan", applog.JSON_LOG_SCAN_SQL),
    ("new_visitor_fix", applog.NEW_VISITOR_FIX_SQL),
    ("new_visitor_fix_by_day", applog.NEW_VISITOR_FIX_BY_DAY_SQL),
    ("log_split", applog.LOG_SPLIT_SQL),
    ("display_explode", applog.DISPLAY_EXPLODE_SQL),
    ("daily_new_devices", applog.DAILY_NEW_DEVICES_SQL),
    ("page_display_counts", applog.PAGE_DISPLAY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(applog, name)(spark, folder), folder, sql)


def _lines(spark, values):
    rows = [(i, 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_offset bigint, shard int, value string")


def test_parse_edge_cases(spark):
    # made-up messages for the test, several deliberately malformed
    values = ['{"common":{"mid":"m"},"ts":"12","start":{}}', '[1]', '{"ts":1.5,"displays":[null,{}]}',
              '{"common":"x","ts":7,"start":{"a":1}}', '{"ts":12', None]
    got = {r.log_offset: r for r in ops.json_log_scan(_lines(spark, values)).collect()}
    assert got[0].parsed and got[0].mid == "m" and got[0].ts is None and got[0].start_keys == 0
    assert not got[1].parsed and got[1].mid is None
    assert got[2].parsed and got[2].ts is None and got[2].display_count == 2
    assert got[3].parsed and got[3].mid is None and got[3].ts == 7 and got[3].start_keys == 1
    assert not got[4].parsed and not got[5].parsed


def test_repair_keeps_first_claim_only(spark):
    # made-up messages for the test
    values = ['{"common":{"mid":"a","is_new":"0"},"ts":1}', '{"common":{"mid":"a","is_new":"1"},"ts":2}',
              '{"common":{"mid":"a","is_new":"1"},"ts":3}', '{"common":{"mid":"a","is_new":null},"ts":4}',
              '{"common":{"mid":"b","is_new":"1"},"ts":86400000}',
              '{"common":{"mid":"b","is_new":"1"},"ts":86400001}',
              '{"common":{"mid":"b","is_new":"1"},"ts":172800000}']
    df = _lines(spark, values)
    plain = {r.log_offset: r.is_new for r in ops.new_visitor_fix(df).collect()}
    assert plain == {0: "0", 1: "1", 2: "0", 3: None, 4: "1", 5: "0", 6: "0"}
    by_day = {r.log_offset: r.is_new for r in ops.new_visitor_fix(df, by_day=True).collect()}
    assert by_day == {0: "0", 1: "1", 2: "1", 3: None, 4: "1", 5: "1", 6: "0"}


def test_json_log_scan_on_a_stream_equals_batch(spark, odd):
    import os

    from rillflow.session import work_dir
    from rillflow.sources.tables import read_table, stream_table
    from rillflow.streaming.sinks import run_stream
    out = work_dir(spark, "scan-stream")
    run_stream(ops.json_log_scan(stream_table(spark, odd, "app_log_lines")),
                        os.path.join(out, "_checkpoint"), path=os.path.join(out, "data"))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "data")).collect())
    want = sorted(tuple(r) for r in ops.json_log_scan(read_table(spark, odd, "app_log_lines")).collect())
    assert got == want
