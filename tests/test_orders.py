import threading
import time

import pytest

from rillflow.plans import reports, streams
from rillflow.session import work_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_order_jobs_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(streams.order_history_job(spark, folder), folder, streams.ORDER_HISTORY_JOB_SQL)
    assert_same_rows(streams.order_timeout_job(spark, folder), folder, streams.ORDER_TIMEOUT_JOB_SQL)
    assert_same_rows(reports.brand_sales_report(spark, folder), folder, reports.BRAND_SALES_REPORT_SQL)


def _land(spark, folder, table, rows, schema, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{table}.parquet")


def test_timeouts_come_without_another_event_of_the_order(spark, tmp_path):
    schema, out = "order_id bigint, event_type string, event_time bigint", work_dir(spark, "timeouts-test")
    _land(spark, tmp_path, "order_events", [(1, "create", 0), (2, "create", 500)], schema)
    streams.order_timeouts(spark, str(tmp_path), out)
    alerts = f"{out}/alerts"
    assert spark.read.parquet(alerts).count() == 0
    _land(spark, tmp_path, "order_events", [(3, "create", 700)], schema)
    streams.order_timeouts(spark, str(tmp_path), out)
    assert [r.order_id for r in spark.read.parquet(alerts).where("NOT _deleted").collect()] == [1]
    # A payment in time that arrives late takes the alert back; one after the deadline adds a second alert.
    _land(spark, tmp_path, "order_events", [(1, "pay", 600), (2, "pay", 1101)], schema)
    got = {tuple(r) for r in streams.order_timeouts(spark, str(tmp_path), out).collect()}
    assert got == {(2, "timeout", 500, 1100), (2, "late_pay", 500, 1101), (3, "timeout", 700, 1300)}


def test_history_is_closed_by_changes_in_any_arrival_order(spark, tmp_path):
    schema = "binlog_file string, binlog_pos bigint, row_in_event int, ts_ms bigint, db string, tbl string, op string, before string, after string"
    def change(file, pos, ts, op, status):
        image = '{"id": "7", "order_status": "%s"}' % status
        return (file, pos, 0, ts, "shopdb", "order_info", op, image if op == "d" else None, None if op == "d" else image)
    out = work_dir(spark, "history-test")
    _land(spark, tmp_path, "db_changes", [change("f1", 1, 10, "c", "0"), change("f2", 1, 30, "d", "1")], schema)
    streams.order_history(spark, str(tmp_path), out)
    _land(spark, tmp_path, "db_changes", [change("f1", 2, 20, "u", "1"), change("f1", 1, 10, "c", "0")], schema)
    got = [(r.order_status, r.valid_from, r.valid_to) for r in streams.order_history(spark, str(tmp_path), out).collect()]
    assert sorted(got) == [("0", 10, 20), ("1", 20, 30)]


def test_a_job_with_an_interval_runs_until_stopped(spark, sf001):
    out, before = work_dir(spark, "interval-test"), {q.id for q in spark.streams.active}
    result = []
    job = threading.Thread(target=lambda: result.append(streams.order_timeouts(spark, sf001, out, every="1 second").count()))
    job.start()
    query = None
    for _ in range(600):
        query = query or next((q for q in spark.streams.active if q.id not in before), None)
        if query and query.lastProgress and query.lastProgress["batchId"] >= 0 and not query.status["isTriggerActive"]:
            break
        time.sleep(0.1)
    assert query.isActive and job.is_alive()
    query.stop()
    job.join(60)
    assert result == [streams.order_timeout_job(spark, sf001).count()]
