import pytest

from rillflow.plans import payments, reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(reports.order_status_daily(spark, folder), folder, reports.ORDER_STATUS_DAILY_SQL)
    assert_same_rows(reports.sensor_hourly_stats(spark, folder), folder, reports.SENSOR_HOURLY_STATS_SQL)


def test_payment_latency_totals(spark, odd):
    rows = reports.payment_match_latency(spark, odd).collect()
    matches = payments.payment_reconcile(spark, odd).collect()
    assert sum(r.matches for r in rows) == len(matches)
    for r in rows:
        assert r.min_lag_s <= r.avg_lag_s <= r.max_lag_s


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_new_device_retention_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(reports.new_device_retention(spark, folder), folder, reports.NEW_DEVICE_RETENTION_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_sales_reports_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(reports.bought_together_report(spark, folder), folder, reports.BOUGHT_TOGETHER_REPORT_SQL)
    assert_same_rows(reports.customer_segments_job(spark, folder), folder, reports.CUSTOMER_SEGMENTS_JOB_SQL)
