"""Billing of ad clicks and the audit of captured changes. All rows here are made up for the tests."""

import json
import os

import pytest
from rillflow.plans import cdc, streams
from rillflow.streaming.ordered import charged_clicks
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same_rows(streams.ad_click_billing_job(spark, folder), folder, streams.AD_CLICK_BILLING_JOB_SQL)
    assert_same_rows(cdc.cdc_gap_audit_job(spark, folder), folder, cdc.CDC_GAP_AUDIT_JOB_SQL)


def test_free_clicks_do_not_prolong_the_pause():
    from pyspark.sql import Row
    click = Row("ts")
    memory, out, _ = charged_clicks(10)((1, 7), None, [click(t) for t in (0, 0, 5, 9, 10, 19)], 0)
    assert out == [(7, 0, 6, 2)] and memory == (10,)
    assert charged_clicks(10)((1, 7), memory, [click(86_400)], 0)[1] == [(7, 1, 1, 1)]
