import pytest

from rillflow.operators import ads as ops
from rillflow.plans import ads
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ad_click_count_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(ads.ad_click_count(spark, folder), folder, ads.AD_CLICK_COUNT_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ad_click_trace_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(ads.ad_click_trace(spark, folder), folder, ads.AD_CLICK_TRACE_SQL)


def test_ad_click_hourly_matches_sql(spark, odd):
    assert_same_rows(ads.ad_click_hourly(spark, odd), odd, ads.AD_CLICK_HOURLY_SQL)


def test_trace_spans_chunks_and_null_groups(spark):
    rows = [(1, 7, None, "a", 10), (1, 7, None, "a", 10), (2, 7, None, "b", 200),
            (3, 7, "P", "c", 5), (3, 7, "P", "c", 400), (4, 8, "P", "d", 401)]
    df = spark.createDataFrame(rows, "user_id bigint, ad_id bigint, province string, city string, ts bigint")
    out = {(r.province, r.ad_id, r.ts, r.clicks) for r in ops.ad_click_trace(df, chunk_seconds=60).collect()}
    assert out == {(None, 7, 10, 1), (None, 7, 10, 2), (None, 7, 200, 3), ("P", 7, 5, 1),
                   ("P", 7, 400, 2), ("P", 8, 401, 1)}
