import json

import pytest

from rillflow.operators import journeys as ops
from rillflow.plans import journeys
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["device_visits", "page_funnel_daily", "campaign_attribution", "display_click_through_job"])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_journeys_match_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(journeys, name)(spark, folder), folder, getattr(journeys, f"{name.upper()}_SQL"))


def _lines(spark, views):
    """App-log lines made up for the test from (mid, ts, page)."""
    rows = [(i, 0, json.dumps({"common": {"mid": mid}, "ts": ts, "page": {"page_id": page}})) for i, (mid, ts, page) in enumerate(views)]
    return spark.createDataFrame(rows, "log_offset bigint, shard int, value string")


def test_visits_end_after_more_than_the_gap(spark):
    lines = _lines(spark, [("a", 0, "home"), ("a", 100, None), ("a", 201, "cart"), ("b", 50, "home")])
    got = {tuple(r) for r in ops.device_visits(lines.union(lines), gap_ms=100).collect()}
    assert got == {("a", 0, 100, 2, "home", None), ("a", 201, 201, 1, "cart", "cart"), ("b", 50, 50, 1, "home", "home")}


def test_funnel_needs_the_steps_in_order(spark):
    lines = _lines(spark, [("a", 1, "cart"), ("a", 2, "home"), ("a", 3, "other"), ("a", 4, "cart"), ("b", 5, "cart"), ("b", 6, "home")])
    got = {tuple(r) for r in ops.page_funnel_daily(lines, ["home", "cart", "cart"]).collect()}
    assert got == {("1970-01-01", 1, "home", 2), ("1970-01-01", 2, "cart", 1), ("1970-01-01", 3, "cart", 0)}


def test_payments_take_the_last_campaign_in_time(spark):
    # Events made up for the test: (device, time, event, campaign code).
    events = [("a", 0, "view", "x-y-z-1"), ("a", 10, "pay_success", None), ("a", 11, "pay_success", None),
              ("b", 5, "pay_success", "p-q-r"), (None, 6, "pay_success", "p-q-r")]
    sa = [{"time": t, "event": e, "properties": {"$device_id": d, "bd": bd}} for d, t, e, bd in events]
    envelopes = spark.createDataFrame([(1, None, json.dumps({"sa": json.dumps(sa)}))], "recv_id bigint, recv_ts timestamp, body string")
    got = {(r.idx, r.touch_time, r.bd_channel, r.bd_activity) for r in ops.campaign_attribution(envelopes, lookback_ms=10).collect()}
    assert got == {(1, 0, "x-y-z", "1"), (2, None, "", ""), (3, 5, "p-q-r", "")}


def test_opening_a_product_counts_for_its_last_display(spark):
    def log(ts, page, item=None, shown=()):  # made up for the test
        displays = [{"display_type": "query", "item": i, "item_type": "sku_id", "pos_id": pos} for pos, i in enumerate(shown)]
        return json.dumps({"common": {"mid": "a"}, "ts": ts, "page": {"page_id": page, "item": item}, "displays": displays})
    logs = [log(0, "home", shown=["7", "8"]), log(10, "home", shown=["8", "7", "7"]), log(20, "good_detail", "7", ["7"]), log(21, "good_detail", "7"),
            log(25, "good_detail", "8"), log(25, "good_detail", "8"), log(90, "good_detail", "8")]
    lines = spark.createDataFrame([(i, 0, v) for i, v in enumerate(logs)], "log_offset bigint, shard int, value string")
    got = {r.pos_id: (r.impressions, r.opened) for r in ops.display_click_through(lines.union(lines), within_ms=50).collect()}
    # The third message shows product 7 at position 0, and the fourth opens it from there.
    assert got == {0: (3, 2), 1: (2, 0), 2: (1, 1)}
