import random
import pandas as pd
import pytest

from rillflow.operators import control, payments as ops
from rillflow.plans import payments
from tests.oracle import assert_same_rows


def sequential_model(orders: pd.DataFrame, receipts: pd.DataFrame):
    """Walks pays and receipts one record at a time, as the reconciliation is defined."""
    recs = []
    for r in orders.itertuples():
        if r.event_type == "pay" and isinstance(r.tx_id, str) and r.tx_id != "":
            recs.append((r.tx_id, r.event_time, 0, r.line_no, r.order_id, None))
    for r in receipts.itertuples():
        if isinstance(r.tx_id, str) and r.tx_id != "":
            recs.append((r.tx_id, r.event_time, 1, r.line_no, None, r.pay_channel))
    recs.sort()
    pending = {}
    matches = set()
    for tx, t, side, line, oid, ch in recs:
        other = pending.get((tx, 1 - side))
        if other is not None:
            del pending[(tx, 1 - side)]
            p, r = ((t, line, oid), other) if side == 0 else (other, (t, line, ch))
            matches.add((tx, p[2], p[1], r[1], r[2], p[0], r[0]))
        else:
            pending[(tx, side)] = (t, line, oid if side == 0 else ch)
    return matches, recs


@pytest.mark.parametrize("folder_fixture", ["sf001", "sf01", "odd"])
def test_reconcile_matches_sequential_model(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    orders = pd.read_parquet(f"{folder}/order_events.parquet")
    receipts = pd.read_parquet(f"{folder}/receipts.parquet")
    want, recs = sequential_model(orders, receipts)
    got = {tuple(r) for r in payments.payment_reconcile(spark, folder).collect()}
    assert got == want
    unmatched = {(r.side, r.line_no) for r in payments.payment_unmatched(spark, folder).collect()}
    used = {("pay", m[2]) for m in want} | {("receipt", m[3]) for m in want}
    everything = {("pay" if s == 0 else "receipt", line) for _, _, s, line, _, _ in recs}
    assert unmatched == everything - used


def test_reconcile_edge_cases(spark):
    # made-up events: two pays before one receipt (only the later matches), receipt first, empty ids
    orders = spark.createDataFrame([
        (1, 10, "pay", "a", 100), (2, 11, "pay", "a", 101), (3, 12, "pay", "b", 200),
        (4, 13, "create", "", 50), (5, 14, "pay", "", 60), (6, 15, "pay", None, 60)],
        "line_no bigint, order_id bigint, event_type string, tx_id string, event_time bigint")
    receipts = spark.createDataFrame([(1, "a", "wx", 102), (2, "b", "ali", 150), (3, "", "x", 60)],
                                     "line_no bigint, tx_id string, pay_channel string, event_time bigint")
    got = {(r.tx_id, r.pay_line_no, r.receipt_line_no) for r in ops.payment_reconcile(orders, receipts).collect()}
    assert got == {("a", 2, 1), ("b", 3, 2)}
    left = {(r.side, r.line_no) for r in ops.payment_unmatched(orders, receipts).collect()}
    assert left == {("pay", 1)}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_window_join_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(payments.window_join(spark, folder), folder, payments.WINDOW_JOIN_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "sf01", "odd"])
def test_control_switch_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(payments.control_switch(spark, folder), folder, payments.CONTROL_SWITCH_SQL)


def test_control_switch_ties_and_carry(spark):
    readings = spark.createDataFrame([(1, "s", 5, 1), (2, "s", 10, 1), (3, "s", 250, 1), (4, "s", 1, 1)],
                                     "reading_id bigint, id string, ts bigint, vc int")
    # made-up control values, including a padded code and a null
    controls = spark.createDataFrame([(1, 10, "0"), (2, 10, "1"), (3, 100, " 1"), (4, 3, None)],
                                     "ctl_id bigint, ts bigint, value string")
    got = {r.reading_id: r.mode for r in control.control_switch(readings, controls, bucket_ms=50).collect()}
    assert got == {1: "other", 2: "1", 3: "other", 4: "other"}


def test_one_transaction_with_most_records(spark):
    rng = random.Random(8)
    events = sorted({(rng.randrange(40_000), rng.randrange(2), i) for i in range(3000)})
    pays = spark.createDataFrame([(i, i, "pay", "big", t) for t, side, i in events if side == 0],
                                 "line_no bigint, order_id bigint, event_type string, tx_id string, event_time bigint")
    receipts = spark.createDataFrame([(i, "big", "card", t) for t, side, i in events if side == 1],
                                     "line_no bigint, tx_id string, pay_channel string, event_time bigint")
    pending, want = [None, None], set()
    for _, side, i in events:
        if pending[1 - side] is None:
            pending[side] = i
        else:
            want.add((i, pending[1]) if side == 0 else (pending[0], i))
            pending[1 - side] = None
    got = {(r.pay_line_no, r.receipt_line_no) for r in ops.payment_reconcile(pays, receipts).collect()}
    assert got == want
