"""Property tests: ordered per-key operators against small sequential models."""

import heapq

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillflow.operators import payments, sensors

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 30))),
                    min_size=1, max_size=25)


def _frame(spark, rows):
    data = [(i, sid, t * 1000, v) for i, (sid, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "reading_id bigint, id string, ts bigint, vc int"), data


@SETTINGS
@given(rows=readings)
def test_running_top_k_model(spark, rows):
    df, data = _frame(spark, rows)
    want, heaps = {}, {}
    for rid, sid, t, v in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        if v is None:
            continue
        h = heaps.setdefault(sid, [])
        heapq.heappush(h, v)
        if len(h) > 3:
            heapq.heappop(h)
        want[rid] = sorted(h, reverse=True)
    got = {r.reading_id: r.top_vc for r in sensors.running_top_k(df, chunk_ms=7000).collect()}
    assert got == want


@SETTINGS
@given(rows=readings)
def test_rising_alert_model(spark, rows):
    df, data = _frame(spark, rows)
    want = set()
    state = {}
    for rid, sid, t, v in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        if v is None:
            continue
        last, deadline = state.get(sid, (0, None))
        if deadline is not None and t > deadline:
            want.add((sid, deadline))
            deadline = None
        if v > last and deadline is None:
            deadline = t + 5000
        elif v <= last:
            deadline = None
        state[sid] = (v, deadline)
    want |= {(sid, d) for sid, (_, d) in state.items() if d is not None}
    got = {(r.id, r.deadline) for r in sensors.rising_alert(df, chunk_ms=7000).collect()}
    assert got == want


events = st.lists(st.tuples(st.sampled_from(["pay", "receipt"]), st.sampled_from(["t1", "t2", ""]),
                            st.integers(0, 6)), min_size=1, max_size=20)


@SETTINGS
@given(evs=events)
def test_payment_reconcile_model(spark, evs):
    orders = [(i, 100 + i, "pay", tx, t) for i, (side, tx, t) in enumerate(evs) if side == "pay"]
    receipts = [(i, tx, "ch", t) for i, (side, tx, t) in enumerate(evs) if side == "receipt"]
    o = spark.createDataFrame(orders, "line_no bigint, order_id bigint, event_type string, tx_id string, event_time bigint")
    r = spark.createDataFrame(receipts, "line_no bigint, tx_id string, pay_channel string, event_time bigint")
    recs = sorted([(tx, t, 0, line) for line, _, _, tx, t in orders if tx] +
                  [(tx, t, 1, line) for line, tx, _, t in receipts if tx])
    pending, want = {}, set()
    for tx, t, side, line in sorted(recs, key=lambda x: (x[0], x[1], x[2], x[3])):
        other = pending.pop((tx, 1 - side), None)
        if other is None:
            pending[(tx, side)] = line
        else:
            want.add((other, line) if side == 1 else (line, other))
    got = {(m.pay_line_no, m.receipt_line_no) for m in payments.payment_reconcile(o, r).collect()}
    assert got == want


frames = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 9))),
                  min_size=1, max_size=30)


@SETTINGS
@given(rows=frames, width=st.integers(1, 8))
def test_trailing_frames_model(spark, rows, width):
    from rillflow.operators.windows import trailing_frame
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid bigint, k string, t bigint, v int")
    for agg, fn in (("max", max), ("sum", sum)):
        got = {r.rid: r.out for r in trailing_frame(df, "k", "t", "v", width, agg, "out", ["rid"]).collect()}
        for rid, k, t, v in data:
            vals = [v2 for _, k2, t2, v2 in data if k2 == k and t - width <= t2 <= t and v2 is not None]
            assert got[rid] == (fn(vals) if vals else None), (agg, rid)


changes = st.lists(st.tuples(st.sampled_from(["order_info", "order_detail"]), st.sampled_from(["c", "u", "d", "r"]),
                             st.integers(1, 4), st.integers(1, 3), st.sampled_from(["0", "1", "2"])),
                   min_size=1, max_size=25)
