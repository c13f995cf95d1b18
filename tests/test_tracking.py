import datetime as dt
import json

import pandas as pd
import pytest

from rillflow.plans import tracking
from tests import tracking_model as m

FOLDERS = ["sf001", "odd"]


def _env(folder):
    return pd.read_parquet(f"{folder}/tracking_envelopes.parquet")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def scrub(s):
    return s.replace("\t", "").replace("\n", "").replace("\r", "")


def test_explode(spark, folder):
    want = {(r, i, t, e, p.get("pid"), len(p)) for r, i, t, e, p in m.events(_env(folder))}
    got = {tuple(x) for x in tracking.tracking_explode(spark, folder).collect()}
    assert got == want


def test_time_range(spark, folder):
    want = {(r, i, t) for r, i, t, e, p in m.events(_env(folder)) if m.NOW_MS - 10 * m.DAY <= t < m.NOW_MS + m.HOUR}
    assert {tuple(x) for x in tracking.time_range_filter(spark, folder).collect()} == want


def test_scrub(spark, folder):
    want = {(r, i, scrub(e), scrub(p.get("$latest_search_keyword") or "")) for r, i, t, e, p in m.events(_env(folder))}
    assert {tuple(x) for x in tracking.scrub_text_columns(spark, folder).collect()} == want


def test_normalize(spark, folder):
    want = {(r, i, m.ceil_number(p.get("$screen_width")), m.ceil_number(p.get("$screen_height")),
             m.flag(p.get("$wifi")), m.flag(p.get("$is_login_id")), m.flag(p.get("$is_first_day")))
            for r, i, t, e, p in m.events(_env(folder))}
    assert {tuple(x) for x in tracking.normalize_device_columns(spark, folder).collect()} == want


def test_campaign(spark, folder):
    want = {(r, i, *m.bd_split(p)) for r, i, t, e, p in m.events(_env(folder))}
    assert {tuple(x) for x in tracking.campaign_code_split(spark, folder).collect()} == want


def test_product_ids(spark, folder):
    want = {(r, i, *m.resolve(p)) for r, i, t, e, p in m.events(_env(folder)) if not m.short_sku(p)}
    assert {tuple(x) for x in tracking.product_id_resolve(spark, folder).collect()} == want


def test_property_columns(spark, folder):
    keys = ["pid", "platform", "business", "$province", "$city", "$device_id", "$network_type"]
    want = {(r, i, *[p.get(k) or "" for k in keys]) for r, i, t, e, p in m.events(_env(folder))}
    assert {tuple(x) for x in tracking.json_property_columns(spark, folder).collect()} == want


def _dim(folder):
    dim = pd.read_parquet(f"{folder}/product_dim.parquet")
    dim = dim[dim.spuid.notna() & (dim.spuid != "")].sort_values("updated_at")
    return {s: t for s, t in zip(dim.spuid, dim.sputype)}


def label(code):
    if code is None:
        return ""
    return {"LITE_COURSE": "轻课", "TRAINING": "训练营"}.get(code, code)


def test_dim_enrich(spark, folder):
    dim = _dim(folder)
    want = set()
    for r, i, t, e, p in m.events(_env(folder)):
        if m.short_sku(p):
            continue
        spu = m.resolve(p)[1]
        want.add((r, i, spu, label(dim.get(spu)) if spu in dim else ""))
    assert {tuple(x) for x in tracking.dim_enrich(spark, folder).collect()} == want


def test_counters(spark, folder):
    env = _env(folder)
    els = list(m.elements(env))
    parsed_env = 0
    for body in env.body:
        import json
        try:
            o = json.loads(body)
            if isinstance(o, dict) and isinstance(o.get("sa"), str) and isinstance(json.loads(o["sa"]), list):
                parsed_env += 1
        except (TypeError, ValueError):
            pass
    evs = list(m.events(env))
    want = (len(env), parsed_env, len(els), len(evs), sum(1 for r, i, t, e, p in evs if m.kept(t, p)))
    assert tuple(tracking.etl_counters(spark, folder).collect()[0]) == want


def test_hourly_counts(spark, folder):
    groups = {}
    for r, i, t, e, p in m.events(_env(folder)):
        if not m.kept(t, p):
            continue
        hour = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H")
        g = groups.setdefault((hour, scrub(e)), [0, set()])
        g[0] += 1
        if p.get("$device_id"):
            g[1].add(p["$device_id"])
    want = {(h, e, n, len(d)) for (h, e), (n, d) in groups.items()}
    assert {tuple(x) for x in tracking.tracking_event_hourly_counts(spark, folder).collect()} == want


def test_wide_row_shape(spark, folder):
    df = tracking.tracking_wide_row(spark, folder)
    assert len(df.columns) == 44
    rows = df.collect()
    kept = [(r, i) for r, i, t, e, p in m.events(_env(folder)) if m.kept(t, p)]
    assert sorted((x.recv_id, x.idx) for x in rows) == sorted(kept)
    assert {x.project for x in rows} <= {"shop"}
    assert all(x.dt == "2025-03-17" and x.hour == "00" for x in rows)


# Wide-row columns that hold a property's text.
PLAIN = {"pid": "pid", "platform": "platform", "business": "business", **{c: f"${c}" for c in (
    "ip", "lib_version", "lib", "country", "app_version", "os", "os_version", "latest_traffic_source_type", "browser", "browser_version",
    "bot_name", "province", "city", "latest_referrer", "latest_referrer_host", "network_type", "device_id", "manufacturer", "model", "carrier")}}
# Wide-row columns that another job makes, by their names there.
DERIVED = {
    tracking.scrub_text_columns: {"event": "event_clean", "latest_search_keyword": "keyword_clean"},
    tracking.normalize_device_columns: {c: c for c in ("screen_width", "screen_height", "wifi", "is_login_id", "is_first_day")},
    tracking.campaign_code_split: {"_bd": "bd", "_bd_channel": "bd_channel", "_bd_activity": "bd_activity"},
    tracking.product_id_resolve: {"sku_id": "sku_id", "spu_id": "spu_id"}, tracking.dim_enrich: {"spu_type": "spu_type"}}


def test_every_value_of_the_wide_row(spark, folder):
    rows = {(r.recv_id, r.idx): r.asDict() for r in tracking.tracking_wide_row(spark, folder).collect()}
    times = {(r, i): t for r, i, t, _, _ in m.events(_env(folder))}
    checked = {"recv_id", "idx", "extra_01", "dt", "dtt", "hour", "project", "time", *PLAIN}
    for key, row in rows.items():
        given = json.loads(row["extra_01"])
        for column, name in PLAIN.items():
            value = given.get(name)
            assert row[column] == ("" if value is None else value if isinstance(value, str) else json.dumps(value)), (key, column)
        assert row["time"] == dt.datetime.fromtimestamp(times[key] // 1000, dt.UTC).strftime("%Y-%m-%d %H:%M:%S")
        assert row["dtt"] == row["dt"]
    for job, names in DERIVED.items():
        made = {(r.recv_id, r.idx): r for r in job(spark, folder).collect()}
        checked |= names.keys()
        for key, row in rows.items():
            assert {c: row[c] for c in names} == {c: made[key][name] for c, name in names.items()}
    assert not rows or checked == rows[next(iter(rows))].keys()


def test_json_is_parsed_once(spark, sf001):
    plan = tracking.tracking_explode(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 5  # body, array of events; event, its properties as an object and as columns


SQL_CASES = ["TRACKING_EXPLODE", "TIME_RANGE_FILTER", "SCRUB_TEXT_COLUMNS", "NORMALIZE_DEVICE_COLUMNS",
             "CAMPAIGN_CODE_SPLIT", "PRODUCT_ID_RESOLVE", "JSON_PROPERTY_COLUMNS", "DIM_ENRICH", "ETL_COUNTERS",
             "TRACKING_EVENT_HOURLY_COUNTS"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, folder, name):
    from tests.oracle import assert_same_rows
    assert_same_rows(getattr(tracking, name.lower())(spark, folder), folder, getattr(tracking, name + "_SQL"))
