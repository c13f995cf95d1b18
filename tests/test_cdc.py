import json

import pandas as pd
import pytest

from rillflow.plans import cdc
from tests.oracle import assert_same_rows

FOLDERS = ["sf001", "odd"]

CASES = [
    ("cdc_table", cdc.CDC_TABLE_SQL),
    ("conform_to_schema", cdc.CONFORM_TO_SCHEMA_SQL),
    ("paid_order_wide", cdc.PAID_ORDER_WIDE_SQL),
    ("trailing_revenue", cdc.TRAILING_REVENUE_SQL),
    ("cdc_validity_filter", cdc.CDC_VALIDITY_FILTER_SQL),
    ("config_route", cdc.CONFIG_ROUTE_SQL),
    ("binlog_dml_filter", cdc.BINLOG_DML_FILTER_SQL),
]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, folder, name, sql):
    assert_same_rows(getattr(cdc, name)(spark, folder), folder, sql)


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def test_changelog_scan(spark, folder):
    ch = pd.read_parquet(f"{folder}/db_changes.parquet")
    ch = ch[ch.db == "shopdb"].drop_duplicates(["binlog_file", "binlog_pos", "row_in_event"])
    want = set()
    for r in ch.itertuples():
        imgs = []
        for img in (r.before, r.after):
            o = _loads(img) if img is not None else None
            imgs.append(None if o is None else tuple(sorted((k, _text(v)) for k, v in o.items())))
        want.add((r.tbl, r.op, r.ts_ms, r.binlog_file, r.binlog_pos, r.row_in_event, *imgs))
    got = set()
    for r in cdc.cdc_changelog_scan(spark, folder).collect():
        got.add((r.tbl, r.op, r.ts_ms, r.seq_file, r.seq_pos, r.seq_row,
                 None if r.before is None else tuple(sorted(r.before.items())),
                 None if r.after is None else tuple(sorted(r.after.items()))))
    assert got == want


def _routed(folder):
    msgs = pd.read_parquet(f"{folder}/topic_msgs.parquet")
    msgs = msgs[msgs.topic == "ods_base_db"].drop_duplicates(["topic", "shard", "log_offset"])
    rules = pd.read_parquet(f"{folder}/routing_rules.parquet").sort_values("rule_id")
    newest = {}
    for r in rules.itertuples():
        newest[(r.source_table, r.operate_type)] = r
    for m in msgs.itertuples():
        o = _loads(m.value)
        if not isinstance(o, dict) or not isinstance(o.get("table"), str):
            continue
        data = o.get("data")
        if not isinstance(data, dict) or all(v is None for v in data.values()):
            continue
        rule = newest.get((o["table"], o.get("type")))
        if rule is not None:
            yield m, o, {k: _text(v) for k, v in data.items()}, rule


def test_column_whitelist(spark, folder):
    want = set()
    for m, o, data, rule in _routed(folder):
        names = rule.sink_columns.split(",")
        want.add((m.shard, m.log_offset, rule.sink_table, tuple(sorted((k, v) for k, v in data.items() if k in names))))
    got = {(r.shard, r.log_offset, r.sink_table, tuple(sorted(r.data.items())))
           for r in cdc.column_whitelist(spark, folder).collect()}
    assert got == want


def test_dimension_rows(spark, folder):
    rules = pd.read_parquet(f"{folder}/routing_rules.parquet").sort_values("rule_id")
    newest = {}
    for r in rules.itertuples():
        newest[(r.source_table, r.operate_type)] = r
    dims = {r.sink_table for (s, op), r in newest.items() if op == "insert" and r.sink_type.lower() == "hbase"}
    best = {}
    for m, o, data, rule in _routed(folder):
        if rule.sink_type.lower() != "hbase" or rule.sink_table not in dims:
            continue
        pk = data.get(rule.sink_pk if rule.sink_pk else "id")
        if pk is None:
            continue
        names = rule.sink_columns.split(",")
        ts = o.get("ts") if isinstance(o.get("ts"), int) else None
        order = (ts is not None, ts if ts is not None else 0, m.shard, m.log_offset)
        key = (rule.sink_table, pk)
        if key not in best or order > best[key][0]:
            best[key] = (order, tuple(sorted((k, v) for k, v in data.items() if k in names)))
    want = {(t, pk, d) for (t, pk), (_, d) in best.items()}
    got = {(r.sink_table, r.pk, tuple(sorted(r.data.items()))) for r in cdc.dim_table_rows(spark, folder).collect()}
    assert got == want


def test_binlog_flatten(spark, folder):
    msgs = pd.read_parquet(f"{folder}/topic_msgs.parquet")
    msgs = msgs[msgs.topic == "ods_binlog"].drop_duplicates(["topic", "shard", "log_offset"])
    want = set()
    for m in msgs.itertuples():
        o = _loads(m.value)
        if not isinstance(o, dict) or o.get("isDdl") is not False:
            continue
        sql_type = o.get("sqlType") if isinstance(o.get("sqlType"), dict) else {}
        head = ",".join([_text(o.get("id")) or "null", _text(o.get("es")) or "null", _text(o.get("ts")) or "null",
                         f"{o.get('type')}-->{_text(sql_type.get('id')) or 'null'}"])
        for pos, entry in enumerate(o.get("data") or []):
            if entry is None:
                continue
            tail = "".join(f",{k}-->{_text(v) if v is not None else 'null'}" for k, v in entry.items())
            want.add((m.shard, m.log_offset, pos, head + tail))
    got = {tuple(r) for r in cdc.binlog_flatten(spark, folder).collect()}
    assert got == want
