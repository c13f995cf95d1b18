import re

import pandas as pd

from rillflow.functions import text as ftext
from rillflow.plans import text


def test_tokenize_matches_python_regex(spark, sf001):
    docs = pd.read_parquet(f"{sf001}/documents.parquet")
    want = set()
    for doc_id, body in zip(docs.doc_id, docs.text):
        if body is None:
            continue
        for pos, tok in enumerate(re.findall(r"[A-Za-z0-9_]+", body)):
            want.add((int(doc_id), pos, tok))
    got = text.tokenize(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.doc_id, r.pos, r.token) for r in got} == want
    assert {r.n for r in got} == {1}


def test_tokenize_non_ascii_separates(spark):
    df = spark.createDataFrame([(1, "café_1 naïve--x"), (2, None), (3, "¿¡")], "doc_id bigint, text string")
    got = [(r.doc_id, r.pos, r.token) for r in ftext.tokenize(df, "text", keep=["doc_id"]).orderBy("doc_id", "pos").collect()]
    assert got == [(1, 0, "caf"), (1, 1, "_1"), (1, 2, "na"), (1, 3, "ve"), (1, 4, "x")]


def test_sliding_token_count_brute_force(spark, sf001):
    docs = pd.read_parquet(f"{sf001}/documents.parquet")
    origin = 1704067200
    want = {}
    for doc_id, body in zip(docs.doc_id, docs.text):
        if body is None:
            continue
        t = origin + int(doc_id)
        for tok in re.findall(r"[A-Za-z0-9_]+", body):
            first = (t // 5) * 5 - 5
            for start in (first, first + 5):
                if start <= t < start + 10:
                    want[(start, tok)] = want.get((start, tok), 0) + 1
    got = {(int(r.window_start.timestamp()), r.token): r.n for r in text.sliding_token_count(spark, sf001).collect()}
    assert got == want


def test_day_buckets_keep_line_breaks(spark, tmp_path):
    from rillflow.sources.files import read_day_buckets, write_day_buckets
    lines = ["a\nb", "c\\nd", "e\\\\\n\r", "plain", ""]
    write_day_buckets(spark.createDataFrame([("2025-03-04", x) for x in lines], "dt string, line string"), str(tmp_path / "days"))
    assert sorted(r.line for r in read_day_buckets(spark, str(tmp_path / "days")).collect()) == sorted(lines)


def test_sliding_counts_shuffle_once(spark):
    from rillflow.operators.windows import sliding_count
    seconds = [-61, -5, 0, 4, 5, 34, 35, 39, 40, 41, 75, 80, 80, 1000]
    rows = [(s, w) for s in seconds for w in ("a", "b", None) if w != "b" or s % 2] + [(None, "a")]
    tokens = spark.createDataFrame(rows, "s BIGINT, token STRING").selectExpr("timestamp_seconds(s) AS time", "token")
    for size, slide in ((10, 5), (5, 5), (40, 5), (60, 5), (7, 5)):
        got = sliding_count(tokens, "time", "token", f"{size} seconds", f"{slide} seconds")
        want = {}
        for s, w in rows:
            for start in range(-200, 1100, slide) if s is not None else ():
                if start <= s < start + size:
                    want[start, start + size, w] = want.get((start, start + size, w), 0) + 1
        assert {(int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.token): r.n for r in got.collect()} == want
        assert got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
