import hashlib
import os
import re

import pytest
from rillflow.llm.decontamination import build_index, contamination, document_contamination, find_phrases, without_benchmarks
from rillflow.sources.tables import read_table


def words(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(docs, items, window=10):
    """Every phrase tried at every word."""
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[i:i + window]), set()).add(item)
    lengths, out = {len(p) for p in phrases}, {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        out[doc] = (len(w), len(hit), sorted(str(f) for f in found if f is not None))
    return out


# Made-up texts for the test.
TEN = "one two three four five six seven eight nine ten"
ITEMS = [(1, TEN + " eleven twelve"), (2, "Rare-phrase"), (2, "second row of item two"), (30, "the the the the the the the the the the the"),
         (4, None), (5, "..."), (None, "no id here"), (6, TEN)]
DOCS = [(1, f"x {TEN.upper()}, y"), (2, None), (3, ""), (4, "one two three four five"), (5, "six seven eight nine ten"), (6, "a rare phrase. " + TEN + " eleven"),
        (7, "the " * 40), (None, "there is no id here"), (8, "second row of item two " * 5000), (9, "rare"), (10, "phrase é")]


def test_contamination_matches_the_plain_search(spark):
    docs = spark.createDataFrame([(d, t, 1) for d, t in DOCS], "doc_id BIGINT, text STRING, n_hit INT").coalesce(1)
    items = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()}
    want = plain(DOCS, ITEMS)
    assert got == want
    clean = without_benchmarks(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, _) in want.items() if not hit}
    assert {r.n_hit for r in contamination(docs, items.limit(0)).collect()} == {0}
    assert contamination(docs.limit(0), items).count() == 0


def test_near_phrases(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha so beta gamma delta"), (3, "alpha so many more beta gamma delta")], "doc_id INT, text STRING")
    items = spark.createDataFrame([(1, "Alpha beta gamma delta")], "item_id INT, text STRING")
    for slop, want in ((0, {1}), (1, {1, 2}), (3, {1, 2, 3})):
        assert {r.doc for r in find_phrases(build_index(docs), items, slop=slop).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = lambda name: [tuple(r)[:2] for r in read_table(spark, folder, name).collect()]
    want = {d: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
            for d, (n, hit, found) in plain(rows("documents"), rows("benchmark")).items()}
    assert any(w[4] for w in want.values())
    assert {r.doc_id: tuple(r)[1:6] for r in document_contamination(spark, folder).collect()} == want
