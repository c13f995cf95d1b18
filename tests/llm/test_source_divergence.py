import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillflow.llm import source_divergence, words
from rillflow.llm.source_divergence import compare_sources, document_sources, shared_places
from rillflow.sources.tables import read_table

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, min_docs=3, top=200):
    """The same report with dictionaries and whole numbers of any size."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}
        same_lang = {s: c for (x, s), c in groups.items() if x == lang}
        p, q = shares(groups[lang, source]), shares(sum(same_lang.values(), Counter()))
        pairs = {s: sum((p[t] - r) ** 2 // r for t, r in shares(c).items()) for s, c in same_lang.items() if s != source}
        terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if groups[lang, source][t] and p[t] > q[t]}
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


# Made-up texts for the test.
ROWS = [("en", "a", "One two-two THREE été"), ("en", "b", "one two 3 été été"), ("en", "b", "one " * 50 + "two three"), ("en", "c", None), ("en", None, "été Été ÉTÉ"),
        ("de", "a", "eins"), ("de", "b", "eins eins"), (None, "a", "x y"), (None, "a", "x"), (None, None, "x"), ("fr", "a", "seul"), ("en", "a", "One two-two THREE été")]


@pytest.mark.parametrize("small", [True, False])
def test_small_rows(spark, monkeypatch, small):
    if small:  # many blocks, and counts handed on after every slice
        monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", 1)
        monkeypatch.setattr(source_divergence, "MOST_COUNTED", 1)
        monkeypatch.setattr(words, "CHUNK", 7)
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "lang STRING, source STRING, text STRING, term INT, value STRING")
    assert {tuple(r) for r in compare_sources(docs, top_terms=2).collect()} == plain(ROWS, top=2)
    assert compare_sources(docs.limit(0)).count() == 0
    nothing_kept = {tuple(r) for r in compare_sources(docs, min_docs=100).collect()}
    assert nothing_kept == plain(ROWS, min_docs=100) and all(r[4] == 0 for r in nothing_kept)


def test_shared_places():
    rng = np.random.default_rng(3)
    for sizes in [(0, 0), (0, 5), (3, 4000), (900, 1000), (4000, 2)]:
        a, b = (np.sort(rng.choice(5000, n, replace=False)) for n in sizes)
        in_a, in_b = shared_places(a, b, step=4)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.lang, r.source, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert {tuple(r) for r in document_sources(spark, folder).collect()} == plain(rows)
