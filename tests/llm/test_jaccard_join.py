import os
import random
import re

import pyarrow as pa
import pytest

from rillflow.llm.jaccard_join import document_groups, near_duplicate_groups, one_of_each_group, set_ids, shingle_sets
from rillflow.sources.tables import read_table


def plain(rows, percent, length):
    """All pairs of documents that share an n-gram, and a walk over the links."""
    sets = {}
    for doc, text in rows:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            parent[d] = parent[parent[d]]
            d = parent[d]
        return d

    holders = {}
    for doc, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(doc)
    for a, b in {(a, b) for docs in holders.values() for a in docs for b in docs if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def made_up(rng, n):
    """Texts of many sizes, each changed step by step so that chains of links arise."""
    rows = []
    while len(rows) < n:
        words = rng.choices([f"w{i}" for i in range(rng.choice((5, 500)))], k=rng.choice((1, 3, 6, 9, 20, 60, 150, 400)))
        for _ in range(rng.randrange(1, 14)):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                i = rng.randrange(len(words))
                words[i:i + rng.randrange(2)] = [rng.choice(("new", f"w{rng.randrange(99)}"))]
    return rows


@pytest.mark.parametrize("percent,length,most", [(80, 5, 4000), (85, 4, 4000), (60, 2, 3)])
def test_random_chains(spark, percent, length, most):
    rows = made_up(random.Random(percent), 400) + [(-7, None), (-6, ""), (-5, " \n"), (900, "ONE word"), (901, "one\tWord"), (902, "z " * 100_000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id BIGINT, text STRING, node INT").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent, length, most).collect()}
    assert got == plain(rows, percent, length)


def test_a_text_has_one_id_wherever_it_stands():
    texts = [text for _, text in made_up(random.Random(7), 200)]
    alone = [int(set_ids(*shingle_sets(pa.array([text]), 4))[0]) for text in texts]
    assert set_ids(*shingle_sets(pa.array(texts), 4)).tolist() == alone
    assert set_ids(*shingle_sets(pa.array(texts[::-1]), 4)).tolist() == alone[::-1]


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (3, "other"), (4, None), (5, None)], "doc_id BIGINT, text STRING")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(docs).collect()))
    assert got == [(0, 0), (1, 0), (1, 0), (3, 3), (4, 4), (5, 5)]
    assert sorted(r.doc_id or 0 for r in one_of_each_group(docs).collect()) == [0, 3, 4, 5]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, folder).collect()} == plain(rows, 85, 4)
