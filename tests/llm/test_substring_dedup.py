import hashlib
import os
import random
import re

import pytest

from rillflow.llm.substring_dedup import document_repeats_removed, remove_repeats
from rillflow.sources.tables import read_table


def plain(rows, window):
    """Every window's smallest document in a dictionary."""
    rows = [(-2**63 if d is None else d, re.findall("[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    smallest = {}
    for doc, words in rows:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            smallest[key] = min(doc, smallest.get(key, doc))
    out = {}
    for doc, words in rows:
        gone = {i + k for i in range(len(words) - window + 1) if smallest[tuple(words[i:i + window])] < doc for k in range(window)}
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("window", [2, 5, 13])
def test_random_texts(spark, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randrange(window, 3 * window))) for _ in range(12)]
    rows = [(i * 3, "  ".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices("klmnopé", k=rng.randrange(1, 9)))
                              for _ in range(rng.randrange(8)))) for i in range(150)]
    rows += [(None, passages[0]), (-5, None), (1, ""), (2, "x " * 40_000), (4, "x " * 500), (5, "A\x85b " * window), (7, "A\x85b " * window)]
    docs = spark.createDataFrame([(d, t, "n") for d, t in rows], "doc_id BIGINT, text STRING, part STRING").repartition(3)
    got = {-2**63 if r.doc_id is None else r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs, window).collect()}
    assert got == plain(rows, window)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text)], "doc_id BIGINT, text STRING")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 20), (2, 20)]
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    want = {d: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, (n, gone, text) in plain(rows, 13).items()}
    assert {r.doc_id: tuple(r)[1:4] for r in document_repeats_removed(spark, folder).collect()} == want
