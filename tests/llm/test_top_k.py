import math
import os
import random

import pytest

from rillflow.llm import top_k
from rillflow.llm.top_k import nearest_embeddings, top_inner_products
from rillflow.sources.tables import read_table


def plain(rows, asked, k=20):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, query in usable:
        if asked(q):
            best = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != q)[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("rows_per_block", [20, 70, 1 << 16])
def test_random_vectors(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(top_k, "ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 9)
    rng = random.Random(4)
    rows = [(i * 3 - 90, [rng.choice((0.0, 0.5, -0.25, rng.gauss(0, 1))) for _ in range(5)]) for i in range(130)]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 5), (1003, [float("inf")] * 5), (None, [1.0] * 5), (1005, [2.0, 1.0]), (1006, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>, rank INT")
    got = {tuple(r) for r in top_inner_products(vectors, vectors.where("vec_id % 2 = 0"), k=7).collect()}
    assert got == plain(rows, lambda q: q % 2 == 0, 7)
    assert top_inner_products(vectors.limit(0), vectors).count() == 0
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r)[:2] for r in read_table(spark, folder, "embeddings").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, folder).collect()} == plain(rows, lambda q: q % 20 == 0)
