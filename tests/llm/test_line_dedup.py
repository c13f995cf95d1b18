import hashlib
import os
from collections import defaultdict

import pytest

from rillflow.llm.line_dedup import document_lines_kept, drop_lines, line_keep_bitmaps
from rillflow.sources.tables import read_table

SCHEMA = "doc_id BIGINT, text STRING, keep STRING, n_lines INT"


def plain(rows, min_docs, keep_first):
    """The same rule with dictionaries."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    seen, first = defaultdict(set), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc)
    kept = {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        out = []
        for pos, line in enumerate((text or "").split("\n")):
            k = key(line)
            if k and len(seen[k]) >= min_docs:
                if not keep_first or first.setdefault(k, (doc, pos)) != (doc, pos):
                    continue
            out.append(line)
        kept[doc] = "\n".join(out)
    return kept


# Made-up texts for the test.
ROWS = [(i, "Common\n" + ("shared  \n" if i % 2 else "SHARED\n") + f"own {i}\n\nlast") for i in range(40)] + [
    (50, None), (51, ""), (52, "common\ncommon\nCommon "), (53, "É\né"), (None, "common\nalone"), (54, "x\n" * 3000 + "common")]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("min_docs", [2, 10, 43])
def test_lines_match_the_plain_rule(spark, min_docs, keep_first):
    docs = spark.createDataFrame([(d, t, "extra", 1) for d, t in ROWS], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = drop_lines(docs, line_keep_bitmaps(docs, min_docs=min_docs, keep_first=keep_first))
        got = {r.doc_id: r.text for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain(ROWS, min_docs, keep_first)
    assert out.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (2, "a")], "doc_id BIGINT, text STRING")
    out = drop_lines(twice, line_keep_bitmaps(twice, min_docs=2, keep_first=False))
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in out.collect()) == [(1, "b", 1), (1, "b", 1), (2, "", 1)]
    two_texts = spark.createDataFrame([(1, "a\nb"), (1, "c\nd"), (2, "a")], twice.schema)
    out = drop_lines(two_texts, line_keep_bitmaps(two_texts, min_docs=2, keep_first=False))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, "b"), (1, "c\nd"), (2, "")]
    again = twice.union(twice)  # the first occurrence is in a repeated row
    out = drop_lines(again, line_keep_bitmaps(again, min_docs=2))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, "a\nb")] * 4 + [(2, "")] * 2
    none = twice.limit(0)
    assert drop_lines(none, line_keep_bitmaps(none)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    want = {d: hashlib.sha256(t.encode()).hexdigest() for d, t in plain(rows, 10, False).items()}
    assert {r.doc_id: r.kept_sha256 for r in document_lines_kept(spark, folder).collect()} == want
