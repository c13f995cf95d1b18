import os
import re
from collections import defaultdict
from itertools import permutations

import pytest

from rillflow.llm.filter_audit import Diagram, audit_filters, document_filters, filter_failures, order_swaps, with_labels
from rillflow.sources.tables import read_table


def plain(docs, labels):
    """Applies the filters one after the other in every order."""
    first = {}
    for doc, _, text in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    parts = defaultdict(list)
    for doc, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc}
        parts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(doc, (0, 0))))
    out = set()
    for part, rows in parts.items():
        found, total = [], defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(removed)
                found.append((name, ("".join(order), step, len(left), len(removed), sum(name in r[0] for r in rows) - len(removed),
                                     sum(r[0] == {name} for r in rows), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed))))
        out |= {(part, *row, total[name]) for name, row in found}
    return out


# Made-up texts for the test.
LONG = " ".join(f"word{i}" for i in range(250))
DOCS = [(1, "a", LONG), (2, "b", LONG), (2, "b", LONG), (3, "a", LONG), (4, "a", None), (5, None, ""), (6, "a", "# Title"), (7, "b", "so " * 300), (8, "b", "SO " * 300 + "$"),
        (9, "c", "\u00a0\x1c one\x0btwo"), (10, "c", LONG + " A & B" * 9)]
LABELS = {1: (1, 0), 3: (1, 1), 6: (0, 1), 8: (None, 1), 99: (1, 1)}


def test_small_rows(spark):
    docs = spark.createDataFrame([(*r, 1, True) for r in DOCS], "doc_id BIGINT, source STRING, text STRING, mask INT, good BOOLEAN").repartition(3)
    labels = spark.createDataFrame([(d, *x) for d, x in LABELS.items()], "doc_id BIGINT, quality INT, toxic INT")
    got = [tuple(r) for r in audit_filters(with_labels(filter_failures(docs), labels)).collect()]
    assert set(got) == plain(DOCS, LABELS) and len(got) == 4 * 600
    assert audit_filters(with_labels(filter_failures(docs.limit(0)), labels)).count() == 0
    assert filter_failures(docs.withColumn("doc_id", docs.doc_id * None)).count() == len(DOCS)


def test_swaps_go_through_all_orders():
    for n, orders in ((0, 1), (1, 1), (2, 2), (3, 6), (5, 120)):
        order, seen = list(range(n)), {tuple(range(n))}
        for i in order_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == orders == len(order_swaps(n)) + 1


def test_equal_parts_of_a_diagram_are_one_node():
    diagram = Diagram("AB", {0: (2, 1, 0), 1: (2, 1, 0), 2: (3, 0, 0), 3: (3, 0, 0)})
    assert diagram.root.passed is diagram.root.failed
    assert [(name, kept.docs, removed.docs) for name, kept, removed in diagram.steps()] == [("A", 5, 5), ("B", 2, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [(r.doc_id, r.source, r.text) for r in read_table(spark, folder, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, folder, "labels").collect()}
    assert {tuple(r) for r in document_filters(spark, folder).collect()} == plain(docs, labels)
