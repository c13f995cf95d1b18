"""What each quality filter removes, in every order in which the filters can be applied.

Every document becomes a mask of the filters that it fails. The masks of a part of the corpus are
counted into a decision diagram: a level for each filter, an edge for passing and one for failing it,
and at each node the documents below. Two neighbouring levels can be swapped without a look at the
documents, and a chain of such swaps goes through all orders. In each order, the path on which
everything passes shows what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.packed import NULL_ID
from rillflow.llm.storage import stored
from rillflow.llm.words import SPACE, row_slices, word_lists
from rillflow.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
WORDS = bytes(32 if b in SPACE else b for b in range(256))

_TESTED = "doc BIGINT, part STRING, same BINARY, mask INT"
_STEPS = ("part STRING, filter_order STRING, step INT, kept BIGINT, removed BIGINT, redundant BIGINT, unique_fails BIGINT, "
          "good_lost BIGINT, toxic_lost BIGINT, shapley BIGINT")


def text_mask(text: bytes) -> int:
    """Filters that a text fails by itself, as bits: A short, B repetitive, C many capitals, D signs of markup."""
    n_words, distinct = 0, set()
    for words in word_lists(text, WORDS):
        n_words += len(words)
        distinct.update(words)
    n_chars = len(text.decode())
    n_capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((n_words < MIN_WORDS) | (100 * len(distinct) < MIN_DISTINCT_PERCENT * n_words) << 1
            | (100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars) << 2 | (len(text.translate(None, MARKUP)) < len(text)) << 3)


def _test_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices([batch], 2):
            texts = [t.encode() for t in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary()),
                 pa.array([text_mask(t) for t in texts], pa.int32())], names=["doc", "part", "same", "mask"])


def filter_failures(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``part`` and ``mask``: the filters of ``FILTERS`` that each document fails, as bits.

    The last one, E, fails a document whose text a smaller id has too, in any part. A null text or part
    counts as '', a null id as the smallest. Rows that repeat an id and its text pass or fail E together.
    """
    doc = F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID))
    texts = docs.select(doc.alias("doc"), *[F.coalesce(docs[c].cast("string"), F.lit("")).alias(f"of_{i}") for i, c in enumerate((part_col, text_col))])
    tested = stored(texts.mapInArrow(_test_texts, _TESTED), "tested")
    # Each text's smallest id is joined by that id, so a text with very many copies meets no crowded key.
    first = tested.groupBy("same").agg(F.min("doc").alias("doc")).withColumn("is_first", F.lit(True))
    joined = tested.join(first, ["doc", "same"], "left")
    copied = F.when(F.col("is_first"), 0).otherwise(1 << FILTERS.index("E"))
    return joined.select("doc", "part", F.col("mask").bitwiseOR(copied).alias("mask"))


class Node(NamedTuple):
    """Documents below this node, and the nodes for passing and for failing its level's filter."""

    docs: int
    good: int
    toxic: int
    passed: Node | None
    failed: Node | None


NOTHING = Node(0, 0, 0, None, None)


class Diagram:
    """Documents by the filters that they fail; equal parts of the diagram are one node."""

    def __init__(self, filters: str, counts: dict[int, tuple[int, int, int]]):
        self.order, self.nodes = list(filters), {}
        self.root = self._build(counts, 0, 0)

    def _node(self, passed: Node, failed: Node) -> Node:
        if passed is NOTHING and failed is NOTHING:
            return NOTHING
        key = (id(passed), id(failed))
        if key not in self.nodes:
            self.nodes[key] = Node(*(passed[i] + failed[i] for i in range(3)), passed, failed)
        return self.nodes[key]

    def _build(self, counts: dict[int, tuple[int, int, int]], level: int, mask: int) -> Node:
        if level < len(self.order):
            return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))
        if mask not in counts:
            return NOTHING
        leaf = counts[mask]
        return self.nodes.setdefault(leaf, Node(*leaf, None, None))

    def swap(self, level: int) -> None:
        """Exchanges a level with the one below; every node above is made anew, all below stay."""
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: Node, level: int) -> Node:
        if node is NOTHING:
            return node
        if level:
            return self._node(self._swapped(node.passed, level - 1), self._swapped(node.failed, level - 1))
        (_, _, _, pp, pf), (_, _, _, fp, ff) = (side if side is not NOTHING else (0, 0, 0, NOTHING, NOTHING) for side in (node.passed, node.failed))
        return self._node(self._node(pp, fp), self._node(pf, ff))

    def steps(self) -> Iterator[tuple[str, Node, Node]]:
        """Each level's filter with what it keeps and what it removes, down the path that passes everything."""
        node = self.root
        for name in self.order:
            passed, failed = (node.passed, node.failed) if node is not NOTHING else (NOTHING, NOTHING)
            yield name, passed, failed
            node = passed


def order_swaps(n: int) -> list[int]:
    """Places of neighbours to swap, one after the other, to go through all orders of ``n`` things."""
    if n < 2:
        return []
    swaps, sweep, back = [], list(range(n - 2, -1, -1)), list(range(n - 1))
    for inner in [*order_swaps(n - 1), None]:  # the last thing moves through all others between two of their swaps
        swaps += sweep
        if inner is not None:
            swaps.append(inner + (sweep[-1] == 0))
        sweep, back = back, sweep
    return swaps


def _audit_part(filters: str):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        diagram = Diagram(filters, {r["mask"]: (r["docs"], r["good"], r["toxic"]) for r in rows})
        fails = {f: sum(r["docs"] for r in rows if r["mask"] >> i & 1) for i, f in enumerate(filters)}
        alone = {f: sum(r["docs"] for r in rows if r["mask"] == 1 << i) for i, f in enumerate(filters)}
        in_all_orders, out = dict.fromkeys(filters, 0), []
        for place in [None, *order_swaps(len(filters))]:
            if place is not None:
                diagram.swap(place)
            for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
                in_all_orders[name] += removed.docs
                out.append({"part": rows[0]["part"], "filter_order": "".join(diagram.order), "step": step, "kept": kept.docs,
                            "removed": removed.docs, "redundant": fails[name] - removed.docs, "unique_fails": alone[name],
                            "good_lost": removed.good, "toxic_lost": removed.toxic})
        for row in out:
            row["shapley"] = in_all_orders[row["filter_order"][row["step"] - 1]]
        return pa.Table.from_pylist(out, schema=pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                                                           *((c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails",
                                                                                       "good_lost", "toxic_lost", "shapley"))]))
    return run


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has ``part``, ``mask`` (bit i: the i-th filter fails), ``good`` and ``toxic``. Counts are documents
    of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter but were gone before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the
    filter removes summed over all orders. No rows give no rows.
    """
    counts = failures.groupBy("part", "mask").agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return counts.groupBy("part").applyInArrow(_audit_part(filters), _STEPS)


def with_labels(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``good`` and ``toxic`` from ``labels``; documents without a label are neither. Of repeated labels, any counts."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return failures.join(known, "doc", "left")


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five text filters over all documents, by source."""
    failures = filter_failures(read_table(spark, folder, "documents"))
    return audit_filters(with_labels(failures, read_table(spark, folder, "labels")))
