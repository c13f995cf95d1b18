"""Finding benchmark passages in training documents with a positional inverted index.

The index is a table of segments. Each holds the postings of some documents: for every term, where it
stands. To find a phrase, a segment starts from the phrase's rarest term and keeps those places at
which the other terms' postings, shifted by their offset in the phrase, agree. The phrases go to all
segments in blocks of a fixed size, so the index is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.packed import NULL_ID, as_id, narrow, widen, with_id
from rillflow.llm.storage import stored
from rillflow.llm.words import alphanumeric_folded, row_slices, string_buffer, word_hashes
from rillflow.sources.tables import read_table

INDEX = "doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, terms BINARY, counts ARRAY<INT>, places BINARY"
MATCHES = "doc BIGINT, item BIGINT, start INT, stop INT"
ITEMS_AT_ONCE = 10_000
CANDIDATES_AT_ONCE = 1 << 21
_SHIFT = np.uint64(32)


def _build(batches: Iterator[pa.RecordBatch], segment_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    table = alphanumeric_folded()
    for batch in row_slices(batches, 1, segment_bytes):
        words, first = word_hashes(*string_buffer(batch.column(1)), table)
        order = np.argsort(words, kind="stable").astype(np.uint64)
        terms, counts = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(first)], pa.list_(pa.int32())),
             pa.array([terms.tobytes()]), pa.array([counts], pa.list_(pa.int32())), pa.array([narrow(order).tobytes()])],
            names=["doc_ids", "lengths", "terms", "counts", "places"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of whole texts, one row per segment. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z as a-z. Null texts have no words; a null id becomes the smallest."""
    return with_id(docs, id_col, text_col).mapInArrow(_build, INDEX)


def _phrases(items: list, window: int, short: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Term hashes and item number of every phrase, grouped by phrase length; with ``short``, also items
    of fewer words than a phrase."""
    words, first = word_hashes(*string_buffer(pa.array([r.text for r in items], pa.large_string())), alphanumeric_folded())
    groups: dict[int, tuple[list, list]] = {}
    for k, (a, b) in enumerate(zip(first, first[1:])):
        length = min(window, int(b - a))
        if length == window or short and length:
            found, owner = groups.setdefault(length, ([], []))
            found.append(np.lib.stride_tricks.sliding_window_view(words[a:b], length))
            owner.append(np.full(b - a - length + 1, k))
    return [(np.concatenate(found), np.concatenate(owner)) for found, owner in groups.values()]


class _Segment:
    """One index row, ready for searching."""

    def __init__(self, doc_ids: list, lengths: list, terms: bytes, counts: list, places: bytes):
        self.doc_ids = np.array(doc_ids, dtype=np.int64)
        self.ends = np.cumsum(lengths, dtype=np.int64)
        self.terms = np.frombuffer(terms, dtype=np.uint64)
        self.counts = np.array(counts, dtype=np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.places = widen(places, int(self.counts.sum()))
        # All postings as one sorted list: by term, then place.
        self.postings = (np.repeat(np.arange(len(self.terms), dtype=np.uint64), self.counts) << _SHIFT) + self.places

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrase numbers and first places of all occurrences, in portions of bounded size."""
        if not len(self.terms):
            return
        terms = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        here = np.flatnonzero((self.terms[terms] == phrases).all(axis=1))  # the segment has every term
        terms = terms[here]
        by_rarity = np.argsort(self.counts[terms], axis=1, kind="stable")
        rarest = np.take_along_axis(terms, by_rarity[:, :1], axis=1)[:, 0]
        portion = np.cumsum(self.counts[rarest]) // CANDIDATES_AT_ONCE
        for some in np.split(np.arange(len(here)), np.flatnonzero(np.diff(portion)) + 1):
            phrase, start = self._intersect(terms[some], by_rarity[some], slop)
            yield here[some][phrase], start

    def _intersect(self, terms: np.ndarray, by_rarity: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        length = terms.shape[1]
        rarest = np.take_along_axis(terms, by_rarity[:, :1], axis=1)[:, 0]
        n = self.counts[rarest]
        phrase = np.repeat(np.arange(len(terms)), n)
        posting = np.arange(len(phrase)) + np.repeat(self.first[rarest] - (np.cumsum(n) - n), n)
        start = self.places[posting].astype(np.int64) - by_rarity[phrase, 0]
        inside = (start >= 0) & (start + length <= self.ends[-1])
        phrase, start = phrase[inside], start[inside]
        for k in range(1, length):
            offset = by_rarity[phrase, k]
            list_start = terms[phrase, offset].astype(np.uint64) << _SHIFT
            wanted = list_start + np.maximum(start + offset - slop, 0).astype(np.uint64)
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            found = self.postings[at]
            agrees = (found >= wanted) & (found <= list_start + (start + offset + slop).astype(np.uint64))
            phrase, start = phrase[agrees], start[agrees]
        one_doc = np.searchsorted(self.ends, start, side="right") == np.searchsorted(self.ends, start + length - 1, side="right")
        return phrase[one_doc], start[one_doc]

    def stretches(self, item: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Document, item, first and end word of each run of overlapping occurrences of one item."""
        doc = np.searchsorted(self.ends, start, side="right")
        order = np.lexsort((start, item, doc))
        doc, item, start = doc[order], item[order], start[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + length)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        doc_start = np.concatenate([[0], self.ends])[doc[first]]
        return self.doc_ids[doc[first]], item[first], start[first] - doc_start, start[last] + length - doc_start[:len(last)]


def _search(phrases: list[tuple[np.ndarray, np.ndarray]], slop: int, indexed: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if indexed else _build(batches, 4 << 20):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                segment = _Segment(*row)
                for words, owner in phrases:
                    for phrase, start in segment.search(words, slop):
                        doc, item, a, b = segment.stretches(owner[phrase], start, words.shape[1])
                        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(item), pa.array(a, pa.int32()), pa.array(b, pa.int32())],
                                                         names=["doc", "item", "start", "stop"])
    return run


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                 id_col: str = "item_id", text_col: str = "text", short: bool = True, indexed: bool = True) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item: ``doc``, ``item_id``, and the first
    and end word (``start``, ``stop``) of each stretch.

    An item with fewer words, but not none, is searched whole, or not at all without ``short``. With ``slop`` above 0 each word may stand
    that many places off, which finds near phrases. Items without text have no words. Items with one id
    count as one. Item texts are sent out in blocks of ``ITEMS_AT_ONCE`` rows; each block is one pass
    over the index. For a single search, ``index`` can be the documents as ``with_id`` gives them, without
    ``indexed``: each task then searches small segments as it builds them, and none leaves the task.
    """
    ids = items.select(items[id_col].alias("item_id"), items[text_col].cast("string").alias("text")).where("text IS NOT NULL")
    found, block = [], []

    def search(rows: list) -> DataFrame:
        hits = index.mapInArrow(_search(_phrases(rows, window, short), slop, indexed), MATCHES)
        names = index.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)],
                                                   T.StructType([T.StructField("item", T.LongType()), ids.schema["item_id"]]))
        return hits.join(F.broadcast(names), "item").select("doc", "item_id", "start", "stop")

    for row in ids.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an item's phrase) and the sorted ``items`` found.

    Items without an id add to ``n_hit`` but not to ``items``. Repeated rows of a document give one row.
    """
    index = stored(build_index(docs, id_col, text_col), "postings")
    spans = find_phrases(index, items, window).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))
    union = F.aggregate("spans", nothing, lambda a, s: F.struct(
        F.greatest(a["upto"], s["stop"]).alias("upto"),
        (a["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["upto"], s["start"]))).alias("words")))["words"]
    words = index.select(F.explode(F.arrays_zip("doc_ids", "lengths")).alias("d")).groupBy(F.col("d.doc_ids").alias("doc")).agg(
        F.max("d.lengths").cast("long").alias("n_words"))
    return words.join(spans.select("doc", union.cast("long").alias("n_hit"), "items"), "doc", "left").select(
        as_id(F.col("doc")).alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       short: bool = True) -> DataFrame:
    """The documents that hold no phrase of an item, unchanged. Without ``short``, items of fewer than
    ``window`` words drop nothing."""
    found = find_phrases(with_id(docs, id_col, text_col), items, window, short=short, indexed=False)
    found = stored(found.select(F.col("doc").alias("__doc")).distinct(), "found")  # its size is known now, so texts need no shuffle if it is small
    return docs.join(found, F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)) == F.col("__doc"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those found in benchmark phrases, and the benchmark items they come from."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
