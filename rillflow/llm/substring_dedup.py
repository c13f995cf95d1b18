"""Removing passages that repeat across documents.

Two documents share a run of ``window`` words only if one of them has a whole block of half that
length inside it, counting blocks from its start without overlap. So the blocks of every document are
an index, and every rolling window of block length probes it. Only around hits are windows of full
length compared, which extends each hit to the maximal repeat. All of it moves as packed hashes; texts
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.packed import SCHEMA, as_id, by_part, group_count, grouped, pack, part_of, unpack, with_id
from rillflow.llm.words import row_slices, split_on_space, string_buffer, window_hashes, word_hashes
from rillflow.sources.tables import read_table

_LOW = np.uint64(0xFFFFFFFF)
_ONE = np.uint64(1)


def doc_group(doc, groups: int):
    """Spreads ids over an odd number of groups; takes a number array or a column."""
    if isinstance(doc, np.ndarray):
        return ((doc ^ (doc >> 17) ^ (doc >> 37)) % groups).astype(np.int32)
    return F.pmod(doc.bitwiseXOR(F.shiftright(doc, 17)).bitwiseXOR(F.shiftright(doc, 37)), F.lit(groups)).cast("int")


def _runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word runs inside one document, with the document's row and the run's place there."""
    hashes = window_hashes(words, length)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(hashes)]
    inside = np.arange(len(hashes)) + length <= first[row + 1]
    row = row[inside]
    return hashes[inside], row, np.flatnonzero(inside) - first[row]


def _probes(block: int, window: int, parts: int):
    """All rolling windows of block length; the lowest bit says which are blocks of the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = split_on_space()
        for batch in row_slices(batches, 1):
            docs = batch.column(0).to_numpy()
            words, first = word_hashes(*string_buffer(batch.column(1)), table)
            hashes, row, place = _runs(words, first, block)
            long_enough = np.diff(first)[row] >= window
            hashes, row = hashes[long_enough] & ~_ONE | (place[long_enough] % block == 0).astype(np.uint64), row[long_enough]
            order = np.argsort(hashes, kind="stable")
            hashes, row = hashes[order], row[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            hashes, row = hashes[new], row[new]
            yield pack(part_of(hashes, parts), hashes, docs[row], key_bytes=4)
    return run


def _anchor(part: int | np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A block hash as its group's number and its lowest bits."""
    return np.asarray(part).astype(np.uint64) << np.uint64(31) | (hashes & _LOW) >> _ONE


def _hits(groups: int):
    """Block hashes that are in the index and in two documents or more, for each group of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, docs, _ in by_part(batches):
            order = np.lexsort((docs, keys >> _ONE))
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] >> _ONE != keys[:-1] >> _ONE]))
            ends = np.append(starts[1:], len(keys))
            hit = (np.maximum.reduceat(keys & _ONE, starts) > 0) & (docs[starts] != docs[ends - 1])
            hit = np.repeat(hit, ends - starts)
            anchor, group = _anchor(part, keys[hit]), doc_group(docs[hit], groups)
            order = np.lexsort((anchor, group))
            anchor, group = anchor[order], group[order]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (group[1:] != group[:-1])
            yield pack(group[new], None, np.zeros(int(new.sum()), np.int64), anchor[new])
    return run


def _extend(block: int, window: int, parts: int):
    """Windows of full length around the hits in a group of documents."""
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        docs, out = docs.combine_chunks(), []
        anchors = np.unique(unpack(*marks.columns)[2])
        for batch in row_slices(iter(docs.to_batches()), 2) if len(anchors) else ():
            ids = batch.column(1).to_numpy()
            words, first = word_hashes(*string_buffer(batch.column(2)), split_on_space())
            short = window_hashes(words, block)
            hit = np.isin(_anchor(part_of(short, parts), short), anchors)
            hits_before = np.concatenate([[0], np.cumsum(hit)])
            hashes, row, place = _runs(words, first, window)
            start = first[row] + place
            near = hits_before[start + window - block + 1] > hits_before[start]
            out.append(pack(part_of(hashes[near], parts), hashes[near], ids[row[near]], place[near]))
        return pa.Table.from_batches(out, schema=pack(*[np.zeros(0, t) for t in (np.int32, np.uint64, np.int64)]).schema)
    return run


def _later_copies(groups: int):
    """Windows that a smaller document has too, for each group of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, docs, places in by_part(batches):
            order = np.lexsort((docs, keys))
            keys, docs, places = keys[order], docs[order], places[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            later = docs > np.repeat(docs[starts], np.diff(np.append(starts, len(keys))))
            yield pack(doc_group(docs[later], groups), None, docs[later], places[later])
    return run


def _remove(window: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        _, marked, places = unpack(*marks.columns)
        order = np.argsort(marked, kind="stable")
        marked, places = marked[order], places[order].astype(np.int64)
        ids = docs.column(1).to_numpy()
        begin, end = np.searchsorted(marked, ids), np.searchsorted(marked, ids, side="right")
        texts, n_words, n_removed = [], [], []
        for text, a, b in zip(docs.column(2).cast(pa.binary()), begin.tolist(), end.tolist()):
            words = (text.as_py() or b"").split()  # of bytes: at ASCII white space only
            n_words.append(len(words))
            if b > a:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                starts = places[a:b]
                starts = starts[starts + window <= len(words)]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        return pa.table({"doc": docs.column(1), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})
    return run


def _with_marks(docs: DataFrame, marks: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Runs ``function`` on each group of documents with the marks found for it."""
    return docs.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(function, schema)


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages of ``window`` or more words that a document with a smaller id has.

    Words are runs of characters other than ASCII white space. A word goes if any ``window``
    consecutive words around it also stand in a document with a smaller id, going by the texts as they
    were given. Returns ``doc_id``, ``text`` (the words that stay, joined by spaces), ``n_words`` before
    and ``n_removed``. A null text has no words; a null id is the smallest. Rows with one id must hold
    one text; they don't count as copies of each other. Other columns are not read.
    """
    block = (window + 1) // 2
    # Each group of documents sends a row to each part of the hashes, so both are kept few.
    parts, groups = group_count(docs.sparkSession, 2), group_count(docs.sparkSession, 1) | 1
    docs = with_id(docs, id_col, text_col)
    texts = docs.select(doc_group(F.col("doc"), groups).alias("part"), "doc", "text")
    hits = grouped(docs.mapInArrow(_probes(block, window, parts), SCHEMA)).mapInArrow(_hits(groups), SCHEMA)
    windows = _with_marks(texts, hits, _extend(block, window, parts), SCHEMA)
    copies = grouped(windows).mapInArrow(_later_copies(groups), SCHEMA)
    left = _with_marks(texts, copies, _remove(window), "doc BIGINT, text STRING, n_words BIGINT, n_removed BIGINT")
    return left.select(as_id(F.col("doc")).alias("doc_id"), "text", "n_words", "n_removed")


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many stand in passages of 13 or more words known from earlier
    documents, and the SHA-256 of the words that stay."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
