"""Line-level de-duplication across documents.

Every line's hash is range-partitioned and sorted by document and position. One pass over each
partition streams the occurrences of a line in that order and lists those to drop. Only lines
cut by a partition's edge are left open; they are settled from one small summary row per edge. The
result is a compressed bitmap per document that says which lines to keep, so no text is shuffled
until the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.packed import NULL_ID, with_id
from rillflow.llm.storage import stored
from rillflow.llm.words import SPACE, row_slices
from rillflow.sources.tables import read_table

# ``text`` tells apart the texts of rows with the same id.
_LINES = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc", pa.int64()), ("pos", pa.int32()), ("text", pa.int64())])
_FOUND = pa.schema([*_LINES, ("docs", pa.int64()), ("drop", pa.bool_())])


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, A-Z as a-z."""
    return line.strip(SPACE).lower()


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, 1):
            digests, docs, places, texts = [], [], [], []
            for doc, text, text_id in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                for pos, line in enumerate((text or b"").lower().split(b"\n")):
                    key = line.strip(SPACE)
                    if len(key) >= min_chars and (min_chars == 1 or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        places.append(pos)
                        texts.append(text_id)
            both = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(both[:, 0])), pa.array(np.ascontiguousarray(both[:, 1])),
                                              pa.array(docs, pa.int64()), pa.array(places, pa.int32()), pa.array(texts, pa.int64())],
                                             schema=_LINES)
    return run


def _stream_occurrences(min_docs: int, keep_first: bool):
    """Lists the occurrences to drop, from rows sorted by hash, document and position.

    A line that the batch holds whole is settled at once. One that goes on in the next batch is
    carried as a count and the few rows seen before it reached ``min_docs`` documents. A line at an
    edge of the partition may go on in another one: its first occurrence comes out as a summary with
    its number of documents here, and rows that depend on the other partitions have no ``drop``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = None  # the line being carried and its first row
        n_docs, last_doc, held, at_edge = 0, None, [], True

        def rows(columns, docs=None, drop=None) -> pa.RecordBatch:
            n = len(columns[0])
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _LINES.types)]
                + [pa.array([docs] * n, pa.int64()), pa.array([drop] * n, pa.bool_())], schema=_FOUND)

        def close(edge: bool) -> Iterator[pa.RecordBatch]:
            if edge:
                yield rows([[v] for v in first], docs=n_docs)
                yield from (rows(h) for h in held)
            elif n_docs >= min_docs and not keep_first:
                yield rows([[v] for v in first], drop=True)

        for batch in batches:
            columns = h1, h2, doc, pos, text = [c.to_numpy() for c in batch.columns]
            if not len(h1):
                continue
            new_key = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
            starts = np.flatnonzero(new_key)
            ends = np.append(starts[1:], len(h1))
            if key == (h1[0], h2[0]) and doc[0] == last_doc:
                new_doc[0] = False
            counts = np.add.reduceat(new_doc.astype(np.int64), starts)
            whole = np.zeros(len(starts), dtype=bool)
            whole[1:-1] = counts[1:-1] >= min_docs
            mask = np.repeat(whole, ends - starts)
            if keep_first:  # the first occurrence is more than one row if its document's row is repeated
                of_first = np.repeat(starts, ends - starts)
                mask &= (doc != doc[of_first]) | (pos != pos[of_first]) | (text != text[of_first])
            if mask.any():
                yield rows([c[mask] for c in columns], drop=True)
            for i in dict.fromkeys((0, len(starts) - 1)):
                a, b = int(starts[i]), int(ends[i])
                if key != (h1[a], h2[a]):
                    if key is not None:
                        yield from close(at_edge)
                        at_edge = False
                    key, first, n_docs, held = (h1[a], h2[a]), tuple(c[a] for c in columns), 0, []
                    a += 1
                n_docs += int(counts[i])
                last_doc = doc[b - 1]
                others = [c[a:b] for c in columns]
                if keep_first:
                    other = (others[2] != first[2]) | (others[3] != first[3]) | (others[4] != first[4])
                    others = [c[other] for c in others]
                if len(others[0]):
                    held.append(others)
                if n_docs >= min_docs:
                    yield from (rows(h, drop=True) for h in held)
                    held = []
        if key is not None:
            yield from close(True)
    return run


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for places in batch.column(2).to_pylist():
            keep = np.ones(max(places) // 8 * 8 + 8, dtype=bool)  # whole bytes; lines after them stay
            keep[places] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())], names=["doc", "text", "keep"])


def line_keep_bitmaps(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the lines to keep: ``doc``, ``text`` (a hash of it) and ``keep`` for each document that loses a line.

    A line found in at least ``min_docs`` documents is dropped everywhere, or everywhere but at its
    first occurrence (smallest document, then position) with ``keep_first``. Lines are compared by
    ``line_key``; those with fewer than ``min_chars`` characters always stay. A null or empty text is
    one empty line. Rows with one id count as one document, but each text has its own bitmap; a null id
    is an id like any other. An empty table gives an empty result. Other columns are not read.
    """
    line = "h1 BIGINT, h2 BIGINT, doc BIGINT, pos INT, text BIGINT"
    texts = with_id(docs, id_col, text_col).select("*", F.xxhash64("text").alias("text_id"))
    lines = stored(texts.mapInArrow(_hash_lines(min_chars), line), "lines")
    found = stored(lines.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "pos", "text").mapInArrow(
        _stream_occurrences(min_docs, keep_first), f"{line}, docs BIGINT, drop BOOLEAN"), "line-drops")
    # At most two summary rows per partition.
    cut = (found.where("docs IS NOT NULL").groupBy("h1", "h2")
           .agg(F.sum("docs").alias("total"), F.min(F.struct("doc", "pos", "text")).alias("first")).where(F.col("total") >= min_docs))
    opened = found.where("drop IS NULL").join(F.broadcast(cut), ["h1", "h2"])
    if keep_first:
        opened = opened.where(F.struct("doc", "pos", "text") != F.col("first"))
    drops = found.where("drop").select("doc", "text", "pos").union(opened.select("doc", "text", "pos"))
    return drops.groupBy("doc", "text").agg(F.collect_list("pos").alias("places")).mapInArrow(_compress, "doc BIGINT, text BIGINT, keep BINARY")


def _apply(text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text_at):
            texts, n_lines, n_dropped = [], [], []
            for text, packed in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if packed is not None:
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8)).tolist()
                    kept = [*compress(lines, keep), *lines[len(keep):]]
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names=names)
    return run


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: str = "") -> DataFrame:
    """Applies keep bitmaps: ``docs`` with the kept lines as its text, joined by line feeds, and two
    more columns, ``n_lines`` before dropping and ``n_dropped``, which replace columns of that name. Their
    names start with ``prefix``. A null text becomes an empty one."""
    added = [f"{prefix}n_lines", f"{prefix}n_dropped"]
    docs = docs.drop(*added)
    # Sorted and merged at every size, so that the cost stays in proportion to the texts.
    bitmaps = bitmaps.select(F.col("doc").alias("__doc"), F.col("text").alias("__text"), F.col("keep").alias("__keep")).hint("merge")
    same = (F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)) == F.col("__doc")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("__text"))
    joined = docs.join(bitmaps, same, "left").drop("__doc", "__text")
    schema = T.StructType([*docs.schema, *(T.StructField(c, T.LongType()) for c in added)])
    schema[text_col].nullable = True
    return joined.mapInArrow(_apply(docs.columns.index(text_col), schema.names), schema)


def drop_widespread_lines(docs: DataFrame, min_docs: int = 10, prefix: str = "") -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share, such as menus and notices (see ``drop_lines``)."""
    return drop_lines(docs, line_keep_bitmaps(docs, min_docs=min_docs, keep_first=False), prefix=prefix)


def document_lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as found in ten or more documents, and the
    SHA-256 of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_widespread_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
