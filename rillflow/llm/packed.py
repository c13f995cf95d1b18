"""Shuffling many small (key, document) entries as packed byte blocks.

Entries from one slice of rows are grouped by the upper bits of their key and sent as one row per
group. This takes a few bytes for an entry where a row of its own would take dozens. The number of
groups follows ``spark.sql.shuffle.partitions``, so a group stays small as data and partitions grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.words import free_memory, mix

SCHEMA = "part INT, entries INT, base BIGINT, keys BINARY, docs BINARY, places BINARY"
ARROW = pa.schema([("part", pa.int32()), ("entries", pa.int32()), ("base", pa.int64()),
                   ("keys", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())])
NULL_ID = -(1 << 63)


def group_count(spark: SparkSession, per_partition: int = 4) -> int:
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` and ``text`` only; a null id becomes the smallest id."""
    return docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)).alias("doc"),
                       docs[text_col].cast("string").alias("text"))


def as_id(column) -> F.Column:
    """Turns the stand-in for a null id back into null."""
    return F.when(column != NULL_ID, column)


def part_of(keys: np.ndarray, groups: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)).astype(np.int32)


def split_frequent(keys: np.ndarray, docs: np.ndarray, least: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries in which a key with ``least`` documents or more keeps only the smallest.

    The others move to a new key, together with a copy of the smallest. So documents that share a key
    stay tied to each other, directly or over that one, but a key that stands in every document gets
    one entry from each slice of rows and not one from each document.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    length = np.diff(np.append(starts, len(keys)))
    moved_key = mix(keys[starts] ^ mix(docs[starts].astype(np.uint64)))
    frequent = length >= least
    moves = np.repeat(frequent, length)
    moves[starts] = False
    return (np.concatenate([np.where(moves, np.repeat(moved_key, length), keys), moved_key[frequent]]),
            np.concatenate([docs, docs[starts][frequent]]))


def narrow(values: np.ndarray) -> np.ndarray:
    """One row of bytes per value, with as many bytes as the largest value needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]


def widen(blob: bytes, entries: int) -> np.ndarray:
    out = np.zeros((entries, 8), dtype=np.uint8)
    if blob:
        given = np.frombuffer(blob, dtype=np.uint8).reshape(entries, -1)
        out[:, :given.shape[1]] = given
    return out.view("<u8").reshape(-1)


def pack(part: np.ndarray, keys: np.ndarray | None, docs: np.ndarray, places: np.ndarray | None = None,
         key_bytes: int = 8) -> pa.RecordBatch:
    """One row for each part; ``key_bytes`` keeps only the lowest bytes of a key."""
    order = np.argsort(part, kind="stable")
    part, docs = part[order], docs[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
    base = int(docs.min()) if len(docs) else 0

    def blobs(rows: np.ndarray | None) -> pa.Array:
        if rows is None:
            return pa.array([b""] * (len(cuts) - 1), pa.binary())
        offsets = (cuts * rows.shape[1]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])

    key_rows = None
    if keys is not None:
        key_rows = np.ascontiguousarray(keys[order]).view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    place_rows = None if places is None else narrow(places[order])
    doc_rows = narrow(docs.astype(np.uint64) - np.uint64(base & (1 << 64) - 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()), pa.array(np.diff(cuts), pa.int32()),
         pa.array(np.full(len(cuts) - 1, base), pa.int64()), blobs(key_rows), blobs(doc_rows), blobs(place_rows)],
        schema=ARROW)


def unpack(parts: pa.Array, entries: pa.Array, bases: pa.Array, keys: pa.Array, docs: pa.Array,
           places: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of some packed rows: keys, documents and places."""
    found = [(widen(k, n), (widen(d, n) + np.uint64(b & (1 << 64) - 1)).astype(np.int64), widen(p, n))
             for n, b, k, d, p in zip(entries.to_pylist(), bases.to_pylist(), keys.to_pylist(), docs.to_pylist(),
                                      places.to_pylist())]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Entries of one part after the other, from rows sorted by part."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b == a:
                continue
            if waiting and waiting[0].column(0)[0].as_py() != int(part[a]):
                yield _joined(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield _joined(waiting)
    free_memory()


def _joined(rows: list[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(rows).combine_chunks()
    return (table.column(0)[0].as_py(), *unpack(*table.columns))


def grouped(packed: DataFrame) -> DataFrame:
    """Brings the rows of a part together, in order of part."""
    return packed.repartition("part").sortWithinPartitions("part")
