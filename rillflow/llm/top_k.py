"""Exact top-k inner products with a bit-sliced index.

Vector components are rounded down to integers. A block of rows is stored as bitmaps, one for each bit
of each component. A query adds the bitmaps of all components, weighted by its own bits, with bitwise
full adders, which gives the bitmaps of every row's score at once. Going down from the most
significant one, rows are taken or ruled out together until k are left; rows tied at the border are
settled by their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.storage import stored
from rillflow.sources.tables import read_table

ROWS_PER_BLOCK = 1 << 16
QUERIES_PER_BLOCK = 256
Bitmap = np.ndarray


_PACKED = "block INT, ids BINARY, type STRING, vals BINARY, maps BINARY"


def quantise(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rounded-down multiples of 1 / ``scale``; shorter vectors are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((len(vectors), lengths.max(initial=0)), dtype=np.int64)
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def slice_bits(values: np.ndarray) -> np.ndarray:
    """Bitmaps of every component's bits above its lowest value, by component and bit."""
    above = values - values.min(axis=0)
    bits = max(1, int(above.max(initial=0)).bit_length())
    padded = np.zeros((above.shape[1], -len(values) % 64 + len(values)), dtype=np.int64)
    padded[:, :len(values)] = above.T
    return np.array([[np.packbits(row >> b & 1, bitorder="little").view(np.uint64) for b in range(bits)] for row in padded])


def _pack(scale: int, sliced: bool):
    """A block of vectors as one row: sorted ids, components in as few bytes as they need, and bitmaps if ``sliced``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        values = quantise(table.column("vector").chunk(0), scale)
        maps = slice_bits(values).tobytes() if sliced else b""
        low, high = values.min(initial=0), values.max(initial=0)
        kind = next(k for k in ("i1", "i2", "i4", "i8") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
        row = [table.column("block")[0].as_py(), table.column("id").to_numpy().tobytes(), kind, values.astype(kind).tobytes(), maps]
        return pa.table([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.binary(), pa.string(), pa.binary(), pa.binary()))],
                        names=["block", "ids", "type", "vals", "maps"])
    return run


class Slices:
    """The bitmaps of one block of rows, sorted by id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, maps: bytes):
        self.ids, self.values = ids, values
        self.all = np.packbits(np.arange(-len(ids) % 64 + len(ids)) < len(ids), bitorder="little").view(np.uint64)
        width = values.shape[1]
        self.maps = np.frombuffer(maps, np.uint64).reshape(width, -1, len(self.all)) if width else []

    def scores(self, query: np.ndarray) -> list[Bitmap]:
        """Bitmaps of each row's score plus a constant, least significant first."""
        columns: dict[int, list[Bitmap]] = defaultdict(list)
        for maps, weight in zip(self.maps, query.tolist()):
            if weight < 0:  # subtracting a number is adding its complement, but for a constant
                maps = [~m for m in maps]
            for i in range(abs(weight).bit_length()):
                if abs(weight) >> i & 1:
                    for b, bitmap in enumerate(maps):
                        columns[i + b].append(bitmap)
        out, place = [], 0
        while place <= max(columns, default=-1):
            column = columns[place]
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.append(half ^ c)
                columns[place + 1].append(a & b | half & c)
            if len(column) == 2:
                a, b = column
                columns[place + 1].append(a & b)
                column = [a ^ b]
            out.append(column[0] if column else np.zeros_like(self.all))
            place += 1
        return out

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own, ties to smaller ids."""
        query = np.pad(query, (0, max(0, self.values.shape[1] - len(query))))[:self.values.shape[1]]
        left, taken = self.all.copy(), np.zeros_like(self.all)
        for row in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            left[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        for bitmap in reversed(self.scores(query)):
            ones = left & bitmap
            count = int(np.bitwise_count(ones).sum())
            if count >= k:
                left = ones
            else:
                taken |= ones
                k -= count
                left &= ~bitmap
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        found = np.concatenate([rows(taken), rows(left)[:k]])
        return self.ids[found], self.values[found].astype(np.int64) @ query


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (ids, values), (query_ids, queries) = (_unpacked(pair[side]) for side in ("rows", "queries"))
                slices = Slices(ids, values, pair["rows"]["maps"])
                found = [slices.top(q, v, k) for q, v in zip(query_ids.tolist(), queries.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, [len(ids) for ids, _ in found])),
                                                  pa.array(np.concatenate([f[0] for f in found]), pa.int64()),
                                                  pa.array(np.concatenate([f[1] for f in found]), pa.int64())], names=["query_id", "vec_id", "score"])
    return run


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["vals"], block["type"]).reshape(len(ids), -1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per query its k rows of highest score: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    The score is the inner product of both vectors' components, each rounded down after multiplying by
    ``scale``; scores must fit a long. Equal scores go to the smaller id. Rows with the query's own id
    are left out, as are vectors that are null or hold null or non-finite components, and null ids.
    Repeated rows are rows of their own. Blocks of queries meet blocks of rows, so no task holds more
    than one of each.
    """
    def blocks(df: DataFrame, size: int, sliced: bool) -> tuple[DataFrame, int]:
        usable = df.select(df[id_col].cast("long").alias("id"), df[vector_col].alias("vector")).where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        count = max(1, -(-usable.count() // size))
        number = F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")
        return usable.withColumn("block", number).groupBy("block").applyInArrow(_pack(scale, sliced), _PACKED), count

    rows, n_rows = blocks(vectors, ROWS_PER_BLOCK, True)
    asked, n_queries = blocks(queries, QUERIES_PER_BLOCK, False)
    rows = stored(rows, "bit-slices").select(F.struct("*").alias("rows"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("block"))
    pairs = rows.join(asked.select("block", F.struct("*").alias("queries")), "block")
    pairs = pairs.repartition(n_rows * n_queries, "rows.block", "block").select("rows", "queries")
    found = pairs.mapInArrow(_search(k), "query_id BIGINT, vec_id BIGINT, score BIGINT")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
