"""Groups of near-duplicate documents by exact Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so a document can be compared with a few pivots instead of with every
other one: pivots form Voronoi cells, and the triangle inequality tells which documents at the border
of a cell can still be linked with another cell's. In a large corpus nearly all documents are at the
greatest distance from each other, where pivots say nothing. So the corpus is first cut into regions
that no link can leave: similar sets agree in at least one of many fixed parts of the hash range.
Pivots divide what is too large for one task, again and again, and join the rest inside a task.
Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.cells import Region, divide_by_pivots, divide_by_rare_members
from rillflow.llm.graph import connected_components
from rillflow.llm.packed import SCHEMA, as_id, by_part, group_count, grouped, pack, part_of, split_frequent, with_id
from rillflow.llm.storage import stored
from rillflow.llm.words import mix, row_slices, split_on_space_folded, string_buffer, window_hashes, word_hashes
from rillflow.sources.tables import read_table

REGION_NODES = 4000  # a larger region is first divided into cells over many tasks
SAMPLE_DOCS = 20_000  # only steers the work; results don't depend on it
COMMON_SHARE = 0.001
_SALT = np.uint64(0xA5A5A5A55A5A5A5B)


def shingle_sets(text: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's word n-grams, and where each row's begin. A row with fewer
    words has one n-gram of all its words; one without words has none."""
    words, first = word_hashes(*string_buffer(text), split_on_space_folded())
    counts = np.diff(first)
    hashes = window_hashes(words, length)
    row = np.repeat(np.arange(len(counts)), counts)[:len(hashes)]
    inside = np.arange(len(hashes)) + length <= first[row + 1]
    hashes, row = hashes[inside], row[inside]
    few = np.flatnonzero((counts > 0) & (counts < length))
    if len(few):
        whole = np.array([window_hashes(words[first[r]:first[r + 1]], int(counts[r]))[0] for r in few], dtype=np.uint64)
        hashes, row = np.concatenate([hashes, whole]), np.concatenate([row, few])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ _SALT))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).astype(np.int64)


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of set sizes such that linked sets are in one class or neighbouring ones; for links
    whose smaller set is in a class: the most hashes that differ, and into how many parts to cut."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    bounds = np.array(bounds, dtype=np.int64)
    top = bounds[1:] - 1
    differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    return bounds, differ, differ + 3 + differ // 8


def _nodes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1):
            hashes, first = shingle_sets(batch.column(1), length)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(set_ids(hashes, first)), pa.array(np.diff(first))],
                                             names=["doc", "node", "n_shingles"])
    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 2):
            hashes, first = shingle_sets(batch.column(2), length)
            blobs = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(blobs, pa.binary())], names=["region", "node", "hashes"])
    return run


def _common(docs: DataFrame, length: int) -> np.ndarray:
    """N-grams found in many documents of a sample, such as notices. Parts made of nothing else would
    tie unlike documents together, so they are used only where a set has little else."""
    count = docs.count()
    sample = docs.where(F.xxhash64("doc") / F.lit(2.0 ** 64) + 0.5 <= min(1.0, SAMPLE_DOCS / max(1, count)))
    least = max(20, int(COMMON_SHARE * min(count, SAMPLE_DOCS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch.column(1), length)[0].astype(np.int64))], names=["hash"])

    rows = sample.mapInArrow(run, "hash BIGINT").groupBy("hash").count().where(F.col("count") >= least).select("hash").toPandas()
    return np.sort(rows["hash"].to_numpy(dtype=np.int64).astype(np.uint64))


def _signatures(length: int, percent: int, common: np.ndarray, groups: int):
    """Hashes of each set's parts, cut both for its own size class and for the one below."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1):
            hashes, first = shingle_sets(batch.column(1), length)
            sizes, nodes = np.diff(first), set_ids(hashes, first)
            if not len(hashes):
                continue
            bounds, differ, parts = size_classes(percent, int(sizes.max()))
            own = np.searchsorted(bounds, sizes, side="right") - 1
            row = np.repeat(np.arange(len(sizes)), sizes)
            is_common = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
            keys, owners = [], []
            for size_class in (own, own - 1):
                use = (size_class >= 0) & (sizes > 0)
                chosen = use[row]
                h, r, c = hashes[chosen], row[chosen], size_class[row[chosen]]
                part = ((h >> np.uint64(32)) * parts[c].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (r[1:] != r[:-1])])) if len(h) else np.zeros(0, np.int64)
                if not len(starts):
                    continue
                content = np.add.reduceat(mix(h ^ _SALT), starts)
                weak = np.logical_and.reduceat(is_common[chosen], starts)
                r, c, part = r[starts], c[starts], part[starts]
                # At least this many parts of linked sets are equal; with as many weak or empty parts, these count too.
                equal = (parts - differ)[size_class]
                strong = np.bincount(r[~weak], minlength=len(sizes))
                full = np.bincount(r, minlength=len(sizes))
                needs_weak = parts[size_class] - strong >= equal
                needs_empty = np.flatnonzero(use & (parts[size_class] - full >= equal))
                sent = ~weak | needs_weak[r]
                keys += [mix(content[sent] + mix((c[sent] * (1 << 32) + part[sent]).astype(np.uint64))),
                         mix(size_class[needs_empty].astype(np.uint64) ^ _SALT)]
                owners += [nodes[r[sent]], nodes[needs_empty]]
            keys, owners = split_frequent(np.concatenate(keys), np.concatenate(owners))
            yield pack(part_of(keys, groups), keys, owners, key_bytes=6)
    return run


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties the nodes that share a part to the smallest of them."""
    for _, keys, nodes, _ in by_part(batches):
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        smallest = np.repeat(nodes[starts], np.diff(np.append(starts, len(keys))))
        pairs = np.unique(np.stack([nodes, smallest])[:, nodes != smallest], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _join_region(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("hashes")]
        return pa.table({"a": nodes, "b": nodes[Region(sets, percent).join()]})
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5, most: int = REGION_NODES,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` (its distinct word n-grams) and ``component_id``.

    Two documents are linked when their n-grams' Jaccard similarity is ``percent`` % or more; a
    component is named after the smallest id that links lead to. Words are runs of characters other
    than ASCII white space, with A-Z as a-z. A text with fewer words is one n-gram; one without words,
    or null, is linked with nothing. A null id is the smallest. Other columns are not read.
    """
    docs = with_id(docs, id_col, text_col)
    groups = group_count(docs.sparkSession)
    nodes = stored(docs.mapInArrow(_nodes(words), "doc BIGINT, node BIGINT, n_shingles BIGINT"), "nodes")
    signatures = docs.mapInArrow(_signatures(words, percent, _common(docs, words), groups), SCHEMA)
    candidates = stored(grouped(signatures).mapInArrow(_candidates, "a BIGINT, b BIGINT").distinct(), "candidates")
    regions = connected_components(candidates).withColumnRenamed("label", "region")
    of_node = nodes.where("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("doc"))
    wanted = regions.join(of_node, "node").select("region", "node", F.col("doc").alias("of"))
    texts = docs.join(wanted, F.col("doc") == F.col("of")).select("region", "node", "text").dropDuplicates(["region", "node"])
    members = stored(texts.mapInArrow(_sets(words), "region BIGINT, node BIGINT, hashes BINARY"), "regions")
    members, edges = divide_by_pivots(divide_by_rare_members(members, percent, most), percent, most)
    joined = members.groupBy("region").applyInArrow(_join_region(percent), "a BIGINT, b BIGINT")
    labels = connected_components(reduce(DataFrame.union, edges, joined))
    of_label = labels.join(of_node, "node").groupBy("label").agg(F.min("doc").alias("component"))
    of_group = labels.join(of_label, "label").select("node", "component")
    own = F.col("n_shingles") == 0
    smallest = of_node.join(of_group, "node", "left").select("node", F.coalesce("component", "doc").alias("component"))
    return nodes.join(smallest, "node", "left").select(
        as_id(F.col("doc")).alias("doc_id"), "n_shingles", as_id(F.when(own, F.col("doc")).otherwise(F.col("component"))).alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id."""
    groups = near_duplicate_groups(docs, percent, words, id_col=id_col, text_col=text_col)
    later = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__doc")).distinct()
    later = stored(later, "later")  # its size is known now, so texts need no shuffle if it is small
    return docs.join(later, docs[id_col].eqNullSafe(F.col("__doc")), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its four-word n-grams and its group at a similarity of 85 % or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85, words=4)
