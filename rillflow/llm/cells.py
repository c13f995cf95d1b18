"""Dividing large regions of sets into cells that one task can join, without losing a link.

Two steps, both exact. First, sets that share a template are told apart: linked sets have so much in
common that one of the rarest members of the one is among the rarest of the other, so a region falls
into the groups that such members tie together. Then pivots cut what is still large into Voronoi
cells. By the triangle inequality a set whose distance to a foreign pivot is at most two link radii
above that to its own may have a link into that cell, so it is copied there. Sets far from all pivots
would have to go everywhere; they form an outer cell instead, which gets a copy of those at its border.
Cells are cut again until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.graph import connected_components
from rillflow.llm.packed import ARROW, SCHEMA, by_part, group_count, grouped, pack, part_of
from rillflow.llm.storage import stored
from rillflow.llm.words import mix, row_slices

PIVOTS = 32
_ONE = np.uint64(1)
_SLACK = 1e-6  # distances are rounded; a set too many in a cell does no harm


class Region:
    """Joins the sets of one region."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.hashes, self.starts = np.concatenate(sets), np.cumsum(self.sizes) - self.sizes
        self.sets, self.percent, self.label = sets, percent, np.arange(len(sets))

    def compare(self, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of every set to ``one``, and whether it is linked with it."""
        at = np.minimum(np.searchsorted(one, self.hashes), len(one) - 1)
        common = np.add.reduceat((one[at] == self.hashes).astype(np.int64), self.starts)
        union = self.sizes + len(one) - common
        return 1 - common / union, 100 * common >= self.percent * union

    def merge(self, members: np.ndarray) -> None:
        labels = np.unique(self.label[members])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def join(self) -> np.ndarray:
        """The component of each set."""
        radius, slack = 1 - self.percent / 100, 1e-9
        cell, pivots, distances = np.full(len(self.sets), -1), [], []
        for i in range(len(self.sets)):
            if cell[i] < 0:
                distance, linked = self.compare(self.sets[i])
                cell[linked & (cell < 0)] = len(pivots)
                self.merge(np.flatnonzero(linked))
                pivots.append(i)
                distances.append(distance.astype(np.float32))
        distances = np.array(distances)
        # Linked documents of two cells are within one radius of each other and of their pivots. Pivots have
        # met every set, so a cell with nothing else in it has no link left to find.
        filled = np.flatnonzero(np.bincount(cell, minlength=len(pivots)) > 1)
        close = distances[filled][:, np.array(pivots)[filled]] <= 3 * radius + 1e-6
        for p, q in filled[np.argwhere(np.triu(close, 1))]:
            if self.label[pivots[p]] == self.label[pivots[q]]:
                continue
            border = [np.flatnonzero((cell == a) & (distances[b] <= 2 * radius + 1e-6)) for a, b in ((p, q), (q, p))]
            if len(border[0]) and len(border[1]):
                fewer, more = sorted(border, key=len)
                inner = Region([self.sets[i] for i in more], self.percent)
                for i in fewer:
                    linked = inner.compare(self.sets[i])[1]
                    if linked.any():
                        self.merge(np.array([i, more[np.argmax(linked)]]))
                        break
        return self.label


def _sets(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), dtype=np.uint64) for s in column]


def _large(members: DataFrame, most: int, seed: int) -> DataFrame:
    """The members of regions with over ``most`` of them, spread over slices of about that size."""
    sizes = members.groupBy("region").agg(F.count("*").alias("n")).where(F.col("n") > most)
    slices = F.ceil(F.col("n") / most).cast("int")
    return members.join(sizes, "region").select(
        "region", "node", "hashes", "n", slices.alias("slices"), F.pmod(F.xxhash64("node", F.lit(seed)), slices).cast("int").alias("slice"))


def _for_each_slice(guides: DataFrame, large: DataFrame) -> DataFrame:
    """One copy of a region's guide for each of its slices."""
    return stored(guides.join(large.select("region", "slice").distinct(), "region"), "guides")


def _frequencies(table: pa.Table) -> pa.Table:
    """The members that several sets of one region's slice have, and how many sets have them."""
    found, counts = np.unique(np.concatenate(_sets(table.column("hashes"))), return_counts=True)
    shared = counts > 1
    return pa.table({"region": table.column("region")[:1], "shared": pa.array([found[shared].tobytes()], pa.binary()),
                     "counts": pa.array([counts[shared].astype(np.int64).tobytes()], pa.binary())})


def rarest_needed(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's rarest members are enough to meet those of every linked set: if that one is
    as large or larger, and if it is smaller. In any fixed order of members, two sets with ``common``
    ones share one among the first ``size - common + 1`` of each."""
    return sizes + -2 * percent * sizes // (100 + percent) + 1, sizes + -percent * sizes // 100 + 1


def _rare_members(percent: int, groups: int):
    """Each set's rarest members; the lowest bit of a key tells those that a larger set has to meet."""
    def run(members: pa.Table, guide: pa.Table) -> pa.Table:
        shared = np.frombuffer(guide.column("shared")[0].as_py(), dtype=np.uint64) if guide.num_rows else np.zeros(0, np.uint64)
        counts = np.frombuffer(guide.column("counts")[0].as_py(), dtype=np.int64) if guide.num_rows else np.zeros(0, np.int64)
        out = []
        for batch in row_slices(iter(members.combine_chunks().to_batches()), 2):
            sets, nodes = _sets(batch.column(2)), batch.column(1).to_numpy()
            sizes, hashes = np.array([len(s) for s in sets]), np.concatenate(sets)
            row = np.repeat(np.arange(len(sets)), sizes)
            frequency = np.zeros(len(hashes), dtype=np.int64)
            if len(shared):
                at = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
                frequency = np.where(shared[at] == hashes, counts[at], 0)
            order = np.lexsort((hashes, frequency, row))
            place = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[row]
            by_larger, by_smaller = rarest_needed(sizes, percent)
            sent = place < by_smaller[row]
            region = np.uint64(batch.column(0)[0].as_py() & (1 << 64) - 1)
            keys = mix(hashes[order][sent] ^ mix(region[None])) & ~_ONE | (place < by_larger[row])[sent].astype(np.uint64)
            out.append(pack(part_of(keys, groups), keys, nodes[row[sent]], key_bytes=6))
        return pa.Table.from_batches(out, schema=ARROW)
    return run


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties the sets that share a rare member to the smallest of them."""
    for _, keys, nodes, _ in by_part(batches):
        member = keys >> _ONE
        order = np.lexsort((nodes, member))
        keys, member, nodes = keys[order], member[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], member[1:] != member[:-1]]))
        length = np.diff(np.append(starts, len(keys)))
        met = np.repeat(np.maximum.reduceat(keys & _ONE, starts) > 0, length)
        smallest = np.repeat(nodes[starts], length)
        pairs = np.unique(np.stack([nodes, smallest])[:, met & (nodes != smallest)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def divide_by_rare_members(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Replaces each region of over ``most`` sets by the groups that shared rare members tie together.

    ``members`` has ``region``, ``node`` and ``hashes`` (sorted 64-bit numbers). A slice of the region
    tells which members are frequent; this steers the work, while any order gives the same links. Sets
    that are tied to no other have no link and are left out.
    """
    large = stored(_large(members, most, 0), "large-regions")
    if large.isEmpty():
        return members
    groups = group_count(members.sparkSession)
    guides = large.where("slice = 0").groupBy("region").applyInArrow(_frequencies, "region BIGINT, shared BINARY, counts BINARY")
    keys = large.select("region", "node", "hashes", "slice").groupBy("region", "slice").cogroup(
        _for_each_slice(guides, large).groupBy("region", "slice")).applyInArrow(_rare_members(percent, groups), SCHEMA)
    ties = stored(grouped(keys).mapInArrow(_ties, "a BIGINT, b BIGINT").distinct(), "ties")
    smaller = connected_components(ties).withColumnRenamed("label", "region")
    rest = members.join(large.select("region").distinct(), "region", "left_anti")
    return stored(rest.unionByName(large.select("node", "hashes").join(smaller, "node")), "regions")


def _to_pivots(percent: int):
    """Distances of a slice's sets to all pivots of the region; ``apart`` holds only those without a link."""
    def run(members: pa.Table, guide: pa.Table) -> pa.Table:
        slice_, pivots = Region(_sets(members.column("hashes")), percent), guide.column("pivots")[0].as_py()
        found = [slice_.compare(np.frombuffer(p["hashes"], dtype=np.uint64)) for p in pivots]
        distances, linked = np.stack([d for d, _ in found], axis=1), np.stack([k for _, k in found], axis=1)
        nodes = np.array([p["node"] for p in pivots])
        return pa.table({"region": members.column("region"), "node": members.column("node"), "hashes": members.column("hashes"),
                         "n": members.column("n"), "distances": pa.array(list(distances), pa.list_(pa.float64())),
                         "apart": pa.array(list(np.where(linked, np.inf, distances)), pa.list_(pa.float64())),
                         "links": pa.array([nodes[k] for k in linked], pa.list_(pa.int64()))})
    return run


def divide_by_pivots(members: DataFrame, percent: int, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cuts each region of over ``most`` sets into the cells of its pivots, and these again. Returns the
    cells as regions, and the links to pivots found on the way, as ``a`` and ``b``.

    A set leaves if all its possible partners are linked to the same pivot as itself. A region is only cut
    if that halves the pairs of sets in it, so the number of passes is bounded by the logarithm of these.
    """
    radius = 1 - percent / 100
    reach = max(radius, 0.8 * (1 - 2 * radius))  # so that unlike sets lie beyond a cell's border
    done, edges = [], []
    while True:
        large = stored(_large(members, most, len(edges) + 1), "large-regions")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, members), edges
        done.append(members.join(large.select("region").distinct(), "region", "left_anti"))
        by_chance = Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(-len(edges))), "node")
        pivots = large.where("slice = 0").withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= PIVOTS)
        pivots = pivots.groupBy("region").agg(F.collect_list(F.struct("node", "hashes")).alias("pivots"))
        measured = stored(large.groupBy("region", "slice").cogroup(_for_each_slice(pivots, large).groupBy("region", "slice")).applyInArrow(
            _to_pivots(percent), "region BIGINT, node BIGINT, hashes BINARY, n BIGINT, distances ARRAY<DOUBLE>, apart ARRAY<DOUBLE>, "
                                 "links ARRAY<BIGINT>"), "distances")
        edges.append(measured.select(F.col("node").alias("a"), F.explode("links").alias("b")))

        # Per pivot the nearest set without a link to it: what lies a radius before that has no partner beyond the pivot's reach.
        nearest = measured.select("region", F.posexplode("apart").alias("pivot", "d")).groupBy("region", "pivot").agg(F.min("d").alias("d"))
        nearest = nearest.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("pivot", "d")))["d"].alias("nearest"))
        inside = F.exists(F.arrays_zip("distances", "apart", "nearest"), lambda p: (
            p["apart"] == float("inf")) & (p["distances"] + radius + _SLACK < p["nearest"]))
        stay = measured.join(nearest, "region").where(~inside)

        # Of two linked sets in different cells, the one of the later cell is copied to the earlier one.
        least = F.array_min("distances")
        own = F.array_position("distances", least).cast("int")
        cells = F.filter(F.sequence(F.lit(1), own), lambda k: F.element_at("distances", k) <= least + 2 * radius + _SLACK)
        outer = F.array(F.lit(0))
        cells = F.when(least > reach, outer).when(least + radius + _SLACK > reach, F.concat(outer, cells)).otherwise(cells)
        stay = stored(stay.select("region", "node", "hashes", "n", cells.alias("cells")), "cells")
        sizes = stay.select("region", "n", F.explode("cells").alias("cell")).groupBy("region", "n", "cell").count()
        cut = sizes.groupBy("region", "n").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs")).where("pairs <= 0.5 * n * n")
        done.append(stay.join(cut, "region", "left_anti").select("region", "node", "hashes"))
        members = stored(stay.join(cut.select("region"), "region").select("region", "node", "hashes", F.explode("cells").alias("cell")).select(
            F.xxhash64("region", "cell", F.lit(len(edges))).alias("region"), "node", "hashes"), "regions")
