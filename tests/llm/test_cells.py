"""Large regions of sets, divided over many tasks. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from rillflow.llm.cells import Region, divide_by_pivots, divide_by_rare_members, rarest_needed
from rillflow.llm.graph import connected_components
from rillflow.llm.jaccard_join import near_duplicate_groups

MEMBERS = "region BIGINT, node BIGINT, hashes BINARY"


def components(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(x) for x in range(n)]


def linked_pairs(sets, percent):
    return [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]


def drifting_sets(rng, n):
    """Families of sets that change a little from one to the next, so that links form long chains."""
    sets = []
    while len(sets) < n:
        current = set(rng.sample(range(1, 400), rng.choice((3, 20, 60))))
        for _ in range(rng.randrange(1, 60)):
            sets.append(frozenset(current))
            if rng.random() < 0.8:
                current = current - {rng.choice(sorted(current))} | {rng.randrange(1, 400)}
    return sorted(set(sets), key=sorted)


@pytest.mark.parametrize("percent", [60, 85])
def test_dividing_loses_no_link(spark, percent):
    sets = drifting_sets(random.Random(percent), 500)
    rows = [(5, i, np.array(sorted(s), dtype=np.uint64).tobytes()) for i, s in enumerate(sets)]
    wanted = components(len(sets), linked_pairs(sets, percent))
    members = spark.createDataFrame(rows, MEMBERS).repartition(3)
    for start in (members, divide_by_rare_members(members, percent, 40)):
        cells, edges = divide_by_pivots(start, percent, 40)
        links = [tuple(r) for e in edges for r in e.collect()]
        regions = {}
        for r in cells.collect():
            regions.setdefault(r.region, []).append(r)
        for of in regions.values():
            label = Region([np.frombuffer(r.hashes, dtype=np.uint64) for r in of], percent).join()
            links += [(r.node, of[k].node) for r, k in zip(of, label)]
        assert components(len(sets), links) == wanted
        if percent == 85:
            assert edges and max(map(len, regions.values())) < len(sets) / 2


def test_linked_sets_share_one_of_their_rarest_members():
    sizes = np.arange(1, 300)
    by_larger, by_smaller = rarest_needed(sizes, 85)
    for a in sizes:
        for b in range(a, a * 100 // 85 + 1):
            if b < 300:
                least = -(-85 * (a + b) // 185)  # members in common, if linked
                assert by_larger[a - 1] >= a - least + 1 and by_smaller[b - 1] >= b - least + 1


def test_twenty_thousand_texts_on_one_template(spark):
    """No two are near duplicates but for a few copies with one word changed."""
    notice = " ".join(f"notice{i}" for i in range(85))
    rows = [(i, notice + "".join(f" own{i}x{k}" for k in range(17))) for i in range(20_000)]
    rows += [(100_000 + i, rows[i][1] + " more") for i in range(0, 20_000, 1000)]
    context = spark.sparkContext
    context.setJobGroup("template", "texts on one template")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    jobs = context.statusTracker().getJobIdsForGroup("template")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert got == {doc: doc - 100_000 if doc >= 100_000 else doc for doc, _ in rows}
    assert 0 < len(jobs) < 200


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_joining_one_region(percent):
    for seed in range(5):
        sets = drifting_sets(random.Random(seed), 200)
        label = Region([np.array(sorted(s), dtype=np.uint64) for s in sets], percent).join()
        assert components(len(sets), enumerate(label.tolist())) == components(len(sets), linked_pairs(sets, percent))
