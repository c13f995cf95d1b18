import numpy as np

from rillflow.llm.packed import split_frequent


def ties(keys, docs):
    """The documents that are tied together, as sets."""
    groups = []
    for key in np.unique(keys):
        tied = set(docs[keys == key].tolist())
        for other in [g for g in groups if g & tied]:
            groups.remove(other)
            tied |= other
        groups.append(tied)
    return sorted(map(sorted, groups))


def test_a_frequent_key_keeps_one_document_and_all_ties():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.full(500, 7), rng.integers(10, 400, 300), [9, 9, 9]]).astype(np.uint64)
    docs = np.concatenate([np.arange(500) - 250, rng.integers(1000, 9000, 300), [5000, 5000, -900]])
    new_keys, new_docs = split_frequent(keys, docs)
    assert new_docs[new_keys == 7].tolist() == [-250]
    assert sorted(new_docs[new_keys == 9].tolist()) == [-900, 5000]
    assert ties(new_keys, new_docs) == ties(keys, docs)


def test_no_entries():
    keys, docs = split_frequent(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    assert len(keys) == len(docs) == 0
