"""How far the sources of a language differ in the terms that they use.

Terms are counted per language and source, and the sources of a language are compared two by two. A
task gets a block of terms of two sources as sorted arrays of term ids and counts. A galloping
intersection finds the terms that both use; these, the terms that only one of them uses and those that
neither uses are priced in both directions. Blocks have a bounded number of terms, so a task stays
small whatever the vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.storage import stored
from rillflow.llm.words import row_slices, word_lists
from rillflow.sources.tables import read_table

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
MOST_COUNTED = 400_000  # terms that a task counts before it hands them on
TERMS_PER_BLOCK = 1 << 16
SCALE = 1_000_000_000
_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_PRICED = "lang STRING, a STRING, b STRING, used BIGINT, ab BIGINT, ba BIGINT"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and one row without a term for
    each language and source, which may have no terms at all."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in found.items():
            terms = pa.array(list(occurrences), pa.binary()).cast(pa.string())
            size = len(terms) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size), pa.array([source] * size), pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
                 pa.array([*occurrences.values(), 0], pa.int64()), pa.array([*(docs[t] for t in occurrences), 0], pa.int64())],
                schema=_COUNTED)
        found.clear()

    for batch in batches:
        for rows in row_slices([batch], 2):
            for lang, source, text in zip(*(c.to_pylist() for c in rows.columns)):
                occurrences, docs = found[lang, source]
                distinct = set()
                for terms in word_lists(text.encode(), LETTERS):
                    occurrences.update(terms)
                    distinct.update(terms)
                docs.update(distinct)
            if sum(len(occurrences) for occurrences, _ in found.values()) > MOST_COUNTED:
                yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Terms of each language and source: ``lang``, ``source``, ``term``, ``id``, ``n`` and the language's ``lang_n``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z taken as a-z. Terms in fewer
    than ``min_docs`` documents of a language are left out. ``first`` marks one row for each term of a
    language. Every language and source also has a row without a term. Null in any column counts
    as ''. Repeated rows count as documents of their own; other columns are not read.
    """
    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT")
    # Dealt out by language and term once; both steps that follow need no other shuffle.
    counted = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    rows = counted.withColumn("row", F.monotonically_increasing_id()).select(
        "lang", "source", "term", "n", "row", F.min("row").over(of_term).alias("id"),
        F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("in_docs"))
    kept = rows.where(F.col("term").isNull() | (F.col("in_docs") >= min_docs))
    return stored(kept.select("lang", "source", "term", "id", "n", "lang_n", (F.col("row") == F.col("id")).alias("first")), "terms")


def group_totals(terms: DataFrame) -> DataFrame:
    """Per language and source: ``vocabulary`` (terms of the language), ``total`` and ``lang_total`` (what
    the shares of its terms are taken of)."""
    is_term = F.col("term").isNotNull()
    langs = terms.groupBy("lang").agg(F.count_if(is_term & F.col("first")).alias("vocabulary"), F.sum("n").alias("lang_n"))
    groups = terms.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    return stored(groups.join(langs, "lang").select(
        "lang", "source", "vocabulary", (F.col("source_n") + F.col("vocabulary")).alias("total"),
        (F.col("lang_n") + F.col("vocabulary")).alias("lang_total")), "term-totals")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / total)``, by long division in thousands, as the product may not fit 64 bits."""
    total, rest, out = F.greatest(total, F.lit(1)), n + 1, F.lit(0)
    for _ in range(3):
        out, rest = out * 1000 + _div(rest * 1000, total), (rest * 1000) % total
    return out + 1


def _share(n: np.ndarray | int, total: int) -> np.ndarray:
    rest, out = np.asarray(n, np.int64) + 1, 0
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + step
    return out + 1


def excess(p: Column, q: Column) -> Column:
    """``floor((p - q) ** 2 / q)``: what a term adds to the divergence of shares ``p`` from shares ``q``."""
    return _div((p - q) * (p - q), q)


def shared_places(a: np.ndarray, b: np.ndarray, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted arrays of the values that both hold.

    Goes through the shorter one a few values at a time. From where the last ones ended, the reach
    into the longer one is doubled until it passes them, and only that stretch is searched.
    """
    if len(a) > len(b):
        return shared_places(b, a, step)[::-1]
    places, at = [np.zeros(0, np.int64)], 0
    for start in range(0, len(a), step):
        wanted, reach = a[start:start + step], step
        while at + reach < len(b) and b[at + reach] < wanted[-1]:
            reach *= 2
        found = at + np.searchsorted(b[at:at + reach + 1], wanted)
        places.append(found)
        at = int(found[-1])
    place = np.concatenate(places)
    both = np.flatnonzero(place < len(b))
    both = both[b[place[both]] == a[both]]
    return both, place[both]


def _price_block(left: pa.Table, right: pa.Table) -> pa.Table:
    """Prices of the terms in a block that at least one of two sources uses, in both directions."""
    pair = (left if left.num_rows else right).select(["lang", "a", "b", "total_a", "total_b"]).slice(0, 1).to_pylist()[0]
    (ids_a, n_a), (ids_b, n_b) = (
        [np.asarray(side[c][0].values, np.int64) if side.num_rows else np.zeros(0, np.int64) for c in ("ids", "ns")] for side in (left, right))
    in_a, in_b = shared_places(ids_a, ids_b)
    beside_a = np.zeros(len(ids_a), np.int64)  # the other source's occurrences of a's terms
    beside_a[in_a] = n_b[in_b]
    only_b = np.ones(len(ids_b), bool)
    only_b[in_b] = False
    p = _share(np.concatenate([n_a, np.zeros(only_b.sum(), np.int64)]), pair["total_a"])
    q = _share(np.concatenate([beside_a, n_b[only_b]]), pair["total_b"])
    square = (p - q) ** 2
    row = {"lang": pair["lang"], "a": pair["a"], "b": pair["b"], "used": len(p), "ab": int((square // q).sum()), "ba": int((square // p).sum())}
    return pa.Table.from_pylist([row], schema=pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()),
                                                         ("used", pa.int64()), ("ab", pa.int64()), ("ba", pa.int64())]))


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far each source of a language diverges from each other one.

    The value sums ``excess`` over all terms of the language; it isn't symmetric.
    """
    a, b = (groups.select("lang", F.col("source").alias(s), F.col("total").alias(f"total_{s}"), *more) for s, more in (("a", []), ("b", ["vocabulary"])))
    pairs = stored(a.join(b, "lang").where("a < b"), "source-pairs")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("vocabulary") / TERMS_PER_BLOCK))
    entries = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = (terms.where(F.col("term").isNotNull()).join(groups.select("lang", "source", "vocabulary"), ["lang", "source"])
              .groupBy("lang", block.alias("block"), "source").agg(entries.alias("e"))
              .select("lang", "block", "source", F.col("e.id").alias("ids"), F.col("e.n").alias("ns")))
    keys = ["lang", "block", "a", "b"]
    left, right = (arrays.withColumnRenamed("source", s).join(pairs.drop("vocabulary"), ["lang", s]).select(
        *[F.col(c).alias(c) for c in (*keys, "total_a", "total_b", "ids", "ns")]) for s in "ab")
    priced = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_price_block, _PRICED)
    sums = priced.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("used", "ab", "ba")])
    unused = F.col("vocabulary") - F.coalesce("used", F.lit(0))  # terms that neither source uses
    p, q = (share(F.lit(0).cast("long"), F.col(f"total_{s}")) for s in "ab")
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), (F.coalesce("ab", F.lit(0)) + unused * excess(p, q)).alias("value")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), (F.coalesce("ba", F.lit(0)) + unused * excess(q, p)).alias("value")))
    return pairs.join(sums, ["lang", "a", "b"], "left").select("lang", F.inline(both))


def typical_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: terms with a larger share in the source than in its language."""
    priced = terms.where(F.col("term").isNotNull() & (F.col("n") > 0)).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total")).alias("p"), share(F.col("lang_n"), F.col("lang_total")).alias("q"))
    return priced.where("p > q").select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence report with ``part`` 'pair' (every other source of the language) and 'term' (the
    ``top_terms`` most typical terms), ranked per language and source by falling ``value``.

    See ``term_counts`` for terms, nulls and repeated rows. A source without terms is compared like any
    other. An empty table gives an empty report.
    """
    terms = term_counts(docs, min_docs)
    groups = group_totals(terms)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank")
    return ranked(source_pairs(terms, groups), "pair").union(ranked(typical_terms(terms, groups), "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence report over all documents."""
    return compare_sources(read_table(spark, folder, "documents"))
