"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A running aggregate over a key's rows (a running count, a running sum, the previous value) is
computed in two levels. Each key's rows are cut into *chunks*: contiguous ranges of the ordering,
given by a coarse prefix of the order such as ``floor(ts / width)``. Within a chunk the aggregate is a
window partitioned by ``(key, chunk)``, so a hot key is spread over many small window partitions.
Across chunks, a per-``(key, chunk)`` summary (one row per chunk, far fewer than the rows) is
prefix-aggregated per key and joined back as the carry-in of each chunk. No window partition ever
holds more than one chunk of one key, plus the chunk summaries of one key.

The ``(key, chunk)`` pair travels as one struct column. A struct is never null and compares its
fields null-safely, so null key values form ordinary groups, and the summary and the join back reuse
the window's partitioning: the rows are shuffled once per scan, and only the small summaries move
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def _with_part(df: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    return df.withColumn(_PART, F.struct(*[F.col(k) for k in keys], F.col(chunk).alias("__chunk")))


def _carry_back(local: DataFrame, summary: DataFrame, keys: Sequence[str], chunk: str, carry: Column,
                name: str) -> DataFrame:
    """Joins each chunk's carry-in (``carry`` over the summaries of earlier chunks) back to its rows."""
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    carried = summary.select(_PART, carry.over(by_key).alias(name))
    return local.join(carried, _PART, "left")


def running_count(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[Column],
                  out: str) -> DataFrame:
    """1-based position of each row in its key's order (``row_number``), computed chunk-wise.

    ``chunk`` names a column that is non-decreasing along ``order`` within each key.
    """
    local = _with_part(df, keys, chunk)
    local = local.withColumn("__rc_local", F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    sizes = local.groupBy(_PART).agg(F.max("__rc_local").alias("__rc_n"))
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    carried = sizes.select(_PART, F.coalesce(F.sum("__rc_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)).alias("__rc_off"))
    joined = local.join(carried, _PART, "left")
    return (joined.withColumn(out, (F.col("__rc_off") + F.col("__rc_local")).cast("bigint"))
                  .drop("__rc_off", "__rc_local", _PART))


def running_sum(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[Column], value: str,
                out: str) -> DataFrame:
    """Running sum of ``value`` over each key's rows in order (rows frame), null until the first
    non-null value; computed chunk-wise."""
    w_local = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = _with_part(df, keys, chunk).withColumn("__rs_local", F.sum(value).over(w_local))
    sums = local.groupBy(_PART).agg(F.sum(value).alias("__rs_s"))
    before = F.sum("__rs_s")
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    carried = sums.select(_PART, before.over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__rs_off"))
    joined = local.join(carried, _PART, "left")
    total = F.when(F.col("__rs_off").isNull() & F.col("__rs_local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__rs_off"), F.lit(0)) + F.coalesce(F.col("__rs_local"), F.lit(0)))
    return joined.withColumn(out, total.cast("bigint")).drop("__rs_off", "__rs_local", _PART)


def previous_value(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str,
                   out: str) -> DataFrame:
    """Value of the previous row of the same key in ``order`` (null for the first), chunk-wise.

    ``order`` is a list of column names; the last row of each chunk is found with ``max_by`` on the
    ordering struct, so no chunk is ever sorted as a whole outside its own window partition.
    """
    w_local = Window.partitionBy(_PART).orderBy(*order)
    local = (_with_part(df, keys, chunk)
             .withColumn("__pv_lag", F.lag(value).over(w_local))
             .withColumn("__pv_first", F.row_number().over(w_local) == 1))
    lasts = local.groupBy(_PART).agg(F.max_by(F.col(value), F.struct(*order)).alias("__pv_last"))
    joined = _carry_back(local, lasts, keys, chunk, F.lag("__pv_last"), "__pv_carry")
    prev = F.when(F.col("__pv_first"), F.col("__pv_carry")).otherwise(F.col("__pv_lag"))
    return joined.withColumn(out, prev).drop("__pv_lag", "__pv_first", "__pv_carry", _PART)


def next_value(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str,
               out: str) -> DataFrame:
    """Value of the next row of the same key in ``order`` (null for the last), chunk-wise."""
    w_local = Window.partitionBy(_PART).orderBy(*order)
    local = (_with_part(df, keys, chunk)
             .withColumn("__nv_lead", F.lead(value).over(w_local))
             .withColumn("__nv_last", F.lead(F.lit(True)).over(w_local).isNull()))
    firsts = local.groupBy(_PART).agg(F.min_by(F.col(value), F.struct(*order)).alias("__nv_first"))
    joined = _carry_back(local, firsts, keys, chunk, F.lead("__nv_first"), "__nv_carry")
    following = F.when(F.col("__nv_last"), F.col("__nv_carry")).otherwise(F.col("__nv_lead"))
    return joined.withColumn(out, following).drop("__nv_lead", "__nv_last", "__nv_carry", _PART)


def running_max(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[Column], value: str,
                out: str) -> DataFrame:
    """Running maximum of ``value`` over each key's rows in order, computed chunk-wise."""
    w_local = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = _with_part(df, keys, chunk).withColumn("__rm_local", F.max(value).over(w_local))
    maxes = local.groupBy(_PART).agg(F.max(value).alias("__rm_m"))
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    carried = maxes.select(_PART, F.max("__rm_m").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
                           .alias("__rm_carry"))
    joined = local.join(carried, _PART, "left")
    return joined.withColumn(out, F.greatest("__rm_carry", "__rm_local")).drop("__rm_carry", "__rm_local", _PART)


def _largest_so_far(df: DataFrame, part: Sequence[Column], order: Sequence[Column | str], value: str, k: int,
                    out: str) -> DataFrame:
    """The ``k`` largest values up to each row, descending, by ``k`` running maxima in one sorted window.

    Each maximum hands on what it doesn't keep: the smaller of the row's value and the maximum before
    it. The maximum of what is handed on is the next largest value.
    """
    by_order = Window.partitionBy(*part).orderBy(*order)
    so_far = by_order.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__left0", F.col(value))
    for i in range(k):
        left, top, before = f"__left{i}", f"__top{i}", f"__before{i}"
        df = df.withColumn(top, F.max(left).over(so_far)).withColumn(before, F.lag(top).over(by_order))
        df = df.withColumn(f"__left{i + 1}", F.when(F.col(left).isNotNull() & F.col(before).isNotNull(), F.least(left, before)))
    tops = F.filter(F.array(*[f"__top{i}" for i in range(k)]), lambda x: x.isNotNull())
    helpers = [f"__left{k}", *(f"__{name}{i}" for i in range(k) for name in ("left", "top", "before"))]
    return df.withColumn(out, tops).drop(*helpers)


def running_largest(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str, k: int,
                    out: str) -> DataFrame:
    """The ``k`` largest values of each key up to each row in ``order``, descending with repeats, computed
    chunk-wise: those of the row's own chunk so far, merged with those of all earlier chunks."""
    local = _largest_so_far(_with_part(df, keys, chunk), [F.col(_PART)], order, value, k, "__rl_local")
    ends = local.groupBy(_PART).agg(F.max_by("__rl_local", F.struct(*order)).alias("__rl_tops"))
    # One row for each chunk's largest values; the last row of a chunk has seen all of them.
    values = ends.select(_PART, F.size("__rl_tops").alias("__rl_n"), F.posexplode("__rl_tops").alias("__rl_at", "__rl_value"))
    by_key = [F.col(f"{_PART}.{key}") for key in keys]
    seen = _largest_so_far(values, by_key, [F.col(f"{_PART}.__chunk"), F.col("__rl_at")], "__rl_value", k, "__rl_seen")
    seen = seen.where(F.col("__rl_at") == F.col("__rl_n") - 1)
    joined = _carry_back(local, seen, keys, chunk, F.lag("__rl_seen"), "__rl_carry")
    both = F.when(F.col("__rl_carry").isNull(), F.col("__rl_local")).otherwise(
        F.slice(F.sort_array(F.concat("__rl_carry", "__rl_local"), asc=False), 1, k))
    return joined.withColumn(out, both).drop("__rl_local", "__rl_carry", _PART)


def run_numbers(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Numbers each key's runs of neighbouring rows with the same ``value``, from 1, computed chunk-wise in one scan.

    ``value`` isn't null.
    """
    by_order = Window.partitionBy(_PART).orderBy(*order)
    local = _with_part(df, keys, chunk).withColumn("__rn_new", F.when(F.lag(value).over(by_order) != F.col(value), 1).otherwise(0))
    local = local.withColumn("__rn_local", F.sum("__rn_new").over(by_order.rowsBetween(Window.unboundedPreceding, 0)))
    position = F.struct(*order)
    ends = local.groupBy(_PART).agg(F.min_by(value, position).alias("__rn_first"), F.max_by(value, position).alias("__rn_last"),
                                    F.max("__rn_local").alias("__rn_n"))
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    goes_on = F.lag("__rn_last").over(by_key) == F.col("__rn_first")
    ends = ends.withColumn("__rn_starts", F.when(goes_on, 0).otherwise(1))
    so_far = F.sum(F.col("__rn_starts") + F.col("__rn_n")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    joined = local.join(ends.select(_PART, (so_far - F.col("__rn_n")).alias("__rn_off")), _PART, "left")
    return joined.withColumn(out, F.col("__rn_off") + F.col("__rn_local")).drop("__rn_new", "__rn_local", "__rn_off", _PART)


def look_back(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], last: str, largest: Column,
              out_last: str, out_largest: str) -> DataFrame:
    """The previous row's ``last`` (never null itself) and the maximum of ``largest`` over all rows before, chunk-wise in one scan."""
    by_order = Window.partitionBy(_PART).orderBy(*order)
    local = (_with_part(df, keys, chunk).withColumn("__lb_largest", largest).withColumn("__lb_last", F.lag(last).over(by_order))
             .withColumn("__lb_most", F.max("__lb_largest").over(by_order.rowsBetween(Window.unboundedPreceding, -1))))
    ends = local.groupBy(_PART).agg(F.max_by(last, F.struct(*order)).alias("__lb_end"), F.max("__lb_largest").alias("__lb_max"))
    by_key = Window.partitionBy(*[F.col(f"{_PART}.{k}") for k in keys]).orderBy(F.col(f"{_PART}.__chunk"))
    carried = ends.select(_PART, F.lag("__lb_end").over(by_key).alias("__lb_carry"),
                          F.max("__lb_max").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__lb_before"))
    joined = local.join(carried, _PART, "left")
    return (joined.withColumn(out_last, F.coalesce("__lb_last", "__lb_carry")).withColumn(out_largest, F.greatest("__lb_most", "__lb_before"))
            .drop("__lb_largest", "__lb_last", "__lb_most", "__lb_carry", "__lb_before", _PART))
