"""Event-time windows and per-key window frames: tumbling, sliding, session, trailing and running.

Epoch columns are converted to ``TIMESTAMP`` instants, so tumbling and sliding windows are aligned to
the epoch as ``[start, end)``. Keyed frames are evaluated per ``(key, chunk)`` (see
:mod:`rillflow.operators.scan`) so that a key holding a large share of the rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.time import epoch_to_instant
from rillflow.operators.scan import previous_value, running_max, running_sum

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Sliding counts hold the windows that start in this many slides in one row, if they are at most so many slides long.
BLOCK_SLIDES = 8
MOST_SLIDES = 8


def tumbling_sum(df: DataFrame, ts: str = "ts", value: str = "vc", size: str = "10 seconds",
                 keys: Sequence[str] = (), unit: str = "milliseconds") -> DataFrame:
    """Sum of ``value`` per epoch-aligned tumbling window (and optional keys).

    ``total`` is null when every value of the window is null. On a streaming input with a watermark
    on ``event_ts`` this runs in append mode and emits each window once it closes.
    """
    timed = df.where(F.col(ts).isNotNull()).withColumn("event_ts", epoch_to_instant(ts, unit))
    return window_sum(timed, "event_ts", value, size, keys)


def window_sum(timed: DataFrame, event_ts: str, value: str, size: str, keys: Sequence[str] = ()) -> DataFrame:
    agg = timed.groupBy(F.window(event_ts, size).alias("w"), *keys).agg(
        F.sum(value).cast("bigint").alias("total"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "total")


def session_starts(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], gap_ms: int, chunk_ms: int,
                   out: str, end: str | None = None) -> DataFrame:
    """Adds the start of each row's session; a row more than ``gap_ms`` after the one before it starts a new one.

    Rows that last for some time have their last moment in ``end``. Starts are found with a chunked ``lag`` and
    handed on with a chunked running maximum.
    """
    r = df.withColumn("__chunk", F.floor(F.col(ts) / chunk_ms))
    r = previous_value(r, keys, "__chunk", order, end or ts, "__prev")
    r = r.withColumn("__start", F.when(F.col("__prev").isNull() | (F.col(ts) - F.col("__prev") > gap_ms), F.col(ts)))
    return running_max(r, keys, "__chunk", [F.col(c) for c in order], "__start", out).drop("__chunk", "__prev", "__start")


def session_sum(df: DataFrame, ts: str = "ts", value: str = "vc", gap_ms: int = 5_000,
                keys: Sequence[str] = (), row_id: str = "reading_id",
                chunk_ms: int = HOUR_MS) -> DataFrame:
    """Sum of ``value`` per event-time session; a session ends ``gap_ms`` after its last reading.

    Readings exactly one gap apart share a session. Without keys a session spans the whole input,
    which Spark's session window would gather into a single task; here session starts are found
    with a chunked ``lag`` and assigned with a chunked running ``max``, and the sums are a plain
    grouped aggregation, so the work stays spread over all tasks.
    """
    keys = list(keys)
    r = df.where(F.col(ts).isNotNull()).select(*keys, ts, value, row_id)
    r = session_starts(r, keys, ts, [ts, row_id], gap_ms, chunk_ms, "__session")
    agg = r.groupBy(*keys, "__session").agg(F.max(ts).alias("__last"), F.sum(value).alias("total"))
    return agg.select(epoch_to_instant("__session").alias("window_start"),
                      epoch_to_instant(F.col("__last") + gap_ms).alias("window_end"),
                      *keys, F.col("total").cast("bigint").alias("total"))


def merged_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Joins the spans (``first``, ``last``, ``total``) of equal keys that overlap or are at most ``gap_ms`` apart.

    One task sorts all spans of a key, so keys should bound them, as short stretches of time do.
    """
    by_time = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("__opened", F.when(reached.isNull() | (F.col("first") - reached > gap_ms), F.col("first")))
    marked = opened.withColumn("__first", F.max("__opened").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "__first").agg(F.max("last").alias("last"), F.sum("total").alias("total")).withColumnRenamed("__first", "first")


def trailing_frame(df: DataFrame, key: str, ts: str, value: str, range_len: int, agg: str, out: str,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per row, ``agg`` (``"max"`` or ``"sum"``) of ``value`` over its key's rows with time in
    ``[ts - range_len, ts]``, ties included.

    Time is cut into chunks one range wide, so a frame covers the row's own chunk up to the row and
    the tail of the previous chunk. The first part is a running aggregate over the chunk; the second
    is the previous chunk's suffix aggregate at the first time not before ``ts - range_len``, found by
    ordering shifted suffix rows and query rows together. Both are running (unbounded-preceding)
    frames over one ``(key, chunk)`` partition, so no frame buffer grows with the data and a key
    holding a large share of the rows is spread over its chunks.
    """
    fn = {"max": F.max, "sum": F.sum}[agg]
    chunk = "__chunk"
    base = (df.where(F.col(ts).isNotNull()).select(*carry, key, ts, value)
              .withColumn(chunk, F.floor(F.col(ts) / range_len)))
    upto = Window.partitionBy(key, chunk).orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(key, chunk).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, 0)
    queries = base.withColumn("__head", fn(value).over(upto))
    tails = base.select(key, (F.col(chunk) + 1).alias(chunk), (F.col(ts) + range_len).alias("__t"),
                        fn(value).over(down).alias("__tail"))
    both = (queries.withColumn("__t", F.col(ts)).withColumn("__kind", F.lit(1))
                   .withColumn("__tail", F.lit(None).cast(tails.schema["__tail"].dataType))
                   .unionByName(tails.withColumn("__kind", F.lit(0)), allowMissingColumns=True))
    lookup = (Window.partitionBy(key, chunk).orderBy(F.col("__t").desc(), F.col("__kind"))
              .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("__prev", F.last("__tail", ignorenulls=True).over(lookup)).where(F.col("__kind") == 1)
    if agg == "max":
        total = F.greatest("__head", "__prev")
    else:
        total = F.when(F.col("__head").isNull() & F.col("__prev").isNull(), F.lit(None)).otherwise(
            F.coalesce("__head", F.lit(0)) + F.coalesce("__prev", F.lit(0)))
    return found.withColumn(out, total).select(*carry, key, ts, value, out)


def trailing_max(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                 range_ms: int = DAY_MS, row_id: str = "reading_id") -> DataFrame:
    """Per row, the maximum ``value`` of its key over ``[ts - range_ms, ts]`` (ties included)."""
    out = trailing_frame(df, key, ts, value, range_ms, "max", "max_v", [row_id])
    return out.select(row_id, key, ts, "max_v")


def cumulative_sum(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                   row_id: str = "reading_id", chunk_ms: int = HOUR_MS) -> DataFrame:
    """Per key, the running sum of ``value`` in ``(ts, row_id)`` order (a rows frame)."""
    r = (df.where(F.col(ts).isNotNull()).select(row_id, key, ts, value)
           .withColumn("__chunk", F.floor(F.col(ts) / chunk_ms)))
    r = running_sum(r, [key], "__chunk", [F.col(ts), F.col(row_id)], value, "sum_vc")
    return r.select(row_id, key, ts, "sum_vc")


def sliding_count(tokens: DataFrame, time_col: str, key: str = "token", size: str = "10 seconds",
                  slide: str = "5 seconds") -> DataFrame:
    """Occurrences per sliding window and key; a time falls in every window containing it.

    Where a window is a few whole slides long, counts are shuffled once, as one row for a key's slides in a stretch
    of time, and added up to windows there. A stream counts its windows directly.
    """
    slides, rest = divmod(pd.Timedelta(size), pd.Timedelta(slide))
    if not tokens.isStreaming and not rest and slides <= MOST_SLIDES and tokens.select(time_col).dtypes[0][1] == "timestamp":
        return _count_by_slides(tokens, time_col, key, slides, pd.Timedelta(slide).value // 1000)
    agg = tokens.groupBy(F.window(time_col, size, slide).alias("w"), key).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n")


def _count_by_slides(tokens: DataFrame, time_col: str, key: str, slides: int, slide_us: int) -> DataFrame:
    """Counts per window of ``slides`` slides. The windows that start in one block of time are counted together;
    the slides that they share with the block before are counted in both."""
    micros = F.unix_micros(time_col)
    number = ((micros - F.pmod(micros, F.lit(slide_us))) / slide_us).cast("bigint")
    rows = tokens.where(F.col(time_col).isNotNull()).select(number.alias("__slide"), key)
    place = F.pmod("__slide", F.lit(BLOCK_SLIDES))
    first = F.col("__slide") - place
    rows = rows.select("__slide", key, F.explode(F.when(place < slides - 1, F.array(first, first - BLOCK_SLIDES)).otherwise(F.array(first))).alias("__first"))
    counts = [F.count_if(F.col("__slide") - F.col("__first") == i).alias(f"__n{i}") for i in range(BLOCK_SLIDES + slides - 1)]
    blocks = rows.groupBy("__first", key).agg(*counts)
    windows = [F.struct((F.col("__first") + i).alias("at"), sum((F.col(f"__n{j}") for j in range(i + 1, i + slides)), F.col(f"__n{i}")).alias("n"))
               for i in range(BLOCK_SLIDES)]
    found = blocks.select(key, F.explode(F.array(*windows)).alias("__w")).where(F.col("__w.n") > 0)
    start = F.col("__w.at") * slide_us
    return found.select(F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + slides * slide_us).alias("window_end"),
                        key, F.col("__w.n").alias("n"))
