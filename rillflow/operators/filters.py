"""Stateless row filters and projections; they work on batch and streaming DataFrames alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_project(df: DataFrame, column: str, value, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (null never matches), with ``columns`` kept.

    The equality reaches the Parquet scan as a pushed filter and the projection prunes the read.
    """
    return df.where(F.col(column) == F.lit(value)).select(*columns)


def contains_filter(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose text ``column`` contains ``needle`` (case-sensitive); repeats are kept."""
    return df.where(F.col(column).contains(needle))


def unique_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` for tables whose rows with equal keys are exact copies (replays).

    On a batch this is a ``distinct`` over the (already narrowed) columns: a hash aggregation with
    map-side pre-aggregation and no sort. On a stream it is Spark's keyed streaming de-duplication.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    return df.distinct()


def parsed_once(df: DataFrame) -> DataFrame:
    """Returns ``df`` with its columns produced by a generator, so that filters written later on
    derived columns are evaluated on the computed values instead of being pushed below the
    projection, where each filter would re-run the (expensive) parsing that derives them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
