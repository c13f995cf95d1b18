"""Reading the shop's landed tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a folder. Reads are lazy, so the
projections and filters of the operators reach the Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.session import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table; the session's file-split settings decide its partitions."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of one landed table, with the schema taken from the data already there.

    The table may be a single file or a folder of files; new files matching the name are picked up
    as they land.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class turns the name into a pattern, which the file stream source lists
    # whether the table is one file or a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
