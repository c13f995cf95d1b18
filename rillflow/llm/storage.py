"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a new Parquet table under the session's shared folder and reads it back, so
    that later steps don't repeat its work and survive the loss of an executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
