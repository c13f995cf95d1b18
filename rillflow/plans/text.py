"""Word-token reports over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import text
from rillflow.operators import windows
from rillflow.sources.tables import read_table

# Each document's stand-in processing time: this origin plus doc_id seconds.
DOC_TIME_ORIGIN = "2024-01-01 00:00:00"


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return text.tokenize(docs, "text", keep=["doc_id"])


def sliding_token_count(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = text.tokenize(docs, "text", keep=["doc_id"])
    origin = F.unix_seconds(F.to_timestamp(F.lit(DOC_TIME_ORIGIN + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    timed = tokens.select(F.timestamp_seconds(origin + F.col("doc_id")).alias("time"), "token")
    return windows.sliding_count(timed, "time", "token", "10 seconds", "5 seconds")
