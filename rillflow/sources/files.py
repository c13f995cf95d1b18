"""Delimited text input and day-bucketed text output.

Text sinks write one folder per day (``dt=yyyy-MM-dd``). Spark's file sink names its own files and,
on a stream, commits them through its metadata log, so files are exactly-once across restarts.
Rolling is approximated with Spark's knobs: ``maxRecordsPerFile`` from a target file size and an
expected line size, and a processing-time trigger for the age and idle limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLL_BYTES = 128 * 1024 * 1024
ROLL_SECONDS = 60


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   fail_fast: bool = True) -> DataFrame:
    """Headerless delimited lines as typed rows.

    With ``fail_fast`` a field that does not parse as its column's type fails the whole read; an
    empty field reads as null.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE").csv(path))


def stream_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """The same read as a stream over files landing in ``path``."""
    return (spark.readStream.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "FAILFAST").csv(path))


def records_per_file(roll_bytes: int = ROLL_BYTES, line_bytes: int = 256) -> int:
    return max(1, roll_bytes // max(1, line_bytes))


def one_line(text: Column) -> Column:
    """Text with backslashes and line breaks escaped, so that it stays one line of a file."""
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def from_one_line(text: Column) -> Column:
    """Undoes :func:`one_line`."""
    pieces = F.split(text, r"\\\\", -1)  # at escaped backslashes
    plain = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(plain, "\\")


def write_day_buckets(df: DataFrame, path: str, dt: str = "dt", line: str = "line",
                      roll_bytes: int = ROLL_BYTES, line_bytes: int = 256) -> None:
    """Appends the ``line`` column as text into one folder per ``dt`` value.

    A load is committed as a whole (Spark's commit protocol), so a failed load leaves nothing; the
    streaming form (:func:`stream_day_buckets`) adds exactly-once delivery across restarts.
    """
    (df.select(one_line(F.col(line)).alias("value"), F.col(dt).alias("dt"))
       .write.mode("append").partitionBy("dt")
       .option("maxRecordsPerFile", records_per_file(roll_bytes, line_bytes)).text(path))


def stream_day_buckets(df: DataFrame, path: str, checkpoint: str, dt: str = "dt", line: str = "line",
                       roll_bytes: int = ROLL_BYTES, line_bytes: int = 256, roll_seconds: int = ROLL_SECONDS,
                       available_now: bool = False, every: str | None = None):
    """Streams ``line`` text into day folders; a new set of files is started every ``roll_seconds``, or at
    the interval ``every``."""
    writer = (df.select(one_line(F.col(line)).alias("value"), F.col(dt).alias("dt")).writeStream
                .format("text").option("path", path).option("checkpointLocation", checkpoint)
                .option("maxRecordsPerFile", records_per_file(roll_bytes, line_bytes))
                .partitionBy("dt").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=every or f"{roll_seconds} seconds")
    return writer.start()


def read_day_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by the day-bucket sinks, with ``dt`` as text from the folder name."""
    df = spark.read.text(path)
    return df.select(F.col("dt").cast("string").alias("dt"), from_one_line(F.col("value")).alias("line"))


def read_json_documents(spark: SparkSession, path: str, schema: str | None = None,
                        multi_line: bool = True) -> DataFrame:
    """JSON messages stored as files: one (possibly pretty-printed) document per file with
    ``multi_line``, or one document per line without it. A malformed document lands in
    ``_corrupt_record`` instead of failing the read."""
    reader = spark.read.option("multiLine", multi_line).option("mode", "PERMISSIVE") \
                  .option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
