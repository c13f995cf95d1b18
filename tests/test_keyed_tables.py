import os
import random

from pyspark.sql import functions as F

from rillflow.plans import cdc, sensors, streams
from rillflow.session import work_dir
from rillflow.sources.tables import read_table


def _land(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_wide_orders_follow_changes_in_any_order(spark, odd, tmp_path):
    changes = read_table(spark, odd, "db_changes").withColumn("__piece", F.abs(F.hash("binlog_pos", "row_in_event")) % 10).persist()
    out = work_dir(spark, "wide-pieces")
    for piece in range(10):
        _land(changes.where(F.col("__piece") == piece).drop("__piece"), str(tmp_path), "db_changes")
        if piece in (3, 9):  # a restart between the two runs
            got = streams.order_wide_upsert(spark, str(tmp_path), out, max_files=1)
            assert {tuple(r) for r in got.collect()} == {tuple(r) for r in cdc.paid_order_wide(spark, str(tmp_path)).collect()}


def test_late_readings_join_sessions(spark, tmp_path):
    schema, out = "reading_id BIGINT, id STRING, ts BIGINT, vc INT", work_dir(spark, "sessions-test")
    minute = 60_000
    steps = [[(1, "a", 0, 1), (2, "b", 9_000, 2)],                                              # two sessions
             [(3, "a", 4_500, None)],                                                           # joins them
             [(4, "a", minute - 1_000, 4), (5, "b", minute + 4_000, 5), (6, "b", None, 9)],     # one session over the edge of a minute
             [(7, "c", minute + 9_001, None), (8, "c", 0, 10), (9, "c", -3_000, 1)]]            # one millisecond too late; before the first one
    for rows in steps:
        _land(spark.createDataFrame(rows, schema), str(tmp_path), "sensor_readings")
        got = sorted(tuple(r) for r in streams.session_sum_stream(spark, str(tmp_path), out).collect())
        assert got == sorted(tuple(r) for r in sensors.session_sum(spark, str(tmp_path)).collect())
    assert [r[2] for r in got] == [14, 9, None]
