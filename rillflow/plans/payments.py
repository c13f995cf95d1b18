"""Payment reconciliation and control-switch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import control, payments
from rillflow.sources.tables import read_table

# Pay/receipt pairs sharing a transaction id and a 5-second tumbling window.
WINDOW_JOIN_SQL = """
WITH p AS (SELECT tx_id, line_no, CAST(floor(event_time / 5) * 5 AS BIGINT) AS w FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, line_no, CAST(floor(event_time / 5) * 5 AS BIGINT) AS w FROM receipts
      WHERE tx_id IS NOT NULL AND tx_id <> '')
SELECT p.tx_id, p.line_no AS pay_line_no, r.line_no AS receipt_line_no,
       make_timestamp(p.w * 1000000) AS window_start, make_timestamp((p.w + 5) * 1000000) AS window_end
FROM p JOIN r ON p.tx_id = r.tx_id AND p.w = r.w
"""

# Mode of the latest control at or before each reading.
CONTROL_SWITCH_SQL = """
WITH u AS (
  SELECT ts, 0 AS kind, ctl_id, NULL::BIGINT AS reading_id FROM control_signals WHERE ts IS NOT NULL
  UNION ALL
  SELECT ts, 1 AS kind, NULL::BIGINT AS ctl_id, reading_id FROM sensor_readings WHERE ts IS NOT NULL
),
g AS (
  SELECT reading_id, max(CASE WHEN kind = 0 THEN {'t': ts, 'c': ctl_id} END)
           OVER (ORDER BY ts, kind, ctl_id ROWS UNBOUNDED PRECEDING) AS gov, kind
  FROM u
)
SELECT g.reading_id,
       CASE WHEN c.value = '1' THEN '1' WHEN c.value = '0' THEN '0' ELSE 'other' END AS mode
FROM g LEFT JOIN control_signals c ON c.ts = g.gov.t AND c.ctl_id = g.gov.c
WHERE g.kind = 1
"""


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts")


def payment_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_reconcile(*_tables(spark, folder))


def payment_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_unmatched(*_tables(spark, folder))


def window_join(spark: SparkSession, folder: str) -> DataFrame:
    return payments.window_join(*_tables(spark, folder))


def control_switch(spark: SparkSession, folder: str) -> DataFrame:
    return control.control_switch(read_table(spark, folder, "sensor_readings"),
                                  read_table(spark, folder, "control_signals"))
