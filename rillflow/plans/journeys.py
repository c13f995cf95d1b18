"""Device journeys over the app logs and tracking events: visits, the purchase path, campaign credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import journeys
from rillflow.plans.applog import PARSED_SQL
from rillflow.plans.tracking import CAMPAIGN_CODE_SPLIT_SQL, EVENTS_SQL, prop_sql, scrub_sql
from rillflow.sources.tables import read_table

_VIEWS_SQL = PARSED_SQL + """,
u AS (SELECT mid, page_id, ts, (ts, shard, log_offset) AS pos, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt
      FROM p WHERE coalesce(start_keys, 0) = 0 AND mid IS NOT NULL AND ts IS NOT NULL)
"""

# Page views per device, cut where more than 30 minutes pass between two views.
DEVICE_VISITS_SQL = _VIEWS_SQL + """,
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY pos) AS pause FROM u),
v AS (SELECT *, count(*) FILTER (WHERE pause > 1800000) OVER (PARTITION BY mid ORDER BY pos) AS visit FROM g)
SELECT mid, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS views,
       arg_min_null(page_id, pos) AS entry_page, arg_max_null(page_id, pos) AS exit_page
FROM v GROUP BY mid, visit
"""

# Devices per day that reach each page of the purchase path in order.
PAGE_FUNNEL_DAILY_SQL = _VIEWS_SQL + """,
s1 AS (SELECT mid, dt, min(pos) AS a FROM u WHERE page_id = 'home' GROUP BY mid, dt)""" + "".join(f""",
s{step} AS (SELECT u.mid, u.dt, min(u.pos) AS a FROM u JOIN s{step - 1} s ON u.mid = s.mid AND u.dt = s.dt AND u.pos > s.a
       WHERE page_id = '{page}' GROUP BY u.mid, u.dt)""" for step, page in enumerate(journeys.PURCHASE_PATH[1:], 2)) + """,
r AS (""" + " UNION ALL ".join(
    f"SELECT dt, {step} AS step, '{page}' AS page_id, (SELECT count(*) FROM s{step} WHERE s{step}.dt = d.dt) AS devices "
    "FROM (SELECT DISTINCT dt FROM u) d" for step, page in enumerate(journeys.PURCHASE_PATH, 1)) + """)
SELECT dt, step, page_id, devices FROM r
"""

# Payments with the last campaign of their device in the seven days before.
CAMPAIGN_ATTRIBUTION_SQL = EVENTS_SQL + f""",
c AS ({CAMPAIGN_CODE_SPLIT_SQL}),
x AS (SELECT e.recv_id, e.idx, e.time, {prop_sql('$device_id')} AS device_id, {scrub_sql('event')} AS event_clean,
             c.bd_channel, c.bd_activity, (e.time, e.recv_id, e.idx) AS pos
      FROM e JOIN c ON c.recv_id = e.recv_id AND c.idx = e.idx),
t AS (SELECT *, max(CASE WHEN bd_channel <> '' THEN (time, recv_id, idx, bd_channel, bd_activity) END)
                OVER (PARTITION BY device_id ORDER BY pos) AS touch
      FROM x WHERE device_id <> ''),
k AS (SELECT *, touch IS NOT NULL AND touch[1] >= time - 7 * 86400000 AS credited FROM t WHERE event_clean = 'pay_success')
SELECT recv_id, idx, device_id, time, CASE WHEN credited THEN touch[1] END AS touch_time,
       CASE WHEN credited THEN touch[4] ELSE '' END AS bd_channel, CASE WHEN credited THEN touch[5] ELSE '' END AS bd_activity
FROM k
"""


def device_visits(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.device_visits(read_table(spark, folder, "app_log_lines"))


def page_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.page_funnel_daily(read_table(spark, folder, "app_log_lines"))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.campaign_attribution(read_table(spark, folder, "tracking_envelopes"))


# Products shown, and those opened within a day of the last time they were shown on the device.
DISPLAY_CLICK_THROUGH_JOB_SQL = PARSED_SQL + """,
u AS (SELECT mid, ts, page_id, value, (ts, shard, log_offset) AS place FROM p
      WHERE coalesce(start_keys, 0) = 0 AND mid IS NOT NULL AND ts IS NOT NULL),
e AS (SELECT mid, ts, place, i AS pos, json_extract(value, '$.displays[' || i || ']') AS d
      FROM u, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(value, '$.displays') = 'ARRAY' THEN json_array_length(value, '$.displays') ELSE 0 END AS BIGINT))) AS i)),
s AS (SELECT mid, ts, place, pos, json_extract_string(d, '$.item') AS item, json_extract_string(d, '$.display_type') AS display_type,
             TRY_CAST(json_extract_string(d, '$.pos_id') AS INTEGER) AS pos_id
      FROM e WHERE json_extract_string(d, '$.item_type') = 'sku_id' AND json_extract_string(d, '$.item') IS NOT NULL),
c AS (SELECT DISTINCT o.mid, max((s.place, s.pos)) AS shown
      FROM (SELECT mid, ts, place, json_extract_string(value, '$.page.item') AS item FROM u WHERE page_id = 'good_detail') o
      JOIN s ON s.mid = o.mid AND s.item = o.item AND s.place < o.place
      GROUP BY o.mid, o.place, o.ts, o.item HAVING max(s.ts) >= o.ts - 86400000)
SELECT strftime(make_timestamp(s.ts * 1000), '%Y-%m-%d') AS dt, display_type, pos_id, count(*) AS impressions, count(c.mid) AS opened
FROM s LEFT JOIN c ON c.mid = s.mid AND c.shown = (s.place, s.pos)
GROUP BY ALL
"""


def display_click_through_job(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.display_click_through(read_table(spark, folder, "app_log_lines"))
