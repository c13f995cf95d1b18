"""Ad-click reports over the landed ``ad_clicks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import ads
from rillflow.sources.tables import read_table

# Clicks per province and ad, for checking the Spark plan against an independent SQL engine.
AD_CLICK_COUNT_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY province, ad_id
"""

# Running click count after every click of a province and ad.
AD_CLICK_TRACE_SQL = """
SELECT province, ad_id, user_id, city, ts,
       row_number() OVER (PARTITION BY province, ad_id ORDER BY ts, user_id, city) AS clicks
FROM ad_clicks
"""

# Clicks per hourly window, province and ad.
AD_CLICK_HOURLY_SQL = """
SELECT make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 3600) * 3600 AS BIGINT) + 3600) * 1000000) AS window_end,
       province, ad_id, count(*) AS clicks
FROM ad_clicks GROUP BY 1, 2, province, ad_id
"""


def ad_click_count(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ad_click_count(read_table(spark, folder, "ad_clicks"))


def ad_click_trace(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ad_click_trace(read_table(spark, folder, "ad_clicks"))


def ad_click_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ad_click_hourly(read_table(spark, folder, "ad_clicks"))


# Clicks whose city contains 'City'.
CONTAINS_FILTER_SQL = "SELECT user_id, ad_id, province, city, ts FROM ad_clicks WHERE strpos(city, 'City') > 0"


def contains_filter(spark: SparkSession, folder: str) -> DataFrame:
    from rillflow.operators import filters
    return filters.contains_filter(read_table(spark, folder, "ad_clicks"), "city", "City")
