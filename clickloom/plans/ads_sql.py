"""DuckDB statements stating what the ad-click analyses return.

They run over a view ``ad_click_log`` and use the parameters of the jobs in
:mod:`clickloom.jobs` (threshold 100, top 3, the trend window and the
60 s / 10 s sliding windows).
"""

from clickloom.sources.clicks_sql import VALID_CLICKS_SQL

BLACKLIST_CTE = """, blacklist AS (
  SELECT DISTINCT user_id FROM (
    SELECT date, ad_id, user_id, count(*) AS n FROM clicks GROUP BY ALL) d
  WHERE n >= 100
), kept AS (
  SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist)
)"""

AD_USER_DAILY_CLICKS_SQL = VALID_CLICKS_SQL + """
SELECT date, ad_id, user_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

AD_BLACKLIST_SQL = VALID_CLICKS_SQL + BLACKLIST_CTE + """
SELECT user_id FROM blacklist
"""

DROP_BLACKLISTED_SQL = VALID_CLICKS_SQL + BLACKLIST_CTE + """
SELECT kafka_partition, kafka_offset, arrival_time, event_time, date, area, city, user_id, ad_id
FROM kept
"""

AD_CLICK_COUNTS_SQL = VALID_CLICKS_SQL + """
SELECT date, area, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

AD_CLICK_COUNTS_EXCLUDING_BLACKLIST_SQL = VALID_CLICKS_SQL + BLACKLIST_CTE + """
SELECT date, area, city, ad_id, count(*) AS click_count FROM kept GROUP BY ALL
"""

AD_CLICK_COUNTS_BY_AREA_SQL = VALID_CLICKS_SQL + """
SELECT date, area, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

_TOP_ADS = """
SELECT date, area, ad_id, click_count,
       CAST(row_number() OVER (PARTITION BY date, area
                               ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
FROM (SELECT date, area, ad_id, count(*) AS click_count FROM {source} GROUP BY ALL) c
QUALIFY rank <= 3
"""

TOP_ADS_PER_AREA_SQL = VALID_CLICKS_SQL + _TOP_ADS.format(source="clicks")

TOP_ADS_PER_AREA_EXCLUDING_BLACKLIST_SQL = (VALID_CLICKS_SQL + BLACKLIST_CTE
                                            + _TOP_ADS.format(source="kept"))

TOP_ADS_JSON_SQL = VALID_CLICKS_SQL + """, ranked AS (""" + _TOP_ADS.format(source="clicks") + """)
SELECT date, area,
       '[' || string_agg('{"' || CAST(ad_id AS VARCHAR) || '":' || CAST(click_count AS VARCHAR)
                         || '}', ',' ORDER BY rank) || ']' AS top_ads_json
FROM ranked GROUP BY date, area
"""

# Six hours before 2025-07-29 00:00:00 UTC in ten-minute buckets.
AD_CLICK_TREND_SQL = VALID_CLICKS_SQL + """
SELECT epoch_ms(ms - (ms % 600000 + 600000) % 600000) AS bucket_start, count(*) AS click_count
FROM clicks
WHERE ms >= epoch_ms(TIMESTAMP '2025-07-29 00:00:00') - 21600000
  AND ms < epoch_ms(TIMESTAMP '2025-07-29 00:00:00')
GROUP BY 1
"""

AD_CLICK_TREND_BY_ARRIVAL_SQL = VALID_CLICKS_SQL + """
SELECT epoch_ms(ms - (ms % 600000 + 600000) % 600000) AS bucket_start, count(*) AS click_count
FROM clicks
WHERE arrival_time >= TIMESTAMP '2025-07-28 18:00:00'
  AND arrival_time < TIMESTAMP '2025-07-29 00:00:00'
GROUP BY 1
"""

AD_CLICK_TREND_HISTORY_SQL = VALID_CLICKS_SQL + """, buckets AS (
  SELECT ms - (ms % 10000 + 10000) % 10000 AS b, count(*) AS click_count FROM clicks GROUP BY 1
)
SELECT epoch_ms(b + k * 10000) AS window_end, epoch_ms(b) AS bucket_start, click_count
FROM buckets, range(1, 7) AS r(k)
"""

CITY_AD_TRAFFIC_SQL = VALID_CLICKS_SQL + """, starts AS (
  SELECT ms - (ms % 10000 + 10000) % 10000 - k * 10000 AS s, city, ad_id
  FROM clicks, range(0, 6) AS r(k)
)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end, city, ad_id,
       count(*) AS click_count
FROM starts GROUP BY s, city, ad_id
"""

# The minute before 2025-07-28 12:00:00 UTC in ten-second buckets.
STREAM_AD_CLICK_TREND_SQL = VALID_CLICKS_SQL + """
SELECT epoch_ms(ms - (ms % 10000 + 10000) % 10000) AS bucket_start, count(*) AS click_count
FROM clicks
WHERE ms >= epoch_ms(TIMESTAMP '2025-07-28 12:00:00') - 60000
  AND ms < epoch_ms(TIMESTAMP '2025-07-28 12:00:00')
GROUP BY 1
"""

CLICK_BURSTS_SQL = VALID_CLICKS_SQL + """, cuts AS (
  SELECT user_id, ad_id, ms, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 300000, true) AS opens
  FROM clicks
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ms) AS burst FROM cuts
)
SELECT user_id, epoch_ms(min(ms)) AS start_time, epoch_ms(max(ms)) AS end_time, count(*) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 10
"""
