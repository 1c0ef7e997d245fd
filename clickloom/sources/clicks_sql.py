"""DuckDB statements stating what the click parsing returns.

They run over a view ``ad_click_log`` and serve as independent checks of
:mod:`clickloom.sources.clicks`.  ``VALID_CLICKS_SQL`` is a WITH clause that
ends in a relation ``clicks`` of valid, de-duplicated clicks (plus ``ms``,
the event time in epoch milliseconds); the ad analyses build on it.
"""

RECORDS_WITH_FIELDS_SQL = """
records AS (
  SELECT kafka_partition, kafka_offset,
         any_value(arrival_time) AS arrival_time, any_value(line) AS line
  FROM ad_click_log
  GROUP BY kafka_partition, kafka_offset
), fielded AS (
  SELECT *, string_split(line, ' ') AS f FROM records
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') 
              AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
              THEN TRY_CAST(f[1] AS BIGINT) END AS ms,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS aid,
         coalesce(len(f) >= 5 AND ms IS NOT NULL AND uid IS NOT NULL AND aid IS NOT NULL,
                  false) AS valid
  FROM fielded
)"""

VALID_CLICKS_SQL = "WITH " + RECORDS_WITH_FIELDS_SQL + """, clicks AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', arrival_time) AS arrival_time,
         epoch_ms(ms) AS event_time, CAST(epoch_ms(ms) AS DATE) AS date,
         f[2] AS area, f[3] AS city, uid AS user_id, aid AS ad_id, ms
  FROM typed WHERE valid
)"""

PARSE_AD_CLICKS_SQL = VALID_CLICKS_SQL + """
SELECT kafka_partition, kafka_offset, arrival_time, event_time, date, area, city, user_id, ad_id
FROM clicks
"""

AD_CLICK_REJECTS_SQL = "WITH " + RECORDS_WITH_FIELDS_SQL + """
SELECT kafka_partition, kafka_offset, timezone('UTC', arrival_time) AS arrival_time, line
FROM typed WHERE NOT valid
"""

ENCODE_AD_CLICKS_SQL = VALID_CLICKS_SQL + """
SELECT kafka_partition, kafka_offset,
       concat_ws(' ', CAST(ms AS VARCHAR), area, city, CAST(user_id AS VARCHAR),
                 CAST(ad_id AS VARCHAR)) AS line
FROM clicks
"""

AD_CLICK_REJECTS_BY_KIND_SQL = "WITH " + RECORDS_WITH_FIELDS_SQL + """
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date,
       CASE WHEN line = '' THEN 'empty'
            WHEN len(f) < 5 THEN 'short'
            WHEN ms IS NULL THEN 'bad_time'
            WHEN uid IS NULL THEN 'bad_user'
            ELSE 'bad_ad' END AS kind,
       count(*) AS record_count
FROM typed WHERE NOT valid
GROUP BY ALL
"""
