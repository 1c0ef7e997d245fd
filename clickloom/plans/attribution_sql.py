"""DuckDB statements stating what the attribution analyses return.  They pair
every action with all earlier marks, the simplest correct statement."""

from clickloom.sources.actions_sql import CLICK_ID, ids_sql, utc_time_sql
from clickloom.sources.clicks_sql import VALID_CLICKS_SQL

_TIMED = f"""timed AS (
  SELECT user_id, session_id, search_keyword, epoch_ms({utc_time_sql('action_time')}) AS moment,
         CASE WHEN ({CLICK_ID}) IS NOT NULL THEN 'click'
              WHEN len({ids_sql('order_category_ids')}) > 0 THEN 'order'
              WHEN len({ids_sql('pay_category_ids')}) > 0 THEN 'pay'
              WHEN trim(search_keyword, ' ') <> '' THEN 'search' END AS kind
  FROM user_visit_action WHERE {utc_time_sql('action_time')} IS NOT NULL
)"""

AD_PAYMENT_ATTRIBUTION_SQL = VALID_CLICKS_SQL + ", " + _TIMED + """,
payments AS (
  SELECT user_id, moment, row_number() OVER () AS id FROM timed WHERE kind = 'pay'
), credited AS (
  SELECT p.id, any_value(p.user_id) AS user_id, arg_min(c.ad_id, (-c.ms, c.ad_id)) AS ad_id
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.ms BETWEEN p.moment - 86400000 AND p.moment
  GROUP BY p.id
), paid AS (
  SELECT ad_id, count(*) AS payment_count, count(DISTINCT user_id) AS payer_count FROM credited GROUP BY ad_id
), clicked AS (
  SELECT ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count FROM clicks GROUP BY ad_id
)
SELECT ad_id, click_count, user_count, coalesce(payment_count, 0) AS payment_count,
       coalesce(payer_count, 0) AS payer_count, coalesce(payment_count, 0) / click_count AS payment_rate
FROM clicked LEFT JOIN paid USING (ad_id)
"""

SEARCH_KEYWORD_RESULTS_SQL = "WITH " + _TIMED + """,
searches AS (
  SELECT session_id, moment, regexp_replace(trim(lower(nfc_normalize(search_keyword)), ' '), ' +', ' ', 'g') AS keyword
  FROM timed WHERE kind = 'search'
), latest AS (
  SELECT t.session_id, t.kind, (SELECT max(s.moment) FROM searches s
                                WHERE s.session_id = t.session_id AND s.moment <= t.moment) AS moment
  FROM timed t WHERE t.kind IN ('click', 'order', 'pay')
), credited AS (
  SELECT keyword, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM latest JOIN (SELECT DISTINCT * FROM searches) s USING (session_id, moment) GROUP BY keyword
)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       coalesce(any_value(click_count), 0) AS click_count, coalesce(any_value(order_count), 0) AS order_count,
       coalesce(any_value(pay_count), 0) AS pay_count
FROM searches LEFT JOIN credited USING (keyword) GROUP BY keyword
"""
