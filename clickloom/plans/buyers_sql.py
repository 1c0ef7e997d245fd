"""DuckDB statements stating what the buyer analyses return."""

from clickloom.sources.actions_sql import CLICK_ID, ids_sql, utc_time_sql

UNPAID_ORDERS_SQL = f"""
WITH bought AS (
  SELECT user_id, {utc_time_sql('action_time')} AS time, list_distinct({ids_sql('order_product_ids')}) AS ordered,
         list_distinct({ids_sql('pay_product_ids')}) AS paid
  FROM user_visit_action WHERE ({CLICK_ID}) IS NULL AND {utc_time_sql('action_time')} IS NOT NULL
), orders AS (SELECT user_id, time, unnest(ordered) AS product_id FROM bought),
payments AS (SELECT user_id, time, unnest(paid) AS product_id FROM bought WHERE coalesce(len(ordered), 0) = 0)
SELECT user_id, product_id, any_value(product_name) AS product_name, count(*) AS order_count,
       min(time) AS first_order_time, max(time) AS last_order_time
FROM orders o LEFT JOIN product_info USING (product_id)
WHERE NOT EXISTS (SELECT 1 FROM payments p
                  WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.time >= o.time)
GROUP BY user_id, product_id
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH buyers AS (
  SELECT user_id, CAST(max(try_strptime(date, '%Y-%m-%d')) AS DATE) AS last_pay_date, count(*) AS pay_count,
         CAST(sum(coalesce(len({ids_sql('pay_product_ids')}), 0)) AS BIGINT) AS item_count
  FROM user_visit_action
  WHERE ({CLICK_ID}) IS NULL AND coalesce(len({ids_sql('order_category_ids')}), 0) = 0
    AND len({ids_sql('pay_category_ids')}) > 0 AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, last_pay_date, pay_count, item_count,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_pay_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // count(*) OVER () AS INTEGER) AS volume_score
FROM buyers
"""
