"""DuckDB statement stating what the regional product ranking returns."""

TOP_PRODUCTS_PER_AREA_SQL = """
WITH c AS (
  SELECT a.date, ci.area, a.click_product_id AS product_id, count(*) AS click_count
  FROM user_visit_action a JOIN city_info ci ON a.city_id = ci.city_id
  WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> -1
  GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, area
                                    ORDER BY click_count DESC, product_id) AS INTEGER) AS rank
  FROM c QUALIFY rank <= 3
)
SELECT CAST(r.date AS DATE) AS date, r.area, r.product_id, r.click_count, r.rank,
       p.product_name, p.extend_info
FROM r LEFT JOIN product_info p ON r.product_id = p.product_id
"""

AREA_CATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT ci.area, a.click_category_id AS category_id, count(*) AS click_count
  FROM user_visit_action a JOIN city_info ci ON a.city_id = ci.city_id
  WHERE a.click_category_id IS NOT NULL AND a.click_category_id <> -1
  GROUP BY ALL
)
SELECT area, category_id, click_count,
       CAST(click_count AS DOUBLE) / sum(click_count) OVER (PARTITION BY category_id)
         AS click_share
FROM c
"""
