"""DuckDB statement stating which products are ordered together."""

from clickloom.sources.actions_sql import CLICK_ID, ids_sql

PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH baskets AS (
  SELECT row_number() OVER () AS id, list_distinct({ids_sql('order_product_ids')}) AS products
  FROM user_visit_action WHERE ({CLICK_ID}) IS NULL AND len({ids_sql('order_product_ids')}) > 0
), items AS (SELECT id, unnest(products) AS product FROM baskets),
singles AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS basket_count
  FROM items a JOIN items b ON a.id = b.id AND a.product < b.product GROUP BY ALL
), total AS (SELECT count(*) AS baskets FROM baskets)
SELECT product_a, product_b, basket_count, basket_count / baskets AS support,
       basket_count / a.n AS confidence_ab, basket_count / b.n AS confidence_ba,
       (basket_count / a.n) / (b.n / baskets) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b, total
"""
