"""DuckDB statement stating what the user segment counts return."""

USER_SEGMENT_CLICKS_SQL = """
WITH c AS (
  SELECT user_id, click_category_id AS category_id, count(*) AS n
  FROM user_visit_action
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  GROUP BY ALL
), u AS (
  SELECT user_id,
         CASE WHEN age BETWEEN 0 AND 120 THEN CAST(floor(age / 10) * 10 AS INTEGER) END
           AS age_band,
         gender, lower(trim(professional)) AS professional
  FROM user_info
)
SELECT age_band, gender, professional, category_id, CAST(sum(n) AS BIGINT) AS click_count
FROM c LEFT JOIN u USING (user_id)
GROUP BY ALL
"""
