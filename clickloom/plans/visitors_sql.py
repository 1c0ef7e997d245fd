"""DuckDB statements stating what the visitor analyses return."""

_DATED = """WITH dated AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, user_id, session_id
  FROM user_visit_action WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
)"""

USER_RETENTION_PER_WEEK_SQL = _DATED + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM dated),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

SITE_TRAFFIC_PER_DAY_SQL = _DATED + """,
days AS (SELECT day, count(*) AS page_views, count(DISTINCT session_id) AS session_count FROM dated GROUP BY day),
firsts AS (SELECT first AS day, count(*) AS n FROM (SELECT min(day) AS first FROM dated GROUP BY user_id) GROUP BY day)
SELECT day AS date, page_views, session_count, coalesce(n, 0) AS new_users,
       (SELECT count(DISTINCT user_id) FROM dated d WHERE d.day = days.day) AS active_users_1d,
       (SELECT count(DISTINCT user_id) FROM dated d WHERE d.day BETWEEN days.day - 6 AND days.day) AS active_users_7d,
       (SELECT count(DISTINCT user_id) FROM dated d WHERE d.day BETWEEN days.day - 29 AND days.day) AS active_users_30d
FROM days LEFT JOIN firsts USING (day)
"""
