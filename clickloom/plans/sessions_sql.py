"""DuckDB statements stating what the session profiles return."""

from clickloom.jobs import SAMPLE_TASK
from clickloom.operators.conditions_sql import filtered_actions_sql
from clickloom.plans.sessions import DEFAULT_DURATION_EDGES, DEFAULT_STEP_EDGES
from clickloom.sources.actions_sql import CLICK_ID, utc_time_sql

WHOLE_TABLE = "SELECT * FROM user_visit_action"


def session_summary_sql(source: str) -> str:
    return f"""
WITH acts AS ({source})
SELECT session_id, min(user_id) AS user_id, count(*) AS step_count,
       min({utc_time_sql('action_time')}) AS start_time,
       max({utc_time_sql('action_time')}) AS end_time,
       CAST(epoch(max({utc_time_sql('action_time')}))
            - epoch(min({utc_time_sql('action_time')})) AS BIGINT) AS duration_s,
       coalesce(list_sort(list_distinct(list(search_keyword))), []) AS search_keywords,
       coalesce(list_sort(list_distinct(list({CLICK_ID}))), []) AS click_category_ids
FROM acts GROUP BY session_id
"""


def _edges(edges, upper_offset: int) -> str:
    rows = []
    for i, lo in enumerate(edges):
        hi = str(edges[i + 1] - upper_offset) if i + 1 < len(edges) else "NULL"
        rows.append(f"({lo}, {hi}, {edges[i + 1] if i + 1 < len(edges) else 'NULL'})")
    return ", ".join(rows)


def session_step_distribution_sql(source: str, edges=DEFAULT_STEP_EDGES) -> str:
    return f"""
WITH acts AS ({source}),
s AS (SELECT session_id, count(*) AS v FROM acts GROUP BY session_id),
b(lo, hi, nxt) AS (VALUES {_edges(list(edges), 1)})
SELECT CAST(lo AS BIGINT) AS bucket_lower, CAST(hi AS BIGINT) AS bucket_upper,
       n AS session_count, CAST(n AS DOUBLE) / (SELECT count(*) FROM s) AS share
FROM (SELECT *, (SELECT count(*) FROM s WHERE v >= lo AND (nxt IS NULL OR v < nxt)) AS n
      FROM b) counted
"""


def session_duration_distribution_sql(source: str, edges=DEFAULT_DURATION_EDGES) -> str:
    t = utc_time_sql("action_time")
    return f"""
WITH acts AS ({source}),
s AS (SELECT session_id, CAST(epoch(max({t})) - epoch(min({t})) AS BIGINT) AS v
      FROM acts GROUP BY session_id HAVING max({t}) IS NOT NULL),
b(lo, hi, nxt) AS (VALUES {_edges(list(edges), 0)})
SELECT CAST(lo AS BIGINT) AS bucket_lower_s, CAST(hi AS BIGINT) AS bucket_upper_s,
       n AS session_count, CAST(n AS DOUBLE) / (SELECT count(*) FROM s) AS share
FROM (SELECT *, (SELECT count(*) FROM s WHERE v >= lo AND (nxt IS NULL OR v < nxt)) AS n
      FROM b) counted
"""


SESSION_SUMMARY_SQL = session_summary_sql(WHOLE_TABLE)
SESSION_STEP_DISTRIBUTION_SQL = session_step_distribution_sql(WHOLE_TABLE)
SESSION_DURATION_DISTRIBUTION_SQL = session_duration_distribution_sql(WHOLE_TABLE)

_TASK_ROWS = filtered_actions_sql(SAMPLE_TASK)
SESSION_STEP_DISTRIBUTION_FILTERED_SQL = session_step_distribution_sql(_TASK_ROWS)
SESSION_DURATION_DISTRIBUTION_FILTERED_SQL = session_duration_distribution_sql(_TASK_ROWS)
