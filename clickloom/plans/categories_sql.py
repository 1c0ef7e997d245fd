"""DuckDB statements stating what the category rankings return.

Each template takes ``source``, a SELECT of raw action rows (the whole
table, or the rows a task keeps), and uses the job parameters: top 10
categories and top 10 sessions per category.
"""

from clickloom.jobs import SAMPLE_TASK
from clickloom.operators.conditions_sql import filtered_actions_sql
from clickloom.sources.actions_sql import CLICK_ID, ids_sql

WHOLE_TABLE = "SELECT * FROM user_visit_action"


def _counts(source: str, keys: str) -> str:
    k = keys + ", " if keys else ""
    return f"""
acts AS ({source}),
a AS (
  SELECT *, {CLICK_ID} AS click, {ids_sql('order_category_ids')} AS o,
         {ids_sql('pay_category_ids')} AS p
  FROM acts
), e AS (
  SELECT {k}click AS category_id, 0 AS kind FROM a WHERE click IS NOT NULL
  UNION ALL
  SELECT {k}unnest(o) AS category_id, 1 AS kind FROM a WHERE click IS NULL AND len(o) > 0
  UNION ALL
  SELECT {k}unnest(p) AS category_id, 2 AS kind FROM a
  WHERE click IS NULL AND coalesce(len(o), 0) = 0 AND len(p) > 0
), counts AS (
  SELECT {k}category_id,
         count(*) FILTER (WHERE kind = 0) AS click_count,
         count(*) FILTER (WHERE kind = 1) AS order_count,
         count(*) FILTER (WHERE kind = 2) AS pay_count
  FROM e GROUP BY ALL
)"""


_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"


def top_categories_sql(source: str, n: int = 10) -> str:
    return "WITH " + _counts(source, "") + f"""
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank
FROM counts QUALIFY rank <= {n}
"""


def top_categories_per_day_sql(source: str, n: int = 10) -> str:
    return "WITH " + _counts(source, "date") + f"""
SELECT CAST(date AS DATE) AS date, category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (PARTITION BY date ORDER BY {_ORDER}) AS INTEGER) AS rank
FROM counts QUALIFY rank <= {n}
"""


def top_sessions_per_category_sql(source: str, n_categories: int = 10,
                                  n_sessions: int = 10) -> str:
    return "WITH " + _counts(source, "") + f""",
top AS (
  SELECT category_id FROM counts
  QUALIFY row_number() OVER (ORDER BY {_ORDER}) <= {n_categories}
), sc AS (
  SELECT click AS category_id, session_id, count(*) AS click_count
  FROM a WHERE click IN (SELECT category_id FROM top) GROUP BY ALL
)
SELECT category_id, session_id, click_count,
       CAST(row_number() OVER (PARTITION BY category_id
                               ORDER BY click_count DESC, session_id) AS INTEGER) AS rank
FROM sc QUALIFY rank <= {n_sessions}
"""


def top_sessions_per_category_per_day_sql(source: str, n_categories: int = 10,
                                          n_sessions: int = 10) -> str:
    return "WITH " + _counts(source, "date") + f""",
top AS (
  SELECT date, category_id FROM counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY {_ORDER}) <= {n_categories}
), sc AS (
  SELECT date, click AS category_id, session_id, count(*) AS click_count
  FROM a WHERE (date, click) IN (SELECT (date, category_id) FROM top) GROUP BY ALL
)
SELECT CAST(date AS DATE) AS date, category_id, session_id, click_count,
       CAST(row_number() OVER (PARTITION BY date, category_id
                               ORDER BY click_count DESC, session_id) AS INTEGER) AS rank
FROM sc QUALIFY rank <= {n_sessions}
"""


def category_funnel_sql(source: str, per_day: bool = False) -> str:
    k = "date, " if per_day else ""
    day = "CAST(date AS DATE) AS date, " if per_day else ""
    return "WITH " + _counts(source, k + "session_id") + f""",
f AS (
  SELECT {k}category_id, session_id, bool_or(kind = 0) AS c, bool_or(kind = 1) AS o,
         bool_or(kind = 2) AS p
  FROM e GROUP BY ALL
)
SELECT {day}category_id,
       count(*) FILTER (WHERE c) AS click_sessions,
       count(*) FILTER (WHERE o) AS order_sessions,
       count(*) FILTER (WHERE p) AS pay_sessions,
       CASE WHEN count(*) FILTER (WHERE c) > 0 THEN
         CAST(count(*) FILTER (WHERE c AND o) AS DOUBLE) / count(*) FILTER (WHERE c) END
         AS click_to_order_rate,
       CASE WHEN count(*) FILTER (WHERE o) > 0 THEN
         CAST(count(*) FILTER (WHERE o AND p) AS DOUBLE) / count(*) FILTER (WHERE o) END
         AS order_to_pay_rate
FROM f GROUP BY {k}category_id
"""


TOP_CATEGORIES_SQL = top_categories_sql(WHOLE_TABLE)
CATEGORY_FUNNEL_SQL = category_funnel_sql(WHOLE_TABLE)
CATEGORY_FUNNEL_PER_DAY_SQL = category_funnel_sql(WHOLE_TABLE, per_day=True)
TOP_CATEGORIES_PER_DAY_SQL = top_categories_per_day_sql(WHOLE_TABLE)
TOP_SESSIONS_PER_CATEGORY_SQL = top_sessions_per_category_sql(WHOLE_TABLE)
TOP_SESSIONS_PER_CATEGORY_PER_DAY_SQL = top_sessions_per_category_per_day_sql(WHOLE_TABLE)

_TASK_ROWS = filtered_actions_sql(SAMPLE_TASK)
TOP_CATEGORIES_FILTERED_SQL = top_categories_sql(_TASK_ROWS)
TOP_CATEGORIES_PER_DAY_FILTERED_SQL = top_categories_per_day_sql(_TASK_ROWS)
TOP_SESSIONS_PER_CATEGORY_FILTERED_SQL = top_sessions_per_category_sql(_TASK_ROWS)
FILTER_ACTIONS_BY_CONDITIONS_SQL = _TASK_ROWS
