"""DuckDB statements stating what the page flow analyses return.

They use the plain ``lead`` over whole sessions, the simplest correct
statement of adjacency, to check the bucketed plan of
:mod:`clickloom.operators.hops`.
"""

from clickloom.jobs import SAMPLE_TASK
from clickloom.operators.conditions_sql import filtered_actions_sql
from clickloom.sources.actions_sql import CLICK_ID, ids_sql, utc_time_sql

WHOLE_TABLE = "SELECT * FROM user_visit_action"


def _hops(source: str) -> str:
    return f"""
acts AS ({source}),
t AS (SELECT session_id, page_id, {utc_time_sql('action_time')} AS ts FROM acts),
h AS (
  SELECT page_id, ts,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page,
         lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_ts
  FROM t WHERE ts IS NOT NULL
), jumps AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*) AS jump_count
  FROM h WHERE next_page IS NOT NULL GROUP BY ALL
), views AS (
  SELECT page_id AS from_page, count(*) AS page_views FROM acts GROUP BY ALL
)"""


def page_transition_matrix_sql(source: str) -> str:
    return "WITH " + _hops(source) + """
SELECT from_page, to_page, jump_count, page_views,
       CAST(jump_count AS DOUBLE) / page_views AS rate
FROM jumps JOIN views USING (from_page)
"""


def page_conversion_sql(source: str, flow=(1, 2, 3, 4, 5, 6, 7)) -> str:
    pairs = sorted({(int(a), int(b)) for a, b in zip(flow, flow[1:])})
    values = ", ".join(f"({a}, {b})" for a, b in pairs)
    return "WITH " + _hops(source) + f""",
steps(from_page, to_page) AS (VALUES {values})
SELECT from_page, to_page, jump_count, page_views,
       CAST(jump_count AS DOUBLE) / page_views AS rate
FROM jumps JOIN steps USING (from_page, to_page) JOIN views USING (from_page)
"""


def page_dwell_time_sql(source: str) -> str:
    return "WITH " + _hops(source) + """
SELECT page_id,
       CAST(sum(epoch_ms(next_ts) - epoch_ms(ts)) // count(*) AS BIGINT) AS avg_dwell_ms,
       count(*) AS dwell_count
FROM h WHERE next_ts IS NOT NULL GROUP BY page_id
"""


def session_path_top_sql(source: str, n: int = 10) -> str:
    return f"""
WITH acts AS ({source}),
t AS (SELECT session_id, page_id, {utc_time_sql('action_time')} AS ts FROM acts),
h AS (
  SELECT page_id AS a,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS b,
         lead(page_id, 2) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS c
  FROM t WHERE ts IS NOT NULL
), p AS (
  SELECT a AS first_page, b AS second_page, c AS third_page, count(*) AS path_count
  FROM h WHERE c IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY path_count DESC, first_page, second_page,
                                             third_page) AS INTEGER) AS rank
FROM p QUALIFY rank <= {n}
"""


PAGE_TRANSITION_MATRIX_SQL = page_transition_matrix_sql(WHOLE_TABLE)
SESSION_PATH_TOP_SQL = session_path_top_sql(WHOLE_TABLE)
PAGE_CONVERSION_SQL = page_conversion_sql(WHOLE_TABLE)
PAGE_DWELL_TIME_SQL = page_dwell_time_sql(WHOLE_TABLE)

_TASK_ROWS = filtered_actions_sql(SAMPLE_TASK)
PAGE_CONVERSION_FILTERED_SQL = page_conversion_sql(_TASK_ROWS, SAMPLE_TASK.target_page_flow)
PAGE_DWELL_TIME_FILTERED_SQL = page_dwell_time_sql(_TASK_ROWS)


def session_path_top_per_flow_sql(source: str, flow=(1, 2, 3, 4, 5, 6, 7)) -> str:
    following = ", ".join(f"lead(page_id, {i}) OVER w" for i in range(1, len(flow)))
    cases = " ".join(f"WHEN pages[{i + 1}] IS NULL OR pages[{i + 1}] <> {page} THEN {i}"
                     for i, page in enumerate(flow))
    return f"""
WITH acts AS ({source}),
t AS (SELECT session_id, page_id, {utc_time_sql('action_time')} AS ts FROM acts),
h AS (
  SELECT page_id, [page_id, {following}] AS pages FROM t WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
), m AS (
  SELECT pages, CASE {cases} ELSE {len(flow)} END AS matched FROM h WHERE page_id = {flow[0]}
), p AS (
  SELECT list_filter(pages[:matched + 1], lambda x: x IS NOT NULL) AS path, matched FROM m
)
SELECT path, CAST(matched AS INTEGER) AS matched_steps, count(*) AS path_count,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank
FROM p GROUP BY path, matched
"""


SESSION_PATH_TOP_PER_FLOW_SQL = session_path_top_per_flow_sql(WHOLE_TABLE)

LANDING_AND_EXIT_PAGES_SQL = f"""
WITH t AS (
  SELECT session_id, page_id, {utc_time_sql('action_time')} AS ts,
         ({CLICK_ID}) IS NULL AND coalesce(len({ids_sql('order_category_ids')}), 0) = 0
           AND coalesce(len({ids_sql('pay_category_ids')}), 0) > 0 AS pays
  FROM user_visit_action
), cuts AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens
  FROM t WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY session_id ORDER BY ts) AS visit FROM cuts
), visits AS (
  SELECT arg_min(page_id, (ts, page_id)) AS entry, arg_max(page_id, (ts, page_id)) AS exit,
         count(DISTINCT page_id) = 1 AS bounces, bool_or(pays) AS pays
  FROM numbered GROUP BY session_id, visit
), shown AS (
  SELECT page_id, count(*) AS n FROM (SELECT DISTINCT session_id, visit, page_id FROM numbered) GROUP BY page_id
), entries AS (
  SELECT entry AS page_id, count(*) AS n, avg(CAST(bounces AS INTEGER)) AS bounce_rate,
         avg(CAST(pays AS INTEGER)) AS pay_rate FROM visits GROUP BY entry
), exits AS (SELECT exit AS page_id, count(*) AS n FROM visits GROUP BY exit)
SELECT page_id, shown.n AS visit_count, coalesce(entries.n, 0) AS entry_count, coalesce(exits.n, 0) AS exit_count,
       coalesce(exits.n, 0) / shown.n AS exit_rate, bounce_rate, pay_rate
FROM shown LEFT JOIN entries USING (page_id) LEFT JOIN exits USING (page_id)
"""
