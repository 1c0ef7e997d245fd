"""DuckDB statement stating what the offline report of a task returns."""

from clickloom.jobs import REPORT_TASK, REPORT_TASK_ID
from clickloom.operators.conditions import TaskConditions
from clickloom.operators.conditions_sql import filtered_actions_sql
from clickloom.plans import categories_sql, pages_sql


def offline_report_sql(task: TaskConditions, task_id: str) -> str:
    rows = filtered_actions_sql(task)
    parts = [
        ("category_top10", "category_id", measure, categories_sql.top_categories_sql(rows))
        for measure in ("click_count", "order_count", "pay_count")
    ] + [
        ("category_top10_session_count", "category_id || '-' || session_id", "click_count",
         categories_sql.top_sessions_per_category_sql(rows)),
        ("page_conversion", "from_page || '-' || to_page", "rate",
         pages_sql.page_conversion_sql(rows, task.target_page_flow)),
        ("page_dwell_time", "page_id", "avg_dwell_ms", pages_sql.page_dwell_time_sql(rows)),
    ]
    return " UNION ALL ".join(
        f"SELECT '{task_id}' AS task_id, '{name}' AS result, CAST({item} AS VARCHAR) AS item, "
        f"'{measure}' AS measure, CAST({measure} AS DOUBLE) AS value FROM ({sql})"
        for name, item, measure, sql in parts)


OFFLINE_TASK_REPORT_SQL = offline_report_sql(TaskConditions.from_json(REPORT_TASK), REPORT_TASK_ID)
