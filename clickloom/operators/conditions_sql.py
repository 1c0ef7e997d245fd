"""DuckDB statement of the rows a task keeps, for checking :func:`filter_actions`."""

from __future__ import annotations

from clickloom.operators.conditions import TaskConditions
from clickloom.sources.actions_sql import CLICK_ID, ids_sql


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _texts(values) -> str:
    return ", ".join(_quote(v) for v in values)


def _numbers(values) -> str:
    return ", ".join(str(int(v)) for v in values)


def filtered_actions_sql(task: TaskConditions) -> str:
    """A SELECT of the raw user_visit_action rows the task keeps."""
    where = ["true"]
    if task.start_date is not None:
        where.append(f"date >= {_quote(task.start_date)}")
    if task.end_date is not None:
        where.append(f"date <= {_quote(task.end_date)}")
    if task.has_user_conditions:
        user = ["true"]
        if task.start_age is not None:
            user.append(f"age >= {task.start_age}")
        if task.end_age is not None:
            user.append(f"age <= {task.end_age}")
        if task.professionals is not None:
            user.append(f"professional IN ({_texts(task.professionals)})")
        if task.genders is not None:
            user.append(f"gender IN ({_texts(task.genders)})")
        where.append("user_id IN (SELECT user_id FROM user_info WHERE "
                     + " AND ".join(user) + ")")
    stage1 = "SELECT * FROM user_visit_action WHERE " + " AND ".join(where)
    if not task.has_session_conditions:
        return stage1
    having = []
    if task.city_ids is not None:
        having.append(f"bool_or(city_id IN ({_numbers(task.city_ids)}))")
    if task.keywords is not None:
        having.append(f"bool_or(coalesce(search_keyword IN ({_texts(task.keywords)}), false))")
    if task.category_ids is not None:
        listed = f"[{_numbers(task.category_ids)}]"
        having.append(
            f"bool_or(coalesce(({CLICK_ID}) IN ({_numbers(task.category_ids)}), false)"
            f" OR coalesce(list_has_any({ids_sql('order_category_ids')}, {listed}), false)"
            f" OR coalesce(list_has_any({ids_sql('pay_category_ids')}, {listed}), false))")
    return (f"SELECT * FROM ({stage1}) s1 WHERE session_id IN ("
            f"SELECT session_id FROM ({stage1}) s2 GROUP BY session_id HAVING "
            + " AND ".join(having) + ")")
