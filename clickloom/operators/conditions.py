"""Task conditions: which actions an analysis looks at.

A task is one JSON object of parameters.  Every condition that is empty or
null is not applied.  User conditions (age, profession, gender) select users
from ``user_info``; city, keyword and category conditions select whole
sessions, so that the order of a session's actions survives the filter and
page adjacency stays intact.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import id_list
from clickloom.sources.actions import in_date_range

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def _empty(value) -> bool:
    if value is None:
        return True
    if isinstance(value, str):
        return value.strip() == ""
    if isinstance(value, (list, tuple, set)):
        return len(value) == 0
    return False


def _list(value, cast) -> tuple | None:
    if _empty(value):
        return None
    if isinstance(value, str):
        value = [v for v in value.split(",") if v.strip() != ""]
    return tuple(cast(v) for v in value)


def _task_object(text: str) -> dict:
    try:
        task = json.loads(text)
    except json.JSONDecodeError:
        # Job files also hold tasks with bare keys: {startDate: "2025-06-01", ...}
        task = json.loads(re.sub(r"([{,]\s*)([A-Za-z_]\w*)(\s*:)", r'\1"\2"\3', text))
    if not isinstance(task, dict):
        raise ValueError("a task is one object of conditions")
    return task


@dataclass(frozen=True)
class TaskConditions:
    """Parameters of one analysis run.

    Dates compare with the stored date text, both ends inclusive.  Text
    lists (professions, genders, keywords) compare exactly: case, spaces and
    Unicode form matter.
    """

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    genders: tuple[str, ...] | None = None
    city_ids: tuple[int, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] = field(default=DEFAULT_FLOW)

    @classmethod
    def from_json(cls, text: str | dict) -> "TaskConditions":
        """Read a task from its JSON object (camelCase or snake_case keys).

        Lists may be JSON arrays or comma-joined text, and keys may lack their
        quotes.  An unknown key is an error.
        """
        raw = _task_object(text) if isinstance(text, str) else dict(text)
        aliases = {
            "startDate": "start_date", "endDate": "end_date",
            "startAge": "start_age", "endAge": "end_age",
            "professionals": "professionals", "gender": "genders",
            "city": "city_ids", "cities": "city_ids", "cityIds": "city_ids",
            "searchKeywords": "keywords", "keywords": "keywords",
            "categoryIds": "category_ids", "targetPageFlow": "target_page_flow",
        }
        known = {f.name for f in fields(cls)}
        values = {}
        for key, value in raw.items():
            name = aliases.get(key, key)
            if name not in known:
                raise ValueError(f"unknown task condition {key!r}")
            values[name] = value
        return cls.of(**values)

    @classmethod
    def of(cls, **values) -> "TaskConditions":
        """Build a task, normalising empty values to 'no condition'."""
        def text(v):
            return None if _empty(v) else str(v).strip()

        def number(v):
            return None if _empty(v) else int(v)

        flow = _list(values.get("target_page_flow"), int)
        return cls(
            start_date=text(values.get("start_date")),
            end_date=text(values.get("end_date")),
            start_age=number(values.get("start_age")),
            end_age=number(values.get("end_age")),
            professionals=_list(values.get("professionals"), str),
            genders=_list(values.get("genders"), str),
            city_ids=_list(values.get("city_ids"), int),
            keywords=_list(values.get("keywords"), str),
            category_ids=_list(values.get("category_ids"), int),
            target_page_flow=flow if flow is not None else DEFAULT_FLOW,
        )

    @property
    def has_user_conditions(self) -> bool:
        return any(v is not None for v in
                   (self.start_age, self.end_age, self.professionals, self.genders))

    @property
    def has_session_conditions(self) -> bool:
        return any(v is not None for v in (self.city_ids, self.keywords, self.category_ids))


def matching_users(users: DataFrame, task: TaskConditions) -> DataFrame:
    """user_id of users whose values meet every set user condition."""
    cond = F.lit(True)
    if task.start_age is not None:
        cond = cond & (F.col("age") >= F.lit(task.start_age))
    if task.end_age is not None:
        cond = cond & (F.col("age") <= F.lit(task.end_age))
    if task.professionals is not None:
        cond = cond & F.col("professional").isin(list(task.professionals))
    if task.genders is not None:
        cond = cond & F.col("gender").isin(list(task.genders))
    # A null value makes the condition null, and where() drops it.
    return users.where(cond).select("user_id")


def matching_sessions(actions: DataFrame, task: TaskConditions) -> DataFrame:
    """session_id of sessions meeting every set city, keyword and category
    condition, each by at least one of its rows (not necessarily the same)."""
    flags = []
    if task.city_ids is not None:
        flags.append(F.max(F.col("city_id").isin(list(task.city_ids))).alias("_city"))
    if task.keywords is not None:
        flags.append(F.max(F.coalesce(F.col("search_keyword").isin(list(task.keywords)),
                                      F.lit(False))).alias("_kw"))
    if task.category_ids is not None:
        cats = [int(c) for c in task.category_ids]
        listed = F.array(*[F.lit(c).cast("long") for c in cats])
        hit = (F.coalesce(F.col("click_category_id").isin(cats), F.lit(False))
               | F.coalesce(F.arrays_overlap(id_list("order_category_ids"), listed), F.lit(False))
               | F.coalesce(F.arrays_overlap(id_list("pay_category_ids"), listed), F.lit(False)))
        flags.append(F.max(hit).alias("_cat"))
    per_session = actions.groupBy("session_id").agg(*flags)
    keep = F.lit(True)
    for name in per_session.columns:
        if name != "session_id":
            keep = keep & F.col(name)
    return per_session.where(keep).select("session_id")


def filter_actions(actions: DataFrame, users: DataFrame | None,
                   task: TaskConditions) -> DataFrame:
    """The raw action rows that meet the task conditions, repeats kept.

    Order of work: the date range first (it reaches the scan), then the
    user conditions as a semi join with the selected users, then the
    session conditions as a semi join with the sessions that meet them among
    the remaining rows.  Spark broadcasts a selected side when its measured
    size is small and otherwise shuffles both sides, splitting a skewed
    session (a crawler) across tasks with adaptive skew handling.
    """
    kept = in_date_range(actions, task.start_date, task.end_date)
    if task.has_user_conditions:
        if users is None:
            raise ValueError("user conditions need the user table")
        kept = kept.join(matching_users(users, task), "user_id", "left_semi")
    if task.has_session_conditions:
        kept = kept.join(matching_sessions(kept, task), "session_id", "left_semi")
    return kept.select(*actions.columns)
