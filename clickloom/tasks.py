"""Task runs: the batch analyses as scheduled jobs.

A run takes the task conditions as one JSON object, reads the action table
from the catalog, applies the conditions (the date range first, so it
reaches the scan), computes its analysis, stamps every row with one task id
for the run, and hands the rows to a sink: a JDBC table when a connection
is given, printed lines for the page analyses.  Every run returns its rows
so that callers and tests can inspect them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.conditions import TaskConditions, filter_actions
from clickloom.plans import categories, pages, products, sessions
from clickloom.session import cut_lineage
from clickloom.sinks.jdbc import append_jdbc, stamp_task_id
from clickloom.sinks.results import ResultTable
from clickloom.sinks.tables import overwrite_partitioned_table
from clickloom.sources.tables import read_catalog_table


class JdbcTarget:
    """Where a run appends its rows: a JDBC URL, a table and its options."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 batchsize: int = 1000):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batchsize = batchsize

    def append(self, df: DataFrame) -> None:
        append_jdbc(df, self.url, self.table, self.properties, self.batchsize)


# Columns that the analyses read.
CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
PAGE_COLUMNS = ("session_id", "page_id", "action_time")


def _task_actions(spark: SparkSession, task: TaskConditions, table: str, database: str | None,
                  users_table: str | None, *columns: str) -> DataFrame:
    actions = read_catalog_table(spark, table, database)
    users = (read_catalog_table(spark, users_table, database)
             if users_table and task.has_user_conditions else None)
    # Several branches of each analysis read the kept rows: cut the lineage
    # so the conditions are applied once, and keep only the columns it needs.
    return cut_lineage(filter_actions(actions, users, task).select(*columns))


def run_top_categories(spark: SparkSession, task_json: str, table: str = "user_visit_action",
                       database: str | None = None, users_table: str | None = "user_info",
                       n: int | None = 10, target: JdbcTarget | None = None,
                       task_id: str | None = None) -> DataFrame:
    """Top categories of a task, stamped with the run's task id; appended to
    ``target`` (a ``category_top10`` table) when one is given."""
    task = TaskConditions.from_json(task_json)
    ranked = categories.top_categories(
        _task_actions(spark, task, table, database, users_table, *CATEGORY_COLUMNS), n)
    rows = stamp_task_id(ranked, task_id or uuid.uuid4().hex)
    if target is not None:
        target.append(rows)
    return rows


def run_top_sessions(spark: SparkSession, task_json: str, table: str = "user_visit_action",
                     database: str | None = None, users_table: str | None = "user_info",
                     n_categories: int | None = 10, n_sessions: int | None = 10,
                     target: JdbcTarget | None = None, task_id: str | None = None) -> DataFrame:
    """Top sessions of the task's top categories, computed in the same run;
    appended to ``target`` (``category_top10_session_count``) from each
    partition when one is given."""
    task = TaskConditions.from_json(task_json)
    actions = _task_actions(spark, task, table, database, users_table, "session_id", *CATEGORY_COLUMNS)
    ranked = categories.top_sessions_per_category(actions, n_categories, n_sessions)
    rows = stamp_task_id(ranked, task_id or uuid.uuid4().hex)
    if target is not None:
        target.append(rows)
    return rows


def _print_lines(lines: DataFrame, out: Callable[[str], None]) -> None:
    # One line per step or page: a result of at most a few hundred rows.
    for row in lines.toLocalIterator():
        out(row[0])


def run_page_conversion(spark: SparkSession, task_json: str, table: str = "user_visit_action",
                        database: str | None = None, users_table: str | None = "user_info",
                        out: Callable[[str], None] | None = print) -> DataFrame:
    """Conversion rate of each step of the task's page flow, printed as
    ``<from>-<to>=<rate>`` lines sorted by step."""
    task = TaskConditions.from_json(task_json)
    actions = _task_actions(spark, task, table, database, users_table, *PAGE_COLUMNS)
    result = pages.page_conversion(actions, task.target_page_flow)
    if out is not None:
        _print_lines(result.orderBy("from_page", "to_page").select(
            F.format_string("%d-%d=%s", "from_page", "to_page", F.col("rate").cast("string"))),
            out)
    return result


def run_page_dwell_time(spark: SparkSession, task_json: str, table: str = "user_visit_action",
                        database: str | None = None, users_table: str | None = "user_info",
                        out: Callable[[str], None] | None = print) -> DataFrame:
    """Average dwell per page of the task, printed as ``<page>=<ms>`` lines."""
    task = TaskConditions.from_json(task_json)
    result = pages.page_dwell_time(
        _task_actions(spark, task, table, database, users_table, *PAGE_COLUMNS))
    if out is not None:
        _print_lines(result.orderBy("page_id").select(
            F.format_string("%d=%d", "page_id", "avg_dwell_ms")), out)
    return result


def run_sample_sessions(spark: SparkSession, task_json: str, n: int, seed: int,
                        result_table: str, table: str = "user_visit_action",
                        database: str | None = None, users_table: str | None = "user_info",
                        path: str | None = None) -> DataFrame:
    """Draw the task's stratified session sample and replace ``result_table``
    with it (stored partitioned by stratum date); returns the stored rows."""
    task = TaskConditions.from_json(task_json)
    actions = _task_actions(spark, task, table, database, users_table, "user_id", "session_id", "action_time")
    sample = sessions.sample_sessions(actions, n, seed)
    return overwrite_partitioned_table(sample, result_table, "stratum_date", path)


def run_top_products(spark: SparkSession, task_json: str, table: str = "user_visit_action",
                     cities_table: str = "city_info", products_table: str = "product_info",
                     database: str | None = None, users_table: str | None = "user_info",
                     n: int | None = 3, target: JdbcTarget | None = None,
                     task_id: str | None = None) -> DataFrame:
    """Top products per day and area of a task, stamped with the run's task
    id; appended to ``target`` when one is given."""
    task = TaskConditions.from_json(task_json)
    ranked = products.top_products_per_area(
        _task_actions(spark, task, table, database, users_table, "date", "city_id", "click_product_id",
                      "click_category_id"),
        read_catalog_table(spark, cities_table, database),
        read_catalog_table(spark, products_table, database), n)
    rows = stamp_task_id(ranked, task_id or uuid.uuid4().hex)
    if target is not None:
        target.append(rows)
    return rows


# Result tables of the offline report: their columns, the columns that name a
# row, and those that hold its values.
REPORT_TABLES = {
    "category_top10": ("category_id long, click_count long, order_count long, pay_count long",
                       ("category_id",), ("click_count", "order_count", "pay_count")),
    "category_top10_session_count": ("category_id long, session_id string, click_count long",
                                     ("category_id", "session_id"), ("click_count",)),
    "page_conversion": ("from_page long, to_page long, rate double", ("from_page", "to_page"), ("rate",)),
    "page_dwell_time": ("page_id long, avg_dwell_ms long", ("page_id",), ("avg_dwell_ms",)),
}


def run_offline_report(actions: DataFrame, users: DataFrame | None, task_text: str, task_id: str,
                       folder: str) -> DataFrame:
    """Run all four offline analyses of a task over the same selected actions.

    ``task_text`` is the task object; if it cannot be read, or sets an unknown
    condition, the run fails before any data is read.  Each analysis goes to a
    result table of its own below ``folder``, where it replaces the result of
    an earlier run with the same ``task_id``.

    Returns the stored values, one per row: ``task_id``, ``result`` (the
    table), ``item`` (what the value is about, its parts joined by a hyphen),
    ``measure`` and ``value``.
    """
    task = TaskConditions.from_json(task_text)
    spark = actions.sparkSession
    kept = cut_lineage(filter_actions(actions, users, task)
                       .select(*dict.fromkeys((*PAGE_COLUMNS, *CATEGORY_COLUMNS))))
    results = {
        "category_top10": categories.top_categories(kept, 10),
        "category_top10_session_count": categories.top_sessions_per_category(kept, 10, 10),
        "page_conversion": pages.page_conversion(kept, task.target_page_flow),
        "page_dwell_time": pages.page_dwell_time(kept),
    }
    report = None
    for name, rows in results.items():
        columns, items, measures = REPORT_TABLES[name]
        table = ResultTable(spark, f"{folder}/{name}", columns)
        table.store(rows.select(*items, *measures), task_id)
        values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                           for m in measures))
        part = table.current(task_id).select("task_id", F.lit(name).alias("result"),
                                             F.concat_ws("-", *items).alias("item"), F.inline(values))
        report = part if report is None else report.unionByName(part)
    return report
