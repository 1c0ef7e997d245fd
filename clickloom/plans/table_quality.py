"""A check of all tables before the nightly analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import integer_or_null, present_id, text_date, utc_time
from clickloom.sources.clicks import with_wire_fields

ID_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _has_no_id(ids: str) -> Column:
    """Whether an id list has an element that is neither empty nor an integer."""
    return F.exists(F.split(ids, ",", -1), lambda x: (F.trim(x) != "") & integer_or_null(F.trim(x)).isNull())


def _row(column: str, problem: str, bad: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"),
                    F.count_if(bad).alias("bad_count"))


def _by_row(name: str, table: DataFrame, unreadable: dict[str, Column]) -> DataFrame:
    """Checks that look at one row at a time, all in one pass."""
    columns = [c for c in table.columns if c != "valid"]
    checks = [_row(c, "missing", F.col(c).isNull()) for c in columns]
    checks += [_row(c, "unreadable", F.col(c).isNotNull() & bad) for c, bad in unreadable.items()]
    return (table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*checks).alias("checks"))
            .select(F.lit(name).alias("table_name"), "row_count", F.inline("checks")))


def _counts(name: str, column: str, problem: str, bad: Column, groups: DataFrame) -> DataFrame:
    """One check over groups of ``n`` rows, of which ``bad`` fail."""
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                      F.coalesce(F.sum(bad), F.lit(0)).alias("bad_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(column).alias("column_name"),
        F.lit(problem).alias("problem"), "bad_count")


def table_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, unreadable, repeated and unknown values, one row per check.

    ``tables`` holds the five tables by name.  ``unknown`` counts the rows whose
    id the dimension table lacks; ``repeated``, for a table as a whole, the rows
    that equal one already counted.
    """
    actions = tables["user_visit_action"]
    clicks = with_wire_fields(tables["ad_click_log"]).select(*tables["ad_click_log"].columns, "valid")
    unreadable = {
        "user_visit_action": {"date": text_date("date").isNull(), "action_time": utc_time("action_time").isNull(),
                              **{c: _has_no_id(c) for c in ID_LISTS}},
        "ad_click_log": {"line": ~F.col("valid")},
    }
    parts = [_by_row(name, clicks if name == "ad_click_log" else table, unreadable.get(name, {}))
             for name, table in tables.items()]
    for name, table in tables.items():
        equal = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_counts(name, "*", "repeated", F.col("n") - 1, equal))
    for column, dimension, key in (("user_id", "user_info", "user_id"), ("city_id", "city_info", "city_id"),
                                   ("click_product_id", "product_info", "product_id")):
        # Each id is looked up once, however many rows have it.
        ids = actions.groupBy(present_id(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[dimension].select(F.col(key).alias("id"), F.lit(True).alias("known")).distinct()
        fails = F.when(F.col("id").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)
        parts.append(_counts("user_visit_action", column, "unknown", fails, ids.join(known, "id", "left")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("table_name", "column_name", "problem", "row_count", "bad_count")
