"""The user action table: date ranges, typed view and unreadable rows.

An action is a search, a click, an order or a payment, but no column says
which: the kind shows in which fields are set.  Click ids use -1 (or null)
for "absent"; id lists are comma-joined text with stray spaces, trailing
commas and junk tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import id_list, present_id, text_date, utc_time


def _bound(value) -> str | None:
    if value is None:
        return None
    value = str(value).strip()
    return value or None


def in_date_range(actions: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Rows whose date text lies in ``[start_date, end_date]``.

    Bounds compare with the stored text, so they reach the Parquet scan as
    pushed filters (or prune date partitions).  A null or empty bound is not
    applied.
    """
    start, end = _bound(start_date), _bound(end_date)
    if start is not None:
        actions = actions.where(F.col("date") >= F.lit(start))
    if end is not None:
        actions = actions.where(F.col("date") <= F.lit(end))
    return actions


def action_kind(click_category: Column, order_categories: Column,
                pay_categories: Column, keyword: Column) -> Column:
    """'click', 'order', 'pay' or 'search', tested in that order; else null."""
    return (F.when(present_id(click_category).isNotNull(), F.lit("click"))
            .when(F.size(order_categories) > 0, F.lit("order"))
            .when(F.size(pay_categories) > 0, F.lit("pay"))
            .when(keyword.isNotNull(), F.lit("search")))


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Bind raw action rows to typed columns, one output row per input row.

    Dates and times become real dates and UTC timestamps (null when
    unreadable), -1 click ids become null, id lists become arrays of bigint,
    and ``action_kind`` names the kind of action.  The lists are parsed once;
    the kind is then read from the parsed columns.
    """
    typed = raw.select(
        text_date("date").alias("date"),
        "user_id", "session_id", "page_id",
        utc_time("action_time").alias("action_time"),
        "search_keyword",
        present_id("click_category_id").alias("click_category_id"),
        present_id("click_product_id").alias("click_product_id"),
        id_list("order_category_ids").alias("order_category_ids"),
        id_list("order_product_ids").alias("order_product_ids"),
        id_list("pay_category_ids").alias("pay_category_ids"),
        id_list("pay_product_ids").alias("pay_product_ids"),
        "city_id")
    return typed.withColumn("action_kind", action_kind(
        F.col("click_category_id"), F.col("order_category_ids"), F.col("pay_category_ids"),
        F.col("search_keyword")))


def unreadable_actions(raw: DataFrame) -> DataFrame:
    """Raw rows whose date or action_time is null or unreadable.

    This is the side table of :func:`normalize_actions`: the rows are kept
    there too, but their date or time reads as null.
    """
    date_bad = text_date("date").isNull()
    time_bad = utc_time("action_time").isNull()
    return (raw.where(date_bad | time_bad)
            .withColumn("problem", F.concat_ws(",",
                                               F.when(date_bad, F.lit("date")),
                                               F.when(time_bad, F.lit("action_time")))))
