"""Category rankings and the top sessions of the top categories.

A row counts as one kind only, tested in the order click, order, payment.
A click row names one category; an order or payment row names every element
of its id list, repeats included.  Counting happens in one pass: each row is
turned into its (category, kind) elements, exploded, and counted with
``count_if`` per kind, which Spark aggregates partially in every map task
before the shuffle, so a popular category costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import id_list, present_id, text_date
from clickloom.operators.ranking import top_n, top_n_per_group

CLICK, ORDER, PAY = 0, 1, 2


def category_events(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (category, kind) element of the raw action rows."""
    # The id lists are parsed once, in their own projection, and the
    # classification below refers to the parsed columns.
    parsed = actions.select(*keys, present_id("click_category_id").alias("_c"),
                            id_list("order_category_ids").alias("_o"),
                            id_list("pay_category_ids").alias("_p"))
    click, orders, pays = F.col("_c"), F.col("_o"), F.col("_p")

    def tagged(ids: Column, kind: int) -> Column:
        return F.transform(ids, lambda c: F.struct(c.alias("category_id"),
                                                   F.lit(kind).alias("kind")))

    elements = (F.when(click.isNotNull(),
                       F.array(F.struct(click.alias("category_id"), F.lit(CLICK).alias("kind"))))
                .when(F.size(orders) > 0, tagged(orders, ORDER))
                .when(F.size(pays) > 0, tagged(pays, PAY)))
    return parsed.select(*keys, F.inline(elements))


def category_counts(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """click_count, order_count and pay_count per category (and keys)."""
    return (category_events(actions, keys)
            .groupBy(*keys, "category_id")
            .agg(F.count_if(F.col("kind") == CLICK).alias("click_count"),
                 F.count_if(F.col("kind") == ORDER).alias("order_count"),
                 F.count_if(F.col("kind") == PAY).alias("pay_count")))


def category_order():
    """Clicks, orders, payments, all descending, then category id."""
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def top_categories(actions: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` categories by clicks, then orders, then payments.

    ``actions`` are raw action rows already cut to the task (date range and
    any other conditions).  Ties go to the smaller category id.
    """
    ranked = top_n(category_counts(actions), category_order(), n)
    return ranked.select("category_id", "click_count", "order_count", "pay_count", "rank")


def top_categories_per_day(actions: DataFrame, n: int | None = 10) -> DataFrame:
    """Top ``n`` categories for each logged day (the date column)."""
    counts = category_counts(actions, ("date",)).withColumn("date", text_date("date"))
    ranked = top_n_per_group(counts, ["date"], category_order(), n)
    return ranked.select("date", "category_id", "click_count", "order_count",
                         "pay_count", "rank")


def session_order():
    """Sessions by clicks descending, then session id in byte order."""
    return [F.col("click_count").desc(), F.col("session_id").asc()]


def _session_clicks(actions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    click = present_id("click_category_id")
    return (actions.where(click.isNotNull())
            .groupBy(*keys, F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions_per_category(actions: DataFrame, n_categories: int | None = 10,
                              n_sessions: int | None = 10) -> DataFrame:
    """For each of the top categories, its sessions with the most clicks.

    Every row with a click id counts, also one that carries an order; the
    session id is kept whole.  The top categories are a list of at most
    ``n_categories`` rows, so they are broadcast into a semi join.
    """
    top = top_categories(actions, n_categories).select("category_id")
    clicks = _session_clicks(actions, ())
    if n_categories is not None:
        top = F.broadcast(top)
    chosen = clicks.join(top, "category_id", "left_semi")
    ranked = top_n_per_group(chosen, ["category_id"], session_order(), n_sessions)
    return ranked.select("category_id", "session_id", "click_count", "rank")


def top_sessions_per_category_per_day(actions: DataFrame, n_categories: int | None = 10,
                                      n_sessions: int | None = 10) -> DataFrame:
    """For each day, the top sessions of each of that day's top categories."""
    top = top_categories_per_day(actions, n_categories).select("date", "category_id")
    clicks = _session_clicks(actions, ("date",)).withColumn("date", text_date("date"))
    chosen = clicks.join(top, ["date", "category_id"], "left_semi")
    ranked = top_n_per_group(chosen, ["date", "category_id"], session_order(), n_sessions)
    return ranked.select("date", "category_id", "session_id", "click_count", "rank")


def category_funnel(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per category, how many sessions click it, order it and pay for it.

    A session counts once per stage however many rows it has there.  Rows
    are classified as in :func:`category_events`.  ``click_to_order_rate``
    is the share of clicking sessions that also order the category, and
    ``order_to_pay_rate`` the share of ordering sessions that also pay for
    it.  The (category, session) flags are a partial aggregate, so a
    crawler's session is combined in the map tasks.
    """
    flags = (category_events(actions, (*keys, "session_id"))
             .groupBy(*keys, "category_id", "session_id")
             .agg(F.max(F.col("kind") == CLICK).alias("c"),
                  F.max(F.col("kind") == ORDER).alias("o"),
                  F.max(F.col("kind") == PAY).alias("p")))
    stages = flags.groupBy(*keys, "category_id").agg(
        F.count_if("c").alias("click_sessions"),
        F.count_if("o").alias("order_sessions"),
        F.count_if("p").alias("pay_sessions"),
        F.count_if(F.col("c") & F.col("o")).alias("_co"),
        F.count_if(F.col("o") & F.col("p")).alias("_op"))
    return stages.select(
        *keys, "category_id", "click_sessions", "order_sessions", "pay_sessions",
        F.try_divide(F.col("_co"), F.col("click_sessions")).alias("click_to_order_rate"),
        F.try_divide(F.col("_op"), F.col("order_sessions")).alias("order_to_pay_rate"))


def category_funnel_per_day(actions: DataFrame) -> DataFrame:
    """The category funnel for each logged day (the date column); a session
    seen on several days counts on each of them."""
    funnel = category_funnel(actions, ("date",))
    return funnel.withColumn("date", text_date("date"))
