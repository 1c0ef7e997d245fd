"""Who comes to the site and who comes back, by calendar day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import text_date

ACTIVE_SPANS = (1, 7, 30)


def user_retention_per_week(actions: DataFrame) -> DataFrame:
    """Users by week of their first visit, and how many are active again in
    each later week.  Weeks start on Monday."""
    week = F.date_trunc("week", text_date("date")).cast("date")
    # A user's weeks fit one row: there are 52 a year.
    weeks = (actions.select("user_id", week.alias("week")).where("week IS NOT NULL")
             .groupBy("user_id").agg(F.collect_set("week").alias("weeks")))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = visits.groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the first week of the own cohort.
    cohort = Window.partitionBy("cohort_week")
    users = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(cohort)
    return (counts.withColumn("cohort_users", users)
            .select("cohort_week", "week_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def site_traffic_per_day(actions: DataFrame, spans: tuple[int, ...] = ACTIVE_SPANS) -> DataFrame:
    """Page views, sessions, new users and active users of each day.

    ``active_users_<n>d`` is the exact number of users with an action in the
    ``n`` days that end with the date.  A visit keeps its user active for n
    days; visits that follow within them prolong one stay.  So a user's days
    become a few stays, each adding one user on its first day and taking one
    away after its last, and a running sum over the days gives the numbers: no
    row is copied for every day it counts for.
    """
    dated = actions.select(text_date("date").alias("date"), "session_id", "user_id").where("date IS NOT NULL")
    # Counted per session first, so that a day's sessions are told apart in parallel.
    views = (dated.groupBy("date", "session_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("date").agg(F.sum("n").alias("page_views"), F.count(F.lit(1)).alias("session_count")))

    own = Window.partitionBy("user_id").orderBy("date")
    visits = (dated.select("user_id", "date").distinct()
              .withColumn("before", F.datediff("date", F.lag("date").over(own)))
              .withColumn("after", F.datediff(F.lead("date").over(own), "date")))

    def change(day, **deltas):
        names = ["new_users", *(f"active_users_{n}d" for n in spans)]
        return F.struct(day.alias("date"), *(deltas.get(c, F.lit(0)).cast("long").alias(c) for c in names))

    def apart(gap: str, days: int):
        return F.coalesce(F.col(gap) > days, F.lit(True)).cast("int")

    changes = F.array(
        change(F.col("date"), new_users=F.col("before").isNull(),
               **{f"active_users_{n}d": apart("before", n) for n in spans}),
        *(change(F.date_add("date", n), **{f"active_users_{n}d": -apart("after", n)}) for n in spans))
    sums = ["new_users", *(f"active_users_{n}d" for n in spans)]
    daily = visits.select(F.inline(changes)).groupBy("date").agg(*(F.sum(c).alias(c) for c in sums))
    # One row per calendar day.
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = daily.select("date", "new_users", *(F.sum(c).over(until).alias(c) for c in sums[1:]))
    return views.join(active, "date").select("date", "page_views", "session_count", *sums)
