"""Clicks per user segment: age band, gender and occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import present_id

# Ages outside this range are data errors and fall into no band.
MIN_AGE, MAX_AGE = 0, 120


def user_segment_clicks(actions: DataFrame, users: DataFrame, band_years: int = 10) -> DataFrame:
    """Clicks per (age band, gender, occupation, category).

    The band is the age rounded down to ``band_years``; missing or
    impossible ages (below 0 or above 120) give a null band.  Occupations
    are compared after trimming and lower-casing, so ``Engineer`` and
    ``engineer `` are one segment.  Actions of users missing from the user
    table form the segment with all three values null.  Clicks are counted
    per (user, category) before the join with the user table, so a heavy
    user reaches the join as a few rows.
    """
    click = present_id("click_category_id")
    per_user = (actions.where(click.isNotNull())
                .groupBy("user_id", F.col("click_category_id").alias("category_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    age = F.col("age")
    profile = users.select(
        "user_id",
        F.when((age >= MIN_AGE) & (age <= MAX_AGE),
               (F.floor(age / band_years) * band_years).cast("int")).alias("age_band"),
        F.col("gender"),
        F.lower(F.trim(F.col("professional"))).alias("professional"))
    return (per_user.join(profile, "user_id", "left")
            .groupBy("age_band", "gender", "professional", "category_id")
            .agg(F.sum("n").alias("click_count")))
