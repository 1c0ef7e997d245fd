"""Runnable jobs: each reads the tables of a folder and returns its result.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<folder>/<table>.parquet``, and returns a lazy DataFrame.  They
fix the parameters a production run would use: the whole logged period and
the documented defaults (top 10 categories, top 3 ads, a blacklist threshold
of 100 clicks, the page flow 1 to 7).  The filtered jobs run
:data:`SAMPLE_TASK`, a task that sets every kind of condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import tasks
from clickloom.operators.conditions import TaskConditions, filter_actions
from clickloom.plans import (ads, attribution, baskets, buyers, categories, pages, products, prospects, recommendations,
                             segments, sessions, table_quality, visitors)
from clickloom.session import checkpoint_root, cut_lineage, run_folder
from clickloom.sinks.tables import overwrite_partitioned_table
from clickloom.sources import actions as action_source
from clickloom.sources import clicks as click_source
from clickloom.sources.tables import (ACTIONS, CITIES, CLICK_LOG, PRODUCTS, USERS,
                                      read_table)

# The task of the filtered jobs: a date range inside the logged period, an
# age band, five occupations, both listed genders, thirty cities, twelve
# categories and six search keywords.
SAMPLE_TASK_JSON = """{
  "startDate": "2025-05-15", "endDate": "2025-07-20",
  "startAge": 18, "endAge": 60,
  "professionals": ["student", "engineer", "manager", "designer", "teacher"],
  "gender": ["female", "male"],
  "city": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20,
           21, 22, 23, 24, 25, 26, 27, 28, 29, 30],
  "categoryIds": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12],
  "keywords": ["trail shoes", "phone case", "air fryer", "rice cooker", "smart watch", "kettle"],
  "targetPageFlow": "1,2,3,4,5,6,7"
}"""
SAMPLE_TASK = TaskConditions.from_json(SAMPLE_TASK_JSON)

# The scheduled task of the offline report, as its job file holds it.
REPORT_TASK_ID = "june-buyers"
REPORT_TASK = """{startDate:"2025-06-01", endDate:"2025-06-30", startAge:"20", endAge:"50",
  professionals:"", city:"", gender:"", keywords:"", categoryIds:"", targetPageFlow:"1,2,3,4,5,6,7"}"""

# Catalog tables holding the typed actions, and the raw rows whose date or
# time could not be read (the side table of the typed view).
TYPED_ACTIONS_TABLE = "user_visit_action_typed"
UNREADABLE_ACTIONS_TABLE = "user_visit_action_unreadable"

# Catalog tables of the other side outputs: rejected topic records, encoded
# lines, and the drawn session sample.
CLICK_REJECTS_TABLE = "ad_click_rejects"
CLICK_LINES_TABLE = "ad_click_lines"
SESSION_SAMPLE_TABLE = "session_sample"
BUYER_REPORT_TABLE = "likely_buyers_report"

# First day of the buyer forecast.
FORECAST_DAY = "2025-07-25"

# Sample size and seed of the session sampling jobs.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# The trend jobs look at the six hours before this moment, in ten-minute
# buckets; the streaming job keeps the 60 s / 10 s shape.
TREND_AS_OF = "2025-07-29 00:00:00"
TREND_SPAN = "6 hours"
TREND_BUCKET = "10 minutes"


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIONS)


def _task_actions(spark: SparkSession, folder: str, *columns: str, reread: bool = False) -> DataFrame:
    """The given columns of the actions that meet the sample task.  With
    ``reread``, for analyses that read their input several times, they are
    written once to the checkpoint folder instead of being selected anew."""
    kept = filter_actions(_actions(spark, folder), read_table(spark, folder, USERS),
                          SAMPLE_TASK).select(*columns)
    return cut_lineage(kept) if reread else kept


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return click_source.parse_ad_clicks(read_table(spark, folder, CLICK_LOG))


def _side_table(rows: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Store a side output as a catalog table below the shared folder."""
    return overwrite_partitioned_table(rows, name, None, run_folder(rows.sparkSession, f"tables/{name}"),
                                       file_format)


# ---- action table -----------------------------------------------------------

def normalize_actions(spark, folder):
    """Typed actions: real dates and UTC times, null for -1 click ids, id lists as arrays, and
    the action kind; rows with an unreadable date or time go to a side table."""
    _side_table(unreadable_actions(spark, folder), UNREADABLE_ACTIONS_TABLE)
    return action_source.normalize_actions(_actions(spark, folder))


def action_table_overwrite(spark, folder):
    """Write the typed actions to the catalog table, replacing it, and read
    the table back; rows with an unreadable date or time also go to a side
    table.

    The table's files go to a new folder below the cluster's shared
    checkpoint folder on each run, so a stale folder of an earlier session
    never blocks the write.
    """
    return overwrite_partitioned_table(normalize_actions(spark, folder), TYPED_ACTIONS_TABLE,
                                       "date", run_folder(spark, f"tables/{TYPED_ACTIONS_TABLE}"))


def unreadable_actions(spark, folder):
    """Raw action rows whose date or action time is missing or unreadable."""
    return action_source.unreadable_actions(_actions(spark, folder))


def top_categories(spark, folder):
    """Top 10 categories by clicks, then orders, then payments, over the whole log."""
    return categories.top_categories(_actions(spark, folder), 10)


def top_categories_per_day(spark, folder):
    """Top 10 categories of each logged day."""
    return categories.top_categories_per_day(_actions(spark, folder), 10)


def top_sessions_per_category(spark, folder):
    """For each of the top 10 categories, its 10 sessions with the most clicks on it."""
    return categories.top_sessions_per_category(_actions(spark, folder), 10, 10)


def top_sessions_per_category_per_day(spark, folder):
    """For each day, the top 10 sessions of each of that day's top 10 categories."""
    return categories.top_sessions_per_category_per_day(_actions(spark, folder), 10, 10)


def page_conversion(spark, folder):
    """Single-hop conversion rate of each step of the page flow 1 to 7."""
    return pages.page_conversion(_actions(spark, folder))


def page_transition_matrix(spark, folder):
    """Jump count and conversion rate of every page pair that follows each other in sessions."""
    return pages.page_transition_matrix(_actions(spark, folder))


def session_path_top(spark, folder):
    """The 10 most frequent paths of three consecutive pages in sessions."""
    return pages.session_path_top(_actions(spark, folder), 10)


def session_path_top_per_flow(spark, folder):
    """Paths that start on the first page of the flow 1 to 7, up to where they leave it."""
    return pages.session_path_top_per_flow(_actions(spark, folder))


def landing_and_exit_pages(spark, folder):
    """Pages on which visits begin and end, how many leave at once, and which lead to payments."""
    return pages.landing_and_exit_pages(_actions(spark, folder))


def user_retention_per_week(spark, folder):
    """Share of each week's new users who are active again in every later week."""
    return visitors.user_retention_per_week(_actions(spark, folder))


def site_traffic_per_day(spark, folder):
    """Page views, sessions, new users and users active over 1, 7 and 30 days, for each day."""
    return visitors.site_traffic_per_day(_actions(spark, folder))


def products_ordered_together(spark, folder):
    """Every pair of products that share an order, with support, confidence and lift."""
    return baskets.products_ordered_together(_actions(spark, folder))


def product_recommendations(spark, folder):
    """Ten products new to each user, learned from what all users click, order and pay for."""
    return recommendations.product_recommendations(_actions(spark, folder), 10)


def unpaid_orders(spark, folder):
    """Products that each user has ordered and not paid for since."""
    return buyers.unpaid_orders(_actions(spark, folder), read_table(spark, folder, PRODUCTS))


def likely_buyers(spark, folder):
    """Each user's chance of paying in the week from :data:`FORECAST_DAY` on; how well the scores
    tell the payers of the week before goes to a side table."""
    scores, report = prospects.likely_buyers(_actions(spark, folder), FORECAST_DAY)
    _side_table(report, BUYER_REPORT_TABLE)
    return scores


def customer_value_scores(spark, folder):
    """How recently, how often and how much each paying user buys, scored from 1 to 5."""
    return buyers.customer_value_scores(_actions(spark, folder))


def table_quality_report(spark, folder):
    """Missing, unreadable, repeated and unknown values in all five tables."""
    return table_quality.table_quality_report(
        {name: read_table(spark, folder, name) for name in (ACTIONS, USERS, PRODUCTS, CITIES, CLICK_LOG)})


def search_keyword_results(spark, folder):
    """Searches per keyword, and the clicks, orders and payments that follow them."""
    return attribution.search_keyword_results(_actions(spark, folder))


def offline_task_report(spark, folder):
    """All four offline analyses of the report task, stored under its task id."""
    return tasks.run_offline_report(_actions(spark, folder), read_table(spark, folder, USERS), REPORT_TASK,
                                    REPORT_TASK_ID, f"{checkpoint_root(spark)}/task_results")


def ad_payment_attribution(spark, folder):
    """Clicks per ad, and the payments within 24 hours that it was the last ad before."""
    return attribution.ad_payment_attribution(_clicks(spark, folder), _actions(spark, folder))


def page_dwell_time(spark, folder):
    """Average milliseconds on each page before the session's next action."""
    return pages.page_dwell_time(_actions(spark, folder))


def session_summary(spark, folder):
    """One row per session: user, steps, first and last time, duration, keywords, clicked
    categories."""
    return sessions.session_summary(_actions(spark, folder))


def session_step_distribution(spark, folder):
    """Share of sessions per step-count bucket (1-3, 4-6, 7-9, 10-30, 31-60, 61+)."""
    return sessions.session_step_distribution(_actions(spark, folder))


def session_duration_distribution(spark, folder):
    """Share of sessions per duration bucket (0, 10, 30, 60, 180, 600, 1800 s edges)."""
    return sessions.session_duration_distribution(_actions(spark, folder))


def sample_sessions(spark, folder):
    """A seeded sample of about 1000 sessions, in proportion to each (day, hour), stored as a
    table."""
    return _side_table(sessions.sample_sessions(_actions(spark, folder), SAMPLE_SIZE, SAMPLE_SEED),
                       SESSION_SAMPLE_TABLE)


def top_products_per_area(spark, folder):
    """Top 3 clicked products of each day and area, with product name and brand flag."""
    return products.top_products_per_area(_actions(spark, folder),
                                          read_table(spark, folder, CITIES),
                                          read_table(spark, folder, PRODUCTS), 3)


def category_funnel(spark, folder):
    """Per category, the sessions that click, order and pay for it, and the shares between
    stages."""
    return categories.category_funnel(_actions(spark, folder))


def category_funnel_per_day(spark, folder):
    """The category funnel of each logged day."""
    return categories.category_funnel_per_day(_actions(spark, folder))


def area_category_share(spark, folder):
    """Each area's clicks on each category and its share of the category's clicks."""
    return products.area_category_share(_actions(spark, folder), read_table(spark, folder, CITIES))


def user_segment_clicks(spark, folder):
    """Clicks per category by age band, gender and occupation."""
    return segments.user_segment_clicks(_actions(spark, folder), read_table(spark, folder, USERS))


# ---- action table under the sample task -------------------------------------

def filter_actions_by_conditions(spark, folder):
    """The action rows that meet the sample task's conditions."""
    return filter_actions(_actions(spark, folder), read_table(spark, folder, USERS), SAMPLE_TASK)


def top_categories_filtered(spark, folder):
    """Top 10 categories among the actions that meet the sample task."""
    return categories.top_categories(_task_actions(spark, folder,
        "click_category_id", "order_category_ids", "pay_category_ids"), 10)


def top_categories_per_day_filtered(spark, folder):
    """Top 10 categories of each day among the actions that meet the sample task."""
    return categories.top_categories_per_day(_task_actions(spark, folder,
        "date", "click_category_id", "order_category_ids", "pay_category_ids"), 10)


def top_sessions_per_category_filtered(spark, folder):
    """Top sessions of the top categories among the actions that meet the sample task."""
    return categories.top_sessions_per_category(_task_actions(spark, folder,
        "session_id", "click_category_id", "order_category_ids", "pay_category_ids", reread=True), 10, 10)


def page_conversion_filtered(spark, folder):
    """Page-flow conversion among the actions that meet the sample task."""
    return pages.page_conversion(_task_actions(spark, folder,
        "session_id", "page_id", "action_time", reread=True), SAMPLE_TASK.target_page_flow)


def page_dwell_time_filtered(spark, folder):
    """Average dwell per page among the actions that meet the sample task."""
    return pages.page_dwell_time(_task_actions(spark, folder,
        "session_id", "page_id", "action_time", reread=True))


def session_step_distribution_filtered(spark, folder):
    """Step-count distribution of sessions among the actions that meet the sample task."""
    return sessions.session_step_distribution(_task_actions(spark, folder,
        "session_id"))


def session_duration_distribution_filtered(spark, folder):
    """Duration distribution of sessions among the actions that meet the sample task."""
    return sessions.session_duration_distribution(_task_actions(spark, folder,
        "session_id", "action_time"))


def sample_sessions_filtered(spark, folder):
    """A seeded stratified session sample among the actions that meet the sample task."""
    return sessions.sample_sessions(
        _task_actions(spark, folder, "user_id", "session_id", "action_time", "search_keyword",
                      "click_category_id"), SAMPLE_SIZE, SAMPLE_SEED)


# ---- ad-click log -------------------------------------------------------------

def parse_ad_clicks(spark, folder):
    """Valid clicks of the click log, one per record, with event time and UTC date; the other
    records go to a side table."""
    _side_table(ad_click_rejects(spark, folder), CLICK_REJECTS_TABLE)
    return _clicks(spark, folder)


def ad_click_rejects(spark, folder):
    """Click-log records whose line does not fit the wire format."""
    return click_source.ad_click_rejects(read_table(spark, folder, CLICK_LOG))


def ad_click_rejects_by_kind(spark, folder):
    """Rejected click-log records per arrival day and kind of fault."""
    return click_source.ad_click_rejects_by_kind(read_table(spark, folder, CLICK_LOG))


def encode_ad_clicks(spark, folder):
    """Valid clicks written back as wire-format lines, also to text files."""
    lines = click_source.encode_ad_clicks(_clicks(spark, folder))
    _side_table(lines.select("line"), CLICK_LINES_TABLE, "text")
    return lines


def ad_user_daily_clicks(spark, folder):
    """Clicks per day, ad and user: the counts behind the blacklist."""
    return ads.ad_user_daily_clicks(_clicks(spark, folder))


def ad_blacklist(spark, folder):
    """Users with at least 100 clicks on one ad on one day."""
    return ads.ad_blacklist(_clicks(spark, folder), ads.DEFAULT_THRESHOLD)


def drop_blacklisted(spark, folder):
    """Valid clicks of users who are not on the blacklist."""
    clicks = _clicks(spark, folder)
    return ads.drop_blacklisted(clicks, ads.ad_blacklist(clicks, ads.DEFAULT_THRESHOLD))


def ad_click_counts(spark, folder):
    """Clicks per day, area, city and ad."""
    return ads.ad_click_counts(_clicks(spark, folder))


def ad_click_counts_by_area(spark, folder):
    """Clicks per day, area and ad, cities summed."""
    return ads.ad_click_counts_by_area(_clicks(spark, folder))


def ad_click_counts_excluding_blacklist(spark, folder):
    """Clicks per day, area, city and ad without any click of blacklisted users."""
    return ads.ad_click_counts(drop_blacklisted(spark, folder))


def top_ads_per_area(spark, folder):
    """Top 3 ads of each day and area, as ranked rows."""
    return ads.top_ads_per_area(_clicks(spark, folder), 3)


def top_ads_per_area_excluding_blacklist(spark, folder):
    """Top 3 ads of each day and area once blacklisted users' clicks are removed."""
    return ads.top_ads_per_area(drop_blacklisted(spark, folder), 3)


def top_ads_json(spark, folder):
    """Top 3 ads of each day and area as JSON ranking text."""
    return ads.top_ads_json(_clicks(spark, folder), 3)


def ad_click_trend(spark, folder):
    """Clicks per 10-minute bucket in the six hours before the trend moment, by event time."""
    return ads.ad_click_trend(_clicks(spark, folder), TREND_AS_OF, TREND_SPAN, TREND_BUCKET)


def ad_click_trend_by_arrival(spark, folder):
    """The same trend with clicks chosen by arrival time and bucketed by event time."""
    return ads.ad_click_trend_by_arrival(_clicks(spark, folder), TREND_AS_OF, TREND_SPAN,
                                         TREND_BUCKET)


def ad_click_trend_history(spark, folder):
    """Every refresh of the last-minute trend (10-second buckets) over the whole log."""
    return ads.ad_click_trend_history(_clicks(spark, folder), "60 seconds", "10 seconds")


def city_ad_traffic(spark, folder):
    """Clicks per city and ad in 60-second windows sliding by 10 seconds."""
    return ads.city_ad_traffic(_clicks(spark, folder), "60 seconds", "10 seconds")
