"""Every batch job against an independent DuckDB statement of its result,
on the sf0.01 tables and on the small table set with dirty rows."""

from __future__ import annotations

import pytest

from clickloom import jobs, tasks_sql
from clickloom.plans import (ads_sql, attribution_sql, baskets_sql, buyers_sql, categories_sql, pages_sql,
                             products_sql, segments_sql, sessions_sql, table_quality_sql, visitors_sql)
from clickloom.sources import actions_sql, clicks_sql
from compare import assert_same, duck

CASES = {
    "unpaid_orders": (jobs.unpaid_orders, buyers_sql.UNPAID_ORDERS_SQL),
    "customer_value_scores": (jobs.customer_value_scores, buyers_sql.CUSTOMER_VALUE_SCORES_SQL),
    "table_quality_report": (jobs.table_quality_report, table_quality_sql.TABLE_QUALITY_REPORT_SQL),
    "offline_task_report": (jobs.offline_task_report, tasks_sql.OFFLINE_TASK_REPORT_SQL),
    "session_path_top_per_flow": (jobs.session_path_top_per_flow, pages_sql.SESSION_PATH_TOP_PER_FLOW_SQL),
    "landing_and_exit_pages": (jobs.landing_and_exit_pages, pages_sql.LANDING_AND_EXIT_PAGES_SQL),
    "user_retention_per_week": (jobs.user_retention_per_week, visitors_sql.USER_RETENTION_PER_WEEK_SQL),
    "site_traffic_per_day": (jobs.site_traffic_per_day, visitors_sql.SITE_TRAFFIC_PER_DAY_SQL),
    "products_ordered_together": (jobs.products_ordered_together, baskets_sql.PRODUCTS_ORDERED_TOGETHER_SQL),
    "search_keyword_results": (jobs.search_keyword_results, attribution_sql.SEARCH_KEYWORD_RESULTS_SQL),
    "ad_payment_attribution": (jobs.ad_payment_attribution, attribution_sql.AD_PAYMENT_ATTRIBUTION_SQL),
    "category_funnel": (jobs.category_funnel, categories_sql.CATEGORY_FUNNEL_SQL),
    "category_funnel_per_day": (jobs.category_funnel_per_day,
                                categories_sql.CATEGORY_FUNNEL_PER_DAY_SQL),
    "area_category_share": (jobs.area_category_share, products_sql.AREA_CATEGORY_SHARE_SQL),
    "user_segment_clicks": (jobs.user_segment_clicks, segments_sql.USER_SEGMENT_CLICKS_SQL),
    "ad_click_rejects_by_kind": (jobs.ad_click_rejects_by_kind,
                                 clicks_sql.AD_CLICK_REJECTS_BY_KIND_SQL),
    "top_categories": (jobs.top_categories, categories_sql.TOP_CATEGORIES_SQL),
    "top_categories_per_day": (jobs.top_categories_per_day,
                               categories_sql.TOP_CATEGORIES_PER_DAY_SQL),
    "top_sessions_per_category": (jobs.top_sessions_per_category,
                                  categories_sql.TOP_SESSIONS_PER_CATEGORY_SQL),
    "top_sessions_per_category_per_day": (jobs.top_sessions_per_category_per_day,
                                          categories_sql.TOP_SESSIONS_PER_CATEGORY_PER_DAY_SQL),
    "page_conversion": (jobs.page_conversion, pages_sql.PAGE_CONVERSION_SQL),
    "page_transition_matrix": (jobs.page_transition_matrix, pages_sql.PAGE_TRANSITION_MATRIX_SQL),
    "page_dwell_time": (jobs.page_dwell_time, pages_sql.PAGE_DWELL_TIME_SQL),
    "session_path_top": (jobs.session_path_top, pages_sql.SESSION_PATH_TOP_SQL),
    "normalize_actions": (jobs.normalize_actions, actions_sql.NORMALIZE_ACTIONS_SQL),
    "session_summary": (jobs.session_summary, sessions_sql.SESSION_SUMMARY_SQL),
    "session_step_distribution": (jobs.session_step_distribution,
                                  sessions_sql.SESSION_STEP_DISTRIBUTION_SQL),
    "session_duration_distribution": (jobs.session_duration_distribution,
                                      sessions_sql.SESSION_DURATION_DISTRIBUTION_SQL),
    "top_products_per_area": (jobs.top_products_per_area, products_sql.TOP_PRODUCTS_PER_AREA_SQL),
    "filter_actions_by_conditions": (jobs.filter_actions_by_conditions,
                                     categories_sql.FILTER_ACTIONS_BY_CONDITIONS_SQL),
    "top_categories_filtered": (jobs.top_categories_filtered,
                                categories_sql.TOP_CATEGORIES_FILTERED_SQL),
    "top_categories_per_day_filtered": (jobs.top_categories_per_day_filtered,
                                        categories_sql.TOP_CATEGORIES_PER_DAY_FILTERED_SQL),
    "top_sessions_per_category_filtered": (jobs.top_sessions_per_category_filtered,
                                           categories_sql.TOP_SESSIONS_PER_CATEGORY_FILTERED_SQL),
    "page_conversion_filtered": (jobs.page_conversion_filtered,
                                 pages_sql.PAGE_CONVERSION_FILTERED_SQL),
    "page_dwell_time_filtered": (jobs.page_dwell_time_filtered,
                                 pages_sql.PAGE_DWELL_TIME_FILTERED_SQL),
    "session_step_distribution_filtered": (jobs.session_step_distribution_filtered,
                                           sessions_sql.SESSION_STEP_DISTRIBUTION_FILTERED_SQL),
    "session_duration_distribution_filtered": (
        jobs.session_duration_distribution_filtered,
        sessions_sql.SESSION_DURATION_DISTRIBUTION_FILTERED_SQL),
    "parse_ad_clicks": (jobs.parse_ad_clicks, clicks_sql.PARSE_AD_CLICKS_SQL),
    "ad_click_rejects": (jobs.ad_click_rejects, clicks_sql.AD_CLICK_REJECTS_SQL),
    "encode_ad_clicks": (jobs.encode_ad_clicks, clicks_sql.ENCODE_AD_CLICKS_SQL),
    "ad_user_daily_clicks": (jobs.ad_user_daily_clicks, ads_sql.AD_USER_DAILY_CLICKS_SQL),
    "ad_blacklist": (jobs.ad_blacklist, ads_sql.AD_BLACKLIST_SQL),
    "drop_blacklisted": (jobs.drop_blacklisted, ads_sql.DROP_BLACKLISTED_SQL),
    "ad_click_counts": (jobs.ad_click_counts, ads_sql.AD_CLICK_COUNTS_SQL),
    "ad_click_counts_by_area": (jobs.ad_click_counts_by_area, ads_sql.AD_CLICK_COUNTS_BY_AREA_SQL),
    "ad_click_counts_excluding_blacklist": (jobs.ad_click_counts_excluding_blacklist,
                                            ads_sql.AD_CLICK_COUNTS_EXCLUDING_BLACKLIST_SQL),
    "top_ads_per_area": (jobs.top_ads_per_area, ads_sql.TOP_ADS_PER_AREA_SQL),
    "top_ads_per_area_excluding_blacklist": (jobs.top_ads_per_area_excluding_blacklist,
                                             ads_sql.TOP_ADS_PER_AREA_EXCLUDING_BLACKLIST_SQL),
    "top_ads_json": (jobs.top_ads_json, ads_sql.TOP_ADS_JSON_SQL),
    "ad_click_trend": (jobs.ad_click_trend, ads_sql.AD_CLICK_TREND_SQL),
    "ad_click_trend_by_arrival": (jobs.ad_click_trend_by_arrival,
                                  ads_sql.AD_CLICK_TREND_BY_ARRIVAL_SQL),
    "ad_click_trend_history": (jobs.ad_click_trend_history, ads_sql.AD_CLICK_TREND_HISTORY_SQL),
    "city_ad_traffic": (jobs.city_ad_traffic, ads_sql.CITY_AD_TRAFFIC_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_at_sf001(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck_sf001, sql, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_dirty_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck_odd, sql, name)


def test_action_table_overwrite_keeps_one_copy(spark, sf0001):
    typed = jobs.normalize_actions(spark, sf0001)
    first = jobs.action_table_overwrite(spark, sf0001)
    second = jobs.action_table_overwrite(spark, sf0001)
    assert second.count() == typed.count() == first.count()
    assert sorted(map(tuple, second.collect()), key=repr) == \
        sorted(map(tuple, typed.collect()), key=repr)
    location = spark.sql(f"DESCRIBE FORMATTED {jobs.TYPED_ACTIONS_TABLE}")
    info = {r[0]: r[1] for r in location.collect()}
    assert "date" in info.get("Part 0", "") or "date" in str(
        spark.sql(f"SHOW PARTITIONS {jobs.TYPED_ACTIONS_TABLE}").first())


def test_rank_every_category_and_ad_on_dirty_rows(spark, odd, duck_odd):
    from clickloom.plans import ads, categories
    from clickloom.sources.tables import read_table
    actions = read_table(spark, odd, "user_visit_action")
    assert_same(categories.top_categories(actions, None), duck_odd,
                categories_sql.top_categories_sql(categories_sql.WHOLE_TABLE, 10 ** 9),
                "all categories")
    clicks = jobs.parse_ad_clicks(spark, odd)
    all_ads = ads_sql.VALID_CLICKS_SQL + ads_sql._TOP_ADS.format(source="clicks").replace(
        "QUALIFY rank <= 3", "")
    assert_same(ads.top_ads_per_area(clicks, None), duck_odd, all_ads, "all ads")
