"""Physical plans: no Python evaluation or Cartesian product anywhere, and
the nodes the design relies on are present."""

from __future__ import annotations

import pytest

from clickloom import jobs

BATCH_JOBS = [name for name in dir(jobs)
              if not name.startswith("_") and callable(getattr(jobs, name))
              and getattr(getattr(jobs, name), "__module__", "") == "clickloom.jobs"
              and name != "action_table_overwrite"]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")

# Composing Unicode text needs Python, and the solver scores users against
# products in blocks.
NEEDED = {"search_keyword_results": {"ArrowEvalPython"},
          "product_recommendations": {"CartesianProduct", "BroadcastNestedLoopJoin"}}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian_nodes(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in set(FORBIDDEN) - NEEDED.get(name, set()):
        assert node not in plan, f"{name} plans {node}"


def test_top_sessions_limit_groups_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.top_sessions_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_top_categories_is_a_take_ordered_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_categories(spark, sf0001))


def test_date_range_reaches_the_scan(spark, sf0001):
    from clickloom.plans.categories import top_categories
    from clickloom.sources.actions import in_date_range
    from clickloom.sources.tables import read_table
    actions = in_date_range(read_table(spark, sf0001, "user_visit_action"),
                            "2025-06-01", "2025-06-30")
    plan = plan_text(top_categories(actions))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-06-01)" in plan
    # Only the columns the ranking reads are scanned.
    assert "ReadSchema: struct<date:string,click_category_id:bigint," \
           "order_category_ids:string,pay_category_ids:string>" in plan


def test_page_views_scan_reads_flow_pages_only(spark, sf0001):
    plan = plan_text(jobs.page_conversion(spark, sf0001))
    assert "PushedFilters: [In(page_id, [1,2,3,4,5,6])" in plan


def test_counts_aggregate_partially(spark, sf0001):
    plan = plan_text(jobs.ad_click_counts(spark, sf0001))
    assert "partial_count" in plan


def test_parameter_tables_are_built_in_the_jvm(spark, sf0001):
    # Flow steps come from a literal array, not from rows sent by Python.
    plan = plan_text(jobs.page_conversion(spark, sf0001))
    assert "ExistingRDD" not in plan and "Generate inline" in plan


def test_time_filters_pass_below_the_removal_of_copies(spark, sf0001):
    from clickloom import jobs
    plan = jobs.ad_click_trend(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("Filter")
    counts = jobs.ad_click_counts(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "Sort" not in counts
