"""Hand-worked cases for the batch analyses."""

from __future__ import annotations

import datetime as dt

import pytest
from clickloom.operators.conditions import TaskConditions
from clickloom.sources.actions import normalize_actions
from clickloom.sources.clicks import ad_click_rejects, encode_ad_clicks, parse_ad_clicks


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_wire_format_edge_cases(spark):
    # Made-up, deliberately malformed topic lines.
    lines = ["1 a b 2 3 extra", "1 a  b 2 3", "", "1 Delta Port City 2 3", "x a b 2 3",
             "1 a b guest 3", "-5 a b 2 3", "1 a b 2 3 ", "99999999999999999999 a b 2 3",
             "1 a b 9223372036854775807 3", "1 a b 9223372036854775808 3", "1 a b 2 3\n",
             "1 a b 2 +3", "1 a b 2 3\tx"]
    records = spark.createDataFrame([(0, i, dt.datetime(2020, 1, 1), line)
                                     for i, line in enumerate(lines)],
                                    "kafka_partition int, kafka_offset long, "
                                    "arrival_time timestamp, line string")
    valid = sorted(r["kafka_offset"] for r in parse_ad_clicks(records).collect())
    assert valid == [0, 6, 7, 9]


def test_task_conditions_read_lists_and_empty_values():
    task = TaskConditions.from_json('{"startDate": "", "endDate": null, "professionals": "a, b",'
                                    ' "city": [], "categoryIds": "1,2,", "targetPageFlow": "3,4"}')
    assert task.start_date is None and task.end_date is None
    assert task.professionals == ("a", " b") and task.city_ids is None
    assert task.category_ids == (1, 2) and task.target_page_flow == (3, 4)
    assert not task.has_user_conditions or task.professionals
    assert TaskConditions.from_json("{}").target_page_flow == (1, 2, 3, 4, 5, 6, 7)


def test_time_parameters():
    from clickloom.functions.columns import epoch_millis, interval_millis
    assert interval_millis("60 seconds") == 60_000 and interval_millis("1 hour") == 3_600_000
    assert interval_millis("10 minutes") == 600_000 and interval_millis(2) == 2000
    assert epoch_millis("2019-06-23 04:00:00") == 1561262400000
    assert epoch_millis("2019-06-23T06:00:00+02:00") == 1561262400000
    assert epoch_millis(dt.datetime(2019, 6, 23, 4)) == 1561262400000


def test_task_objects_with_bare_keys_and_unknown_keys():
    from clickloom.operators.conditions import TaskConditions
    task = TaskConditions.from_json('{startDate: "2019-06-01", endAge: 50, targetPageFlow: "1,2,3"}')
    assert (task.start_date, task.end_age, task.target_page_flow) == ("2019-06-01", 50, (1, 2, 3))
    with pytest.raises(ValueError, match="catgoryIds"):
        TaskConditions.from_json('{"catgoryIds": [1]}')


def test_side_outputs_are_stored(spark, sf0001):
    from clickloom import jobs
    jobs.normalize_actions(spark, sf0001)
    assert spark.table(jobs.UNREADABLE_ACTIONS_TABLE).count() == jobs.unreadable_actions(spark, sf0001).count()
    clicks = jobs.parse_ad_clicks(spark, sf0001)
    assert spark.table(jobs.CLICK_REJECTS_TABLE).count() == jobs.ad_click_rejects(spark, sf0001).count() > 0
    lines = jobs.encode_ad_clicks(spark, sf0001)
    assert spark.table(jobs.CLICK_LINES_TABLE).count() == lines.count() == clicks.count()
    sample = jobs.sample_sessions(spark, sf0001)
    assert spark.table(jobs.SESSION_SAMPLE_TABLE).count() == sample.count() > 0


def test_filtered_sample_holds_only_sessions_of_the_task(spark, sf0001):
    from clickloom import jobs
    kept = {r.session_id for r in jobs.filter_actions_by_conditions(spark, sf0001).select("session_id").collect()}
    sample = [r.session_id for r in jobs.sample_sessions_filtered(spark, sf0001).collect()]
    assert sample and len(sample) == len(set(sample)) and set(sample) <= kept
