"""A task's later run replaces its earlier one; a bad task reads no data."""

from __future__ import annotations

import pytest

from clickloom.tasks import run_offline_report

TASK = '{startDate: "2019-06-01", endDate: "2019-06-30", targetPageFlow: "1,2,3"}'


def values(report):
    return {(r.task_id, r.result, r.item, r.measure): r.value for r in report.collect()}


@pytest.mark.parametrize("task", ["{startDate:", "[1]", '{"colour": "red"}', '{"startAge": "old"}'])
def test_a_bad_task_fails_before_data_is_read(spark, tmp_path, task):
    with pytest.raises(ValueError):
        run_offline_report(None, None, task, "7", str(tmp_path))
