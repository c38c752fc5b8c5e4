"""Tests for the query plan properties that keep work proportional to input size."""

import re

import pytest

from airledger.catalog import REPORTS
from tests.support import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, most",
    [
        ("enrich_pollution_by_row_date", 0),
        ("list_input_objects", 0),
        ("preview_clean_weather", 0),
        ("daily_weather_summary", 1),
        ("approx_pm25_percentiles", 1),
        ("detect_pollution_spikes", 1),
        ("rolling_24h_pm25", 2),
        ("sensor_outages", 2),
        ("stuck_sensor_runs", 3),
    ],
)
def test_report_stays_within_shuffle_limit(spark, small_tables, capsys, name, most):
    plan = get_query_plan(REPORTS[name](spark, small_tables), capsys)
    assert count_shuffles(plan) <= most
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    plan = get_query_plan(REPORTS["pollution_episodes"](spark, small_tables), capsys)
    assert (
        "ReadSchema: struct<time_date:string,location_name:string,pm25:double>" in plan
    )
    assert "GreaterThanOrEqual(pm25,0.0)" in plan
    assert "StringStartsWith(object_key,pollution/)" in get_query_plan(
        REPORTS["list_input_objects"](spark, small_tables), capsys
    )


def test_per_user_limit_is_applied_before_join(spark, small_tables, capsys):
    plan = get_query_plan(REPORTS["first_todos_per_user"](spark, small_tables), capsys)
    assert plan.index("Join") < plan.index("WindowGroupLimit")


def test_timestamps_and_addresses_are_parsed_once(spark, small_tables, capsys):
    plan = get_query_plan(REPORTS["pollution_by_wind"](spark, small_tables), capsys)
    assert plan.count("RLIKE(") == plan.count("trim(") == 2


def test_response_json_is_parsed_once(spark, small_tables, capsys):
    assert (
        get_query_plan(REPORTS["visitor_surges"](spark, small_tables), capsys).count(
            "from_json("
        )
        == 1
    )
