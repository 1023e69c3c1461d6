"""Tests for physical plan properties that affect scalability but don't show in query results."""

import re

import pytest

from delayline.queries import named_queries
from tests.datasets import MIDNIGHT


@pytest.fixture
def plan(spark, sample_dir):
    def explain(name: str) -> str:
        result_df = named_queries()[name](spark, sample_dir)
        return spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )

    return explain


@pytest.mark.parametrize(
    "name", ["event_quality_daily", "republished_windows", "route_hour_heatmap"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


def test_date_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("top_delayed_routes_30_days")
    assert "GreaterThanOrEqual(event_date,2024-02-04)" in plan_text
    assert "route_long_name" not in plan_text and "TakeOrderedAndProject" in plan_text


def test_service_date_range_is_pushed_down_to_event_scan(plan):
    assert f"GreaterThanOrEqual(poll_epoch,{MIDNIGHT + 3 * 3600})" in plan(
        "realtime_coverage"
    )


def test_unused_feed_message_fields_are_pruned(plan):
    (read_schema,) = re.findall("ReadSchema: .*", plan("zero_delay_bias"))
    assert "latitude" not in read_schema


@pytest.mark.parametrize("name", ["route_stratified_sample", "worst_stops_per_route"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["approx_delay_quantiles", "approx_heavy_late_routes"])
def test_sketches_need_one_shuffle(plan, name):
    assert len(re.findall(r"\(\d+\) Exchange", plan(name))) == 1
