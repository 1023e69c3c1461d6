"""Test every query against its reference SQL and on empty tables."""

import pytest

from delayline.operators.ordered import MAX_GROUP_ROWS_KEY
from delayline.plans.freshness import MAX_LAG_SECONDS
from delayline.queries import named_queries
from delayline.queries.statements import list_sql_queries, load_sql
from tests.comparing import assert_matches_sql, assert_rows

QUERIES = named_queries()
ORDERED_QUERIES = {
    "average_delay_trend",
    "daily_delays_last_7_days",
    "on_time_trend",
    "route_hour_heatmap",
    "top_delayed_routes_30_days",
}
EMPTY_INPUT_RESULTS = {
    "stage_freshness": [
        (stage, None, None, 0, None, None, False) for stage in MAX_LAG_SECONDS
    ],
    "warehouse_catalog_script": [
        (1, "route_id", "string", False, 0),
        (2, "route_short_name", "string", False, 0),
        (3, "route_long_name", "string", False, 0),
        (4, "avg_delay_seconds", "double", False, 0),
        (5, "event_date", "date", True, 0),
    ],
    "warehouse_table_init": [("Table created successfully", 0, 0)],
}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result, data_dir, load_sql(name), ordered=name in ORDERED_QUERIES
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "block_knock_on_delay",
        "clean_vehicle_tracks",
        "complete_stop_times",
        "delays_from_positions",
        "headway_bunching",
        "missed_transfers",
        "propagate_stop_delays",
        "route_excess_wait",
        "segment_delay_gain",
        "stream_prediction_changes",
        "vehicle_standstills",
    ],
)
def test_query_matches_reference_sql_with_oversized_groups(
    spark, awkward_dir, settings, name
):
    settings({MAX_GROUP_ROWS_KEY: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, load_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert_rows(QUERIES[name](spark, empty_dir), EMPTY_INPUT_RESULTS.get(name, []))
