"""Primary key, foreign key and value checks for the timetable.

Checks are independent. An invalid row still satisfies foreign keys that reference it, so each error
is reported once instead of cascading to every dependent row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.geo import is_valid_position
from delayline.functions.times import is_timetable_time
from delayline.operators.joins import lookup_join

PRIMARY_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendars": ["service_id"],
}

# For each table, maps the problem code of a foreign key violation to the referenced table.
FOREIGN_KEYS = {
    "trips": {"unknown_route": "routes", "unknown_service": "calendars"},
    "stop_times": {"unknown_trip": "trips", "unknown_stop": "stops"},
}


def with_problems(timetable: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return a table with a ``problems`` array of failed checks, which is empty for valid rows."""
    df = timetable[table]
    primary_key = PRIMARY_KEYS[table]
    duplicate_keys = (
        df.groupBy(*primary_key)
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
    )
    joined = lookup_join(df, duplicate_keys, primary_key)
    violations = {
        "missing_key": ~all_not_null(*primary_key),
        "repeated_key": F.col("line_no") > F.col("first_line"),
    }
    for problem, ref_table in FOREIGN_KEYS.get(table, {}).items():
        ref_keys = timetable[ref_table].select(
            *PRIMARY_KEYS[ref_table], F.lit(True).alias(f"in_{ref_table}")
        )
        joined = lookup_join(joined, ref_keys.distinct(), PRIMARY_KEYS[ref_table])
        violations[problem] = F.col(f"in_{ref_table}").isNull()
    violations.update(_invalid_value_conditions(table))
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in violations.items())
    )
    return joined.select(*df.columns, F.array_compact(problems).alias("problems"))


def _invalid_value_conditions(table: str) -> dict[str, Column]:
    if table == "stops":
        return {
            "bad_coordinates": ~is_valid_position(F.col("stop_lat"), F.col("stop_lon"))
        }
    if table == "stop_times":
        arrival = F.col("arrival_time")
        departure = F.col("departure_time")
        return {"bad_time": ~is_timetable_time(arrival) | ~is_timetable_time(departure)}
    return {}
