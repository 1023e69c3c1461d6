"""Default parameters for the named queries, chosen for data captured from 4 to 13 March 2024.

Each query accepts overrides as arguments, and the CLI requires explicit dates. Jobs and reports
default to the current date instead.
"""

from datetime import UTC, date, datetime

FIRST_DATE = date(2024, 3, 4)
LAST_DATE = date(2024, 3, 13)
WORKDAY = date(2024, 3, 12)

# The latest date in the warehouse.
HISTORY_END = date(2024, 3, 5)

# Train/test split boundaries.
FIRST_TEST_RUN_DATE = date(2024, 3, 11)
LAST_FORECAST_TRAINING_DATE = date(2024, 2, 27)

RESTART_AT = datetime(2024, 3, 8, 23, 57, 30, tzinfo=UTC)
HEALTH_CHECK_AT = datetime(2024, 3, 13, 18, tzinfo=UTC)

LOCAL_ZONE = "America/New_York"
