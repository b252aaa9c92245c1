"""String expressions for join keys, chart labels and months.

Dates are cast to strings because `date_format` depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

LANE_COLUMNS = ["pickup_location", "dropoff_location"]


def trip_key() -> Column:
    """Build the key that joins receipts to a load, e.g. '2025-03-09 to Town, RR'; null if the dropoff is null."""
    return expr("concat(string(load_date), ' to ', dropoff_location)")


def trip_label() -> Column:
    """Build a load's profit chart label, e.g. 'Town, RR (03-09)'; null if the dropoff is null."""
    return expr("concat(dropoff_location, ' (', right(string(load_date), 5), ')')")


def format_role_label() -> Column:
    """Build a trip comparison label: the role, followed by the dropoff on a new line if there is one."""
    return concat_ws("\n", "role", "dropoff_location")


def format_month(date_col: str) -> Column:
    """Format a date column as `yyyy-MM`."""
    return expr(f"substring_index(string({date_col}), '-', 2)")


def normalize_text(text_col: str) -> Column:
    """Lowercase a string column and trim leading and trailing spaces."""
    return expr(f"lower(trim({text_col}))")
