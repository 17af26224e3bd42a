"""Column expressions used across the jobs; all are built-in Spark functions."""

from wearcast.functions.columns import (
    epoch,
    bucket_end,
    days_between,
    epoch_micros,
    floor_to_hour,
    hour_index,
    is_on_grid,
    nan_to_null,
    parse_time,
    safe_ratio,
)

__all__ = [
    "epoch",
    "bucket_end",
    "days_between",
    "epoch_micros",
    "floor_to_hour",
    "hour_index",
    "is_on_grid",
    "nan_to_null",
    "parse_time",
    "safe_ratio",
]
