"""Column expressions shared by the operators (all built-in, JVM-side)."""

from hailcast.functions.columns import (
    city_filter,
    day_start,
    exact_mean,
    hour_bucket,
    is_cancelled,
    is_completed,
    rounded_mean,
    rounded_pct,
    weekday_monday0,
    weekday_sunday0,
    wants_all_cities,
)
