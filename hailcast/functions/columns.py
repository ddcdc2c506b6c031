"""Scalar and aggregate column expressions.

Timestamps are wall-clock ``timestamp_ntz`` values. Truncation is done on their date
and hour fields, never through a zoned timestamp, so results do not depend on the
session time zone. Exact means and rates are computed in decimal arithmetic and only
converted to double at the end, so that rounding to two places is exact (halves away
from zero) rather than a rounding of an already rounded binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.schemas import CANCELLED, COMPLETED


def wants_all_cities(city: str | None) -> bool:
    """``None``, an empty string and ``'All'`` all mean "every city"."""
    return city is None or city == "" or city == "All"


def city_filter(df, city: str | None, column: str = "city"):
    """Keep rows whose ``column`` equals ``city`` exactly, unless every city is wanted."""
    if wants_all_cities(city):
        return df
    return df.where(F.col(column) == F.lit(city))


def hour_bucket(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return day_start(ts) + F.make_dt_interval(hours=F.hour(ts))


def day_start(ts: Column | str) -> Column:
    """Midnight of ``ts``'s calendar day, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast(T.DateType()).cast(T.TimestampNTZType())


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday 0 up to Sunday 6."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(ts.cast(T.DateType()))


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday with Sunday 0 up to Saturday 6."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(ts.cast(T.DateType())) - F.lit(1)


def is_completed(status: str = "ride_status") -> Column:
    return F.col(status) == F.lit(COMPLETED)


def is_cancelled(status: str = "ride_status") -> Column:
    return F.col(status) == F.lit(CANCELLED)


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-null decimals of ``x`` as an exact decimal quotient (null if none)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.try_divide(F.sum(x), F.count(x).cast(T.DecimalType(20, 0)))


def rounded_mean(x: Column | str, places: int = 2) -> Column:
    """Exact mean rounded half away from zero, as double."""
    return F.round(exact_mean(x), places).cast(T.DoubleType())


def rounded_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` for counts, rounded half away from zero, as double.

    Null when the denominator is zero.
    """
    num = (numerator * F.lit(100)).cast(T.DecimalType(20, 0))
    den = denominator.cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(num, den), places).cast(T.DoubleType())


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as an unrounded double; null for a zero denominator."""
    return F.try_divide(F.lit(100.0) * numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))
