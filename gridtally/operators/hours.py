"""Right-closed hourly windows and the row selections of the hourly summaries.

The window of hour T holds rows with ``T - 1 hour < created_at <= T``.  It is
shown as T, except that a midnight T is shown as 23:59:59 of the day before,
so that a day's last window belongs to that day.  The day-to-date totals of
hour T hold rows of the UTC day of ``T - 1 second`` created at or before T;
a row at exactly midnight is in the old day's last window but in the new
day's totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import columns as C


def as_hour(value: dt.datetime | str) -> dt.datetime:
    """A whole UTC hour, from a datetime or ISO text."""
    t = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if t.minute or t.second or t.microsecond:
        raise ValueError(f"{value!r} is not a whole hour")
    return t.replace(tzinfo=None)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def with_hour_end(results: DataFrame, created_at: str = "created_at") -> DataFrame:
    return results.withColumn("hour_end", C.hour_end(created_at))


def with_hour_window(df: DataFrame, hour_end: str = "hour_end") -> DataFrame:
    return df.withColumn("hour_window", C.hour_window_label(hour_end))


def label_hour_windows(results: DataFrame) -> DataFrame:
    """Each row with its window end and the window's display label."""
    return with_hour_window(with_hour_end(results))


def filter_last_hour(results: DataFrame, hour: dt.datetime) -> DataFrame:
    """Rows of the one-hour window ending at ``hour``."""
    t = ts_lit(as_hour(hour))
    return results.where((F.col("created_at") > t - C.one_hour()) & (F.col("created_at") <= t))


def filter_day_to_date(results: DataFrame, hour: dt.datetime) -> DataFrame:
    """Rows counted in the day-to-date totals reported at ``hour``."""
    t = as_hour(hour)
    day = (t - dt.timedelta(seconds=1)).date()
    start = dt.datetime.combine(day, dt.time())
    c = F.col("created_at")
    # A plain time range, so that it reaches the Parquet scan.  At midnight
    # the new day's first instant is excluded: it opens the next day's totals.
    upper = c < ts_lit(t) if t == start + dt.timedelta(days=1) else c <= ts_lit(t)
    return results.where((c >= ts_lit(start)) & upper)
