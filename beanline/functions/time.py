"""Event-time helpers. Orders carry event time as epoch milliseconds (``ts_ms``)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def event_time(millis: str | Column = "ts_ms") -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    col = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_millis(col)


def event_date(millis: str | Column = "ts_ms") -> Column:
    """UTC calendar date of epoch milliseconds (the session runs in UTC)."""
    return F.to_date(event_time(millis))


def with_event_time(df: DataFrame, millis: str = "ts_ms", time_col: str = "event_time",
                    date_col: str | None = "event_date") -> DataFrame:
    """Add the event timestamp and, optionally, its UTC date."""
    out = df.withColumn(time_col, event_time(millis))
    if date_col:
        out = out.withColumn(date_col, F.to_date(F.col(time_col)))
    return out


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Year, month, day, weekday (Sunday = 1), day of year and hour of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
        "weekday": F.dayofweek(col),
        "day_of_year": F.dayofyear(col),
        "hour": F.hour(col),
    }


def day_boundaries(date: str | Column) -> dict[str, Column]:
    """Midnight of the previous, same and next day of a date, as timestamps."""
    col = F.col(date) if isinstance(date, str) else date
    return {
        "previous_midnight": F.date_sub(col, 1).cast("timestamp"),
        "midnight": col.cast("timestamp"),
        "next_midnight": F.date_add(col, 1).cast("timestamp"),
    }


def processing_stamp() -> dict[str, Column]:
    """The processing instant, its date and the session time zone (one value per query)."""
    return {
        "processed_at": F.current_timestamp(),
        "processed_date": F.current_date(),
        "session_zone": F.current_timezone(),
    }


def local_wall_time(ts: str | Column, zone: str | Column) -> Column:
    """The wall-clock time of an instant in a zone, as TIMESTAMP_NTZ; the session stays UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, col.cast("timestamp_ntz"))


def millis_in_dates(millis: str | Column, dates: Iterable[_dt.date | str]) -> Column:
    """Predicate: the UTC date of ``millis`` is one of ``dates``.

    Written as ranges on the raw column so Parquet row groups can be skipped by
    their statistics, rather than as a function of the column.
    """
    col = F.col(millis) if isinstance(millis, str) else millis
    pred = None
    epoch = _dt.date(1970, 1, 1)
    for d in dates:
        day = _dt.date.fromisoformat(d) if isinstance(d, str) else d
        start = (day - epoch).days * MS_PER_DAY
        term = (col >= F.lit(start)) & (col < F.lit(start + MS_PER_DAY))
        pred = term if pred is None else pred | term
    return pred if pred is not None else F.lit(False)
