"""Time arithmetic that does not depend on the session time zone.

Envelope timestamps are instants; order times are zone-less wall clocks that
the producer wrote in UTC. Calendar days and hours of an instant are taken in
UTC from its microseconds since the epoch, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour of an instant, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def wall_clock_seconds(ntz: Column) -> Column:
    """Whole seconds since the epoch of a zone-less time read as UTC."""
    return (
        F.unix_date(F.to_date(ntz)).cast("bigint") * 86_400
        + F.hour(ntz) * 3_600
        + F.minute(ntz) * 60
        + F.floor(F.second(ntz)).cast("bigint")
    )


def lag_seconds(record_time: Column, order_time: Column) -> Column:
    """Record time minus order time (read as UTC), floored to whole seconds."""
    return F.floor(F.unix_micros(record_time) / MICROS_PER_SECOND).cast("bigint") - wall_clock_seconds(order_time)


def hour_start(ntz: Column) -> Column:
    """The clock hour of a zone-less time, whatever the session's time zone skips or repeats."""
    return F.concat(F.substring(ntz.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def monday(d: Column) -> Column:
    """Monday of the week of a date or zone-less time."""
    return F.date_trunc("week", d).cast("date")
