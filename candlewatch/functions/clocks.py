"""Clock arithmetic that does not depend on the session time zone.

Poll and landing times are instants. The jobs need three calendars: the
UTC date of a poll (the ``as_of`` of trailing ranges), the Korean wall clock
(UTC+9, no daylight saving) for labels and poll days, and the feed's own day
key, which comes from the response text. Computing from ``unix_micros`` keeps
results identical whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
KST_OFFSET_HOURS = 9


def _wall_micros(ts: Column, offset_hours: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)


def offset_date(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant on a fixed-offset clock (UTC by default)."""
    days = F.floor(_wall_micros(ts, offset_hours) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column) -> Column:
    return offset_date(ts, 0)


def kst_date(ts: Column) -> Column:
    return offset_date(ts, KST_OFFSET_HOURS)


def clock_label(ts: Column, offset_hours: int = KST_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a fixed-offset clock; fractions are dropped."""
    micros = _wall_micros(ts, offset_hours)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    second_of_day = F.floor((micros - days * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND))

    def two(col: Column) -> Column:
        return F.lpad(col.cast("string"), 2, "0")

    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.concat(
        date_text, F.lit(" "),
        two(F.floor(second_of_day / 3600)), F.lit(":"),
        two(F.floor((second_of_day % 3600) / 60)), F.lit(":"),
        two(second_of_day % 60),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def poll_key(polled_at: Column, seq: Column) -> Column:
    """The total order of polls: by poll time, then by ``seq``."""
    return F.struct(polled_at.alias("polled_at"), seq.alias("seq"))
