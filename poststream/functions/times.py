"""Time parsing and UTC bucketing that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload times the jobs accept: second precision, up to six fraction digits,
# and a UTC designator ('Z' or '+00:00').  Everything else reads as null.
EVENT_TIME_FORM = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)\z"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_time(c: Column) -> Column:
    """Strict UTC instant from payload text, or null (epoch numbers included)."""
    iso = F.regexp_replace(c, r"Z\z", "+00:00")
    return F.when(c.rlike(EVENT_TIME_FORM), F.try_to_timestamp(iso, F.lit(_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
