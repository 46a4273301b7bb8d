"""Time parsing and exact day arithmetic as Column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO text accepted by the feeds: a date alone (midnight), or date, 'T' or one
# space, HH:MM:SS with an optional 1-6 digit fraction, then optionally 'Z' or
# an offset +HH:MM / -HH:MM. No offset means UTC.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?\z"
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_of_literal(as_of: datetime) -> Column:
    """The run clock as a TIMESTAMP literal (aware datetimes keep their instant)."""
    return F.lit(as_of).cast("timestamp")


def iso_timestamp(text: Column) -> Column:
    """Parse feed time text by the ISO rule; anything else, null or empty gives null.

    One regular-expression check per value; the accepted text is then given an
    explicit zone with plain string operations and cast (the cast rejects
    impossible dates such as Feb 30).
    """
    s = F.trim(text)
    date_only = F.length(s) == 10
    has_zone = s.endswith(F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    with_t = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 64))
    normalized = (
        F.when(date_only, F.concat(s, F.lit("T00:00:00Z")))
        .when(has_zone, with_t)
        .otherwise(F.concat(with_t, F.lit("Z")))
    )
    return F.when(s.rlike(ISO_PATTERN), normalized.try_cast("timestamp"))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def days_between(later: Column, earlier: Column, places: int) -> Column:
    """(later - earlier) in days, rounded half away from zero, as an exact DECIMAL."""
    diff = micros_between(later, earlier).cast("decimal(20,0)")
    return F.round(diff / F.lit(MICROS_PER_DAY).cast("decimal(12,0)"), places)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as DOUBLE."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_HOUR))


def add_hours(ts: Column, hours: Column) -> Column:
    """ts plus a (fractional) number of hours, to the microsecond."""
    micros = F.round(hours * F.lit(float(MICROS_PER_HOUR))).cast("long")
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def add_days(ts: Column, days) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days).cast("long") * F.lit(MICROS_PER_DAY))


def utc_iso_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' text of a timestamp (jobs run with a UTC session clock)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
