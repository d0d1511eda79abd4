"""Timestamp parsing and formatting; the session zone must be UTC (see session.prepare)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote trade times: four-digit year, other fields one or two digits, literal T and Z.
UTC_SECOND_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$"
# Summary sample times: exactly yyyy-MM-ddTHH:mm:ssZ.
UTC_SECOND_EXACT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

ISO_SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_utc_second(text: Column) -> Column:
    """``yyyy-M-dTH:m:sZ`` with unpadded fields allowed; null unless it names a
    real UTC date and time (no 30 February, hour 24 or second 60)."""
    return F.when(
        text.rlike(UTC_SECOND_LOOSE),
        F.try_to_timestamp(text, F.lit("yyyy-M-d'T'H:m:s'Z'")),
    )


def parse_utc_second_strict(text: Column) -> Column:
    """Exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a real UTC time, else null."""
    return F.when(
        text.rlike(UTC_SECOND_EXACT),
        F.try_to_timestamp(text, F.lit(ISO_SECOND_FORMAT)),
    )


def iso_second_text(ts: Column) -> Column:
    """A timestamp written ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.date_format(ts, ISO_SECOND_FORMAT)


def time_of_day_label(ts: Column) -> Column:
    """Chart axis label: time of day as ``HH:mm:ss`` in UTC."""
    return F.date_format(ts, "HH:mm:ss")


def time_of_day_label_from_seconds(epoch_seconds: Column) -> Column:
    """The same label for a point whose time is given as epoch seconds."""
    return time_of_day_label(F.timestamp_seconds(epoch_seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with the microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def truncate_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def truncate_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)
