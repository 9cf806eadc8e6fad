"""Calendar dates from text parts and local-midnight rendering in a zone."""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.text import INTEGER_PATTERN, trim_space


def integer_text_value(trimmed: Column, known: Column | None = None) -> Column:
    """A trimmed text read as a base-10 int (leading zeros allowed), else null.

    Where ``known`` is true the text is a sign and digits and isn't matched again.
    """
    valid = trimmed.rlike(INTEGER_PATTERN)
    return F.when(valid if known is None else known | valid, trimmed.try_cast("int"))


def integer_field(c: Column) -> Column:
    """A text field with surrounding white space removed, read as a base-10 int."""
    return integer_text_value(trim_space(c))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three integer columns, null when they form no real date."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


def date_from_text_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three text fields, null when any is not an integer."""
    return date_from_parts(integer_field(year), integer_field(month), integer_field(day))


@lru_cache(maxsize=1)
def zone_names() -> tuple[str, ...]:
    """IANA time-zone names known to this installation."""
    names = set(zoneinfo.available_timezones())
    # Entries of the zone database that are not zones, or that the JVM lacks.
    names -= {"Factory", "localtime", "ROC"}
    names.add("UTC")
    return tuple(sorted(names))


def is_valid_zone(zone: Column) -> Column:
    """True when the column holds an IANA time-zone name."""
    return zone.isNotNull() & zone.isin(list(zone_names()))


def _offset_text(seconds: Column) -> Column:
    """``Z`` for zero, else ``+hh:mm`` or ``-hh:mm``."""
    magnitude = F.abs(seconds)
    hours = F.lpad((magnitude / 3600).cast("int").cast("string"), 2, "0")
    minutes = F.lpad(((magnitude % 3600) / 60).cast("int").cast("string"), 2, "0")
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(seconds == 0, F.lit("Z")).otherwise(F.concat(sign, hours, F.lit(":"), minutes))


def local_midnight_iso(date: Column, zone: Column) -> Column:
    """Render the start of ``date`` in ``zone`` as ISO-8601 with the offset in force.

    For example 2009-04-30 in Pacific/Auckland gives
    ``2009-04-30T00:00:00.000+12:00`` and in UTC ``2009-04-30T00:00:00.000Z``.
    Null when the zone is not a valid name.
    """
    wall = date.cast("timestamp_ntz")
    instant_utc = F.convert_timezone(zone, F.lit("UTC"), wall)
    local = F.convert_timezone(F.lit("UTC"), zone, instant_utc)
    offset = F.timestamp_diff("SECOND", instant_utc, local)
    text = F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS"), _offset_text(offset))
    return F.when(is_valid_zone(zone), text)


def utc_midnight_iso(date: Column) -> Column:
    """Render the start of ``date`` in UTC, e.g. ``2009-04-30T00:00:00.000Z``."""
    return F.concat(date.cast("string"), F.lit("T00:00:00.000Z"))
