"""Date handling that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def parse_iso_day(text: Column) -> Column:
    """``YYYY-MM-DD`` text as a date; null unless it is exactly that form and a real day."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def given(text: Column) -> Column:
    """A request parameter that is present: neither null nor empty text."""
    return text.isNotNull() & (text != F.lit(""))


def clock_hour(text: Column) -> Column:
    """Hour of day 0-23 from ``HHMM`` plus ``A``/``P`` text; null when malformed.

    ``0130P`` is 13 and ``1200A`` is 0; hours above 12 or minutes above 59 are
    malformed.
    """
    well_formed = text.rlike(r"^[0-9]{4}[AP]$")
    hour = F.substring(text, 1, 2).cast("int")
    minute = F.substring(text, 3, 2).cast("int")
    afternoon = F.substring(text, 5, 1) == F.lit("P")
    valid = well_formed & (hour <= F.lit(12)) & (minute <= F.lit(59))
    return F.when(valid, F.pmod(hour, F.lit(12)) + F.when(afternoon, F.lit(12)).otherwise(F.lit(0)))
