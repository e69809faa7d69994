"""The dashboard's ticket filters.

Each filter is a single ``where`` on plain columns, so Catalyst pushes it into
the Parquet scan. Request values only ever enter as literals, never as SQL
text. An empty selection means "everything" and adds no predicate at all,
because ``isin([])`` would match nothing.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_day(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    # Logged requests use this form alone; fromisoformat also takes 20160101 and week dates.
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value, re.ASCII):
        raise ValueError(f"not a YYYY-MM-DD date: {value!r}")
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Filters:
    """One dashboard request: optional dates, selected codes and boroughs, meter flag.

    The date range applies only when both bounds are given; reversed bounds
    match nothing. ``include_meters`` turns the meter layer on only when it is
    exactly the text ``true``.
    """

    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None
    codes: tuple[str, ...] = field(default_factory=tuple)
    boroughs: tuple[str, ...] = field(default_factory=tuple)
    include_meters: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "codes", tuple(self.codes))
        object.__setattr__(self, "boroughs", tuple(self.boroughs))
        # Validate eagerly so a bad date fails before any job runs.
        self.date_range

    @property
    def date_range(self) -> tuple[dt.date, dt.date] | None:
        if self.start_date in (None, "") or self.end_date in (None, ""):
            return None
        return _as_day(self.start_date), _as_day(self.end_date)

    @property
    def meters_on(self) -> bool:
        return self.include_meters == "true"

    @classmethod
    def years(cls, start_year: int, end_year: int, **kwargs) -> "Filters":
        """Calendar years, as the dashboard's year pickers ask: Jan 1 to Dec 31."""
        return cls(dt.date(start_year, 1, 1), dt.date(end_year, 12, 31), **kwargs)


# The entry question of the dashboard: codes 4, 16, 17, 21 and 33 in
# Manhattan, Queens and the Bronx, 2016 through 2018.
FLAGSHIP = Filters("2016-01-01", "2018-12-31", ("4", "16", "17", "21", "33"), ("M", "Q", "BX"), "true")


def geocoded() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def date_between(start: dt.date, end: dt.date) -> Column:
    return F.col("issue_date").between(F.lit(start), F.lit(end))


def predicates(filters: Filters, columns: list[str] | None = None) -> list[Column]:
    """Predicates of a request, without the always-on coordinate test.

    When the input carries an ``issue_year`` partition column, the date range
    is repeated on it so that a year-partitioned store prunes whole folders.
    """
    found: list[Column] = []
    span = filters.date_range
    if span is not None:
        found.append(date_between(*span))
        if columns is not None and "issue_year" in columns:
            found.append(F.col("issue_year").between(span[0].year, span[1].year))
    if filters.codes:
        found.append(F.col("violation_code").isin(list(filters.codes)))
    if filters.boroughs:
        found.append(F.col("boro").isin(list(filters.boroughs)))
    return found


def filter_geocoded(v: DataFrame) -> DataFrame:
    """Keep tickets that have both coordinates; 0.0 counts as a coordinate."""
    return v.where(geocoded())


def filter_date_range(v: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Inclusive issue-date range, applied only when both bounds are given."""
    span = Filters(start, end).date_range
    return v if span is None else v.where(date_between(*span))


def filter_year_range(v: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """January 1 of ``start_year`` through December 31 of ``end_year``."""
    return v.where(_all(predicates(Filters.years(start_year, end_year), v.columns)))


def filter_codes(v: DataFrame, codes) -> DataFrame:
    """Exact, byte-for-byte code membership; an empty selection keeps every row."""
    codes = list(codes)
    return v.where(F.col("violation_code").isin(codes)) if codes else v


def filter_boroughs(v: DataFrame, boroughs) -> DataFrame:
    """Exact borough-abbreviation membership; an empty selection keeps every row."""
    boroughs = list(boroughs)
    return v.where(F.col("boro").isin(boroughs)) if boroughs else v


def filter_combined(v: DataFrame, filters: Filters) -> DataFrame:
    """Coordinates always, plus whichever date, code and borough filters are given."""
    return v.where(_all([geocoded(), *predicates(filters, v.columns)]))


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


# Reference SQL of the filter queries, run by the tests in DuckDB.
_V = "SELECT issue_date, violation_code, latitude, longitude, boro, nta_name, city_council_district, community_district FROM parking_tickets"
SCAN_VIOLATIONS_SQL = _V
FILTER_GEOCODED_SQL = f"{_V} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
FILTER_DATE_RANGE_SQL = f"{_V} WHERE issue_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'"
FILTER_YEAR_RANGE_SQL = f"{_V} WHERE issue_date BETWEEN DATE '2017-01-01' AND DATE '2019-12-31'"
FILTER_CODES_SQL = f"{_V} WHERE violation_code IN ('4', '16', '17', '21', '33')"
FILTER_BOROUGHS_SQL = f"{_V} WHERE boro IN ('M', 'Q', 'BX')"
FILTER_COMBINED_SQL = (
    f"{_V} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
    " AND issue_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'"
    " AND violation_code IN ('4', '16', '17', '21', '33') AND boro IN ('M', 'Q', 'BX')"
)
