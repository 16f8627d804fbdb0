"""Column expressions for calendar periods and for parsing freight quote dates and durations."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    expr,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    replace,
    substring,
    trim,
    when,
    year,
)

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_AND_DAY = r"^[a-z]{3} [0-9]{1,2}\z"
DELIVERY_ESTIMATE = r"^ *([0-9]{1,4}) *(?:- *([0-9]{1,4}) *)?(?:day|week)s? *\z"


def scrape_date() -> Column:
    """Return the date of ``scraped_at``."""
    return expr("to_date(scraped_at)")


def scraped_before(day: date) -> Column:
    """Build a filter for ``scraped_at`` before the start of ``day`` that supports pushdown."""
    return expr(f"scraped_at < TIMESTAMP'{day.isoformat()}'")


def scraped_on(days: Collection[date], max_ranges: int | None = None) -> Column:
    """Build a filter for ``scraped_at`` on any of ``days``, using ranges that support pushdown.

    With ``max_ranges``, ranges are merged across the smallest gaps to keep the predicate short,
    so dates in those gaps also match.
    """
    days = sorted(set(days))
    gaps = [(end, start) for end, start in pairwise(days) if (start - end).days > 1]
    if max_ranges is not None:
        gaps = sorted(nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    ranges = [
        f"scraped_at >= TIMESTAMP'{start}' AND scraped_at < TIMESTAMP'{end}' + INTERVAL 1 DAY"
        for start, end in batched(chain(days[:1], *gaps, days[-1:]), 2)
    ]
    return expr(" OR ".join(ranges) or "false")


def week_start() -> Column:
    """Return the Monday on or before ``scraped_at``."""
    return expr("trunc(to_date(scraped_at), 'week')")


def month_start() -> Column:
    """Return the first day of the month of ``scraped_at``."""
    return expr("trunc(to_date(scraped_at), 'month')")


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as ISO 8601 without a time zone, omitting microseconds if zero."""
    return replace(date_format(column, ISO_MICROSECONDS), lit(".000000"))


def parse_quote_date(column: str) -> Column:
    """Parse a quote date such as '2026-07-20' or 'Jul 20'; return null for other formats.

    A date without a year resolves to its first occurrence in the 365 days from the scrape date.
    """
    text = lower(trim(column))
    reference_date = scrape_date()
    month = find_in_set(substring(text, 1, 3), lit(",".join(MONTHS)))
    day = substring(text, 5, 2)
    this_year, next_year = (
        concat_ws("-", year(reference_date) + offset, month, day).try_cast("date")
        for offset in (0, 1)
    )
    inferred_date = when(this_year >= reference_date, this_year).when(
        next_year <= reference_date + 365, next_year
    )
    return when(text.rlike(MONTH_AND_DAY), inferred_date).when(
        text.rlike(FULL_DATE) & ~text.startswith("0000"), text.try_cast("date")
    )


def transit_days(departure: str, arrival: str) -> Column:
    """Return days from departure to arrival, or null if either is null or arrival is earlier."""
    return expr(f"if({arrival} >= {departure}, datediff({arrival}, {departure}), NULL)")


def parse_delivery_days(column: str) -> tuple[Column, Column]:
    """Parse an estimate such as '25-31 days' or '1 week' into minimum and maximum days."""
    text = lower(column)
    lower_bound, upper_bound = (
        regexp_extract(text, DELIVERY_ESTIMATE, n).try_cast("int") for n in (1, 2)
    )
    days_per_unit = when(text.contains("week"), 7).otherwise(1)
    return (
        lower_bound * days_per_unit,
        coalesce(upper_bound, lower_bound) * days_per_unit,
    )
