"""Parse numeric donor vehicle attributes from text. Unrecognized formats return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    trim,
    when,
)

from listinglake.functions.text import normalize_digits

REGISTRATION = r"^([0-9]{4})(?:/(?:-|(0?[1-9]|1[0-2])))?\z"
MILEAGE = r"^([0-9,]+) *(?:km|miles)?\z"
CUBIC_CENTIMETRES = r"^([0-9,]+) *cc\z"
LITRES = r"^([0-9]+(?:\.[0-9]{1,4})?)[0-9]* *l\z"
KILOMETRES_PER_MILE = "1.609344"


def registration_year() -> Column:
    """Extract the year from ``reg_year_month``, formatted as '2014', '2014/-' or '2014/3'."""
    return regexp_extract(_normalize_text("reg_year_month"), REGISTRATION, 1).try_cast(
        "int"
    )


def registration_month() -> Column:
    """Extract the month from ``reg_year_month``, or null if it is missing or invalid."""
    return regexp_extract(_normalize_text("reg_year_month"), REGISTRATION, 2).try_cast(
        "int"
    )


def leading_year() -> Column:
    """Parse the four leading ASCII digits of ``reg_year_month``, ignoring any suffix."""
    return regexp_extract("reg_year_month", "^[0-9]{4}", 0).try_cast("int")


def vehicle_age(year: Column) -> Column:
    """Return the years from ``year`` to the scrape year, or null if negative."""
    age = F.year("scraped_at") - year
    return when(age >= 0, age)


def mileage_km() -> Column:
    """Parse ``mileage`` ('84,000 km', '52,500 miles' or a bare number) into whole kilometres."""
    text = _normalize_text("mileage")
    km_per_unit = when(text.endswith("miles"), expr(KILOMETRES_PER_MILE)).otherwise(1)
    return _round_to_int(
        _extract_number(text, MILEAGE) * km_per_unit.cast("decimal(7,6)")
    )


def engine_cc() -> Column:
    """Parse ``engine_size`` ('1,500cc' or '1.5L') into whole cubic centimetres."""
    text = _normalize_text("engine_size")
    return _round_to_int(
        coalesce(
            _extract_number(text, CUBIC_CENTIMETRES),
            _extract_number(text, LITRES) * 1000,
        )
    )


def _normalize_text(column: str) -> Column:
    return lower(trim(normalize_digits(column)))


def _extract_number(text: Column, pattern: str) -> Column:
    return replace(regexp_extract(text, pattern, 1), lit(",")).try_cast("decimal(16,4)")


def _round_to_int(number: Column) -> Column:
    return F.round(number).try_cast("int")
