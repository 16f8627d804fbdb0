"""Column expressions for monetary amounts and currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

DEFAULT_CURRENCY = "$"


def currency_or_default() -> Column:
    """Return the ``currency`` column, defaulting to dollars when null or empty."""
    return expr(f"coalesce(nullif(currency, ''), '{DEFAULT_CURRENCY}')").alias(
        "currency"
    )


def exact_mean(column: str) -> Column:
    """Compute the mean as a double from an exact sum, so it is independent of partitioning."""
    return expr(f"try_divide(double(sum({column})), count({column}))")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles to avoid intermediate decimal rounding."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def discount_ratio() -> Column:
    """Return the fraction off the original price; null unless 0 < current < original price."""
    is_discounted = expr("original_price > current_price AND current_price > 0")
    return when(
        is_discounted, ratio("original_price - current_price", "original_price")
    )


def is_price_drop(price: str, previous_price: str) -> Column:
    """Check whether a price is at most 95% of a previous price, using exact decimal arithmetic."""
    return expr(f"{price} * 100 <= {previous_price} * 95")


def price_aggregates(column: str = "price") -> list[Column]:
    """Return the ``avg_price``, ``min_price`` and ``max_price`` aggregate expressions."""
    return [
        exact_mean(column).alias("avg_price"),
        F.min(column).alias("min_price"),
        F.max(column).alias("max_price"),
    ]
