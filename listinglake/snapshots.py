"""Common views over the silver tables, used as inputs by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listinglake.operators.grouping import get_latest_per_key
from listinglake.schemas import SNAPSHOT_KEYS


def with_prices(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join prices on the snapshot key, leaving nulls for snapshots without a price row."""
    return parts.drop("id").join(prices.drop("id"), SNAPSHOT_KEYS, "left")


def get_latest_parts(parts: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot of each listing, with its keys and ``columns``."""
    return get_latest_per_key(
        parts.select(*SNAPSHOT_KEYS, *columns), ["ref_no"], "scraped_at"
    )


def get_current_offers(parts: DataFrame, prices: DataFrame, *columns: str) -> DataFrame:
    """Return listings whose latest snapshot has a positive price, with ``columns`` and price columns."""
    return priced(with_prices(get_latest_parts(parts, *columns), prices))


def priced(df: DataFrame) -> DataFrame:
    """Filter to rows with a positive price. Null and zero both mean the seller listed no price."""
    return df.filter("current_price > 0")
