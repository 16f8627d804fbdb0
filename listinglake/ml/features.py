"""Feature engineering: model inputs from listing attributes, and a point-in-time feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, unix_date

from listinglake.functions import vehicles
from listinglake.functions.dates import scrape_date
from listinglake.functions.money import discount_ratio, ratio
from listinglake.operators.grouping import join_null_safe
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import priced
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import publish

# Default train/test split: models train on data scraped before this date and test on the rest.
TRAINING_CUTOFF = date(2026, 5, 1)
# The weekly jobs start on the first Monday after the cutoff.
FIRST_TEST_WEEK = date(2026, 5, 4)
MARKET_WINDOW_DAYS = 28

# Each categorical feature's SQL expression and token repeat count. Repeating a token n times
# weakens its regularisation by a factor of n**2, so even a rare category keeps its own price level.
CATEGORICAL_FEATURES = {
    "category": ("coalesce(product_name, title)", 8),
    "condition": ("item_condition", 4),
    "make": ("make", 3),
    "model": ("model", 1),
    "fuel": ("fuel", 1),
    "drive": ("drive", 1),
    "transmission": ("transmission", 1),
}
MODEL_ATTRIBUTES = [
    "product_name",
    "title",
    "item_condition",
    "make",
    "model",
    "fuel",
    "drive",
    "transmission",
    "reg_year_month",
    "mileage",
    "engine_size",
]
NUMERIC_FEATURES = ["decades_old", "lifetimes_driven", "engine_litres"]
LIFETIME_KM = 200_000


def with_model_inputs(parts: DataFrame) -> DataFrame:
    """Add ``traits``, an array of 'name=value' tokens, and the ``NUMERIC_FEATURES`` columns.

    A missing or out-of-range numeric value is imputed as 0 and marked with an indicator token, so
    that a model can learn a separate offset for it.
    """
    numeric_specs = {
        "decades_old": (vehicles.vehicle_age(vehicles.registration_year()) / 10, 6),
        "lifetimes_driven": (vehicles.mileage_km() / LIFETIME_KM, 5),
        "engine_litres": (vehicles.engine_cc() / 1000, 20),
    }
    raw_features = parts.withColumns(
        {name: expr for name, (expr, _) in numeric_specs.items()}
    )
    validity_checks = {
        name: f"nvl({name} <= {max_value}, false)"
        for name, (_, max_value) in numeric_specs.items()
    }
    token_exprs = [
        *(
            f"array_repeat(concat('{name}=', nvl(upper({expr}), '')), {repeats})"
            for name, (expr, repeats) in CATEGORICAL_FEATURES.items()
        ),
        *(
            f"array_repeat('{name}=', if({is_valid}, 0, 2))"
            for name, is_valid in validity_checks.items()
        ),
    ]
    imputed_cols = {
        name: F.expr(f"if({is_valid}, {name}, 0)")
        for name, is_valid in validity_checks.items()
    }
    return raw_features.withColumns(
        {"traits": F.expr(f"concat({', '.join(token_exprs)})"), **imputed_cols}
    )


def build_feature_table(
    parts: DataFrame, prices: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build point-in-time features for every priced snapshot, with no leakage from later scrapes.

    ``market_price`` is the mean price of the category's other listings over the preceding days. It
    subtracts the listing's own trailing totals from the category's, both computed from daily
    aggregates.
    """
    offers = checkpoint(
        parts.join(priced(prices), SNAPSHOT_KEYS).select(
            *SNAPSHOT_KEYS,
            "product_name",
            unix_date(scrape_date()).alias("day"),
            "current_price",
            vehicles.vehicle_age(vehicles.registration_year()).alias("vehicle_age"),
            vehicles.mileage_km().alias("mileage_km"),
            coalesce(discount_ratio(), lit(0.0)).alias("discount_ratio"),
        )
    )

    def compute_trailing_totals(prefix: str, *keys: str) -> DataFrame:
        trailing_window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rangeBetween(-MARKET_WINDOW_DAYS, -1)
        )
        return offers.groupBy(*keys, "day").agg(
            F.sum(F.sum("current_price")).over(trailing_window).alias(f"{prefix}_sum"),
            F.sum(count("*")).over(trailing_window).alias(f"{prefix}_count"),
        )

    first_seen = parts.groupBy("ref_no").agg(
        unix_date(F.min(scrape_date())).alias("first_day")
    )
    market_totals = compute_trailing_totals("market", "product_name")
    daily_totals = (
        compute_trailing_totals("own", "ref_no", "product_name")
        .join(first_seen, "ref_no")
        .join(market_totals, ["product_name", "day"], "left")
    )
    min_freight = shipping.groupBy(SNAPSHOT_KEYS).agg(F.min("price").alias("freight"))
    leave_one_out_totals = (
        "market_sum - nvl(own_sum, 0)",
        "market_count - nvl(own_count, 0)",
    )
    offers_with_freight = offers.join(min_freight, SNAPSHOT_KEYS, "left")
    return join_null_safe(
        offers_with_freight, daily_totals, ["ref_no", "product_name", "day"]
    ).select(
        *SNAPSHOT_KEYS,
        "current_price",
        "vehicle_age",
        "mileage_km",
        "discount_ratio",
        ratio("freight", "current_price").alias("shipping_ratio"),
        F.expr("day - first_day AS days_listed"),
        ratio(*leave_one_out_totals).alias("market_price"),
    )


def price_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and return the feature table: age, mileage, ratios and market price per snapshot."""
    silver_tables = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_shipping"
    )
    return publish(
        build_feature_table(*silver_tables),
        location or new_output_path(spark, "features"),
    )
