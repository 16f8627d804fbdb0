"""Unsupervised detection of offers with an anomalous price or discount for their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from listinglake.ml.features import (
    NUMERIC_FEATURES,
    MODEL_ATTRIBUTES,
    with_model_inputs,
)
from listinglake.ml.price_model import LOG_PRICE
from listinglake.ml.regression import Model, fit_regression
from listinglake.operators.ordered import ROW_COUNT, ROW_NUMBER, with_running_aggregates
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import get_latest_parts, priced, with_prices
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_tables

FLAGGED_PERCENT = 5
PRICE_RESIDUAL = f"({LOG_PRICE} - prediction)"
MARKUP = "ln(double(original_price) / current_price)"
# The interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349
# Floor the scale at 5% so that tiny price differences are not anomalies in a low-variance market.
MIN_SCALE = 0.05


def build_listing_inputs(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each listing's latest snapshot with price model features, checkpointed for reuse."""
    latest = with_prices(
        get_latest_parts(parts, *MODEL_ATTRIBUTES, "people_viewing"), prices
    )
    listing_cols = ["product_name", "people_viewing", "current_price", "original_price"]
    return checkpoint(
        with_model_inputs(latest).select(
            *SNAPSHOT_KEYS, *listing_cols, "traits", *NUMERIC_FEATURES
        )
    )


def build_offer_inputs(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the rows of ``build_listing_inputs`` that have a valid price."""
    return priced(build_listing_inputs(parts, prices))


def fit_anomaly_model(offers: DataFrame) -> Model | None:
    """Fit a price model and record the median and scale of residuals and markups in its card."""
    model = fit_regression(offers, LOG_PRICE)
    if model is None:
        return None
    quartiles = model.predict(offers).selectExpr(
        f"percentile_approx({PRICE_RESIDUAL}, array(0.25, 0.5, 0.75)) AS price_gap",
        f"percentile_approx({MARKUP}, array(0.25, 0.5, 0.75)) AS markup",
    )
    for name, values in quartiles.first().asDict().items():
        q1, median, q3 = values or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / STANDARD_NORMAL_IQR, MIN_SCALE)
        model.card[name] = {"centre": median, "spread": scale}
    return model


def score_offers(model: Model, offers: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the Euclidean norm of the robust price and markup z-scores.

    The markup term is capped at the score of a price five times too high, since an inflated
    original price misleads a buyer less than a wrong asking price does.
    """
    price_stats = model.card["price_gap"]
    markup_stats = model.card["markup"]
    price_z = (
        f"({PRICE_RESIDUAL} - {price_stats['centre']!r}D) / {price_stats['spread']!r}D"
    )
    markup_z = f"abs(nvl(({MARKUP} - {markup_stats['centre']!r}D) / {markup_stats['spread']!r}D, 0))"
    score = f"hypot({price_z}, least({markup_z}, ln(5) / {price_stats['spread']!r}D))"
    return model.predict(offers).withColumn("anomaly_score", expr(score))


def flag_anomalies(parts: DataFrame, prices: DataFrame, location: str) -> DataFrame:
    """Fit and save a model of the current offers, score them, and flag the highest-scoring 5%."""
    offers = build_offer_inputs(parts, prices)
    model = fit_anomaly_model(offers)
    if model is None:
        scored = offers.withColumn("anomaly_score", lit(0.0))
    else:
        model.save(parts.sparkSession, location)
        scored = score_offers(model, offers)
    scores = scored.select("ref_no", "current_price", "anomaly_score")
    aggregates = {"place": ROW_NUMBER, "offers": ROW_COUNT}
    return with_running_aggregates(
        scores, [], [desc("anomaly_score"), "ref_no"], aggregates
    ).selectExpr(
        *scores.columns, f"100 * (place - 1) < {FLAGGED_PERCENT} * offers AS flagged"
    )


def listing_anomaly_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score every current offer for price and discount anomalies."""
    parts, prices = read_tables(spark, data_dir, "silver_parts", "silver_prices")
    return flag_anomalies(
        parts, prices, location or new_output_path(spark, "anomaly-model")
    )
