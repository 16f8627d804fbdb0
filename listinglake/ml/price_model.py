"""Training and weekly retraining of the model that predicts fair prices from part attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listinglake.functions.dates import scraped_before
from listinglake.ml.features import (
    FIRST_TEST_WEEK,
    NUMERIC_FEATURES,
    TRAINING_CUTOFF,
    with_model_inputs,
)
from listinglake.ml.regression import Model, fit_regression
from listinglake.operators.grouping import get_first_per_key
from listinglake.operators.quantiles import compute_medians
from listinglake.schemas import DATE, DOUBLE, BOOLEAN, LONG, SNAPSHOT_KEYS, struct
from listinglake.session import run_concurrently
from listinglake.snapshots import priced, with_prices
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_tables

LOG_PRICE = "ln(current_price)"
PRICE_ERROR = f"abs(prediction - {LOG_PRICE})"
# A week's model is degraded if its error exceeds the previous model's by more than this factor.
MAX_ERROR_RATIO = 1.2
WEEKLY_RESULT_SCHEMA = struct(
    week_start=DATE,
    train_rows=LONG,
    test_rows=LONG,
    baseline_error=DOUBLE,
    model_error=DOUBLE,
    degraded=BOOLEAN,
)


def build_price_examples(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one example per listing, from its first priced snapshot, to avoid train/test leakage."""
    first_snapshots = get_first_per_key(
        priced(with_prices(parts, prices)), ["ref_no"], ["scraped_at"]
    )
    price_cols = ["current_price", "original_price"]
    return checkpoint(
        with_model_inputs(first_snapshots).select(
            *SNAPSHOT_KEYS, *price_cols, "traits", *NUMERIC_FEATURES
        )
    )


def predict_fair_prices(
    examples: DataFrame, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and save a model on examples before ``cutoff``, then reload it and score later ones."""
    spark = examples.sparkSession
    test_df = examples.filter(~scraped_before(cutoff))
    model = fit_regression(examples.filter(scraped_before(cutoff)), LOG_PRICE)
    if model is None:
        predictions = test_df.limit(0).withColumn("prediction", lit(0.0))
    else:
        model.card |= {
            "cutoff": cutoff,
            **compute_medians(model.predict(test_df), test_error=PRICE_ERROR),
        }
        model.save(spark, location)
        predictions = Model.load(spark, location).predict(test_df)
    return predictions.selectExpr(
        *SNAPSHOT_KEYS,
        "current_price AS actual_price",
        "exp(prediction) AS predicted_price",
    )


def retrain_weekly(
    examples: DataFrame, location: str, weeks: Sequence[date]
) -> DataFrame:
    """For each week, fit and save a model on all earlier examples and evaluate it on that week.

    Errors are medians of the absolute log ratio; the baseline always predicts the median price.
    """
    spark = examples.sparkSession

    def train_and_evaluate(week: date) -> tuple | None:
        train_df = examples.filter(scraped_before(week))
        test_df = examples.filter(
            ~scraped_before(week) & scraped_before(week + timedelta(weeks=1))
        )
        test_rows = test_df.count()
        model = fit_regression(train_df, LOG_PRICE) if test_rows else None
        if model is None:
            return None
        median_price = compute_medians(train_df, price="current_price")["price"]
        errors = compute_medians(
            model.predict(test_df),
            baseline_error=f"abs(ln({median_price!r}D / current_price))",
            model_error=PRICE_ERROR,
        )
        model.card |= {"cutoff": week, "test_rows": test_rows, **errors}
        model.save(spark, f"{location}/{week.isoformat()}")
        return week, model.card["training_rows"], test_rows, *errors.values()

    results = [
        result
        for result in run_concurrently(
            spark, train_and_evaluate, sorted(weeks)
        ).values()
        if result
    ]
    rows = [
        (*result, i > 0 and result[-1] > MAX_ERROR_RATIO * results[i - 1][-1])
        for i, result in enumerate(results)
    ]
    return create_literal_df(spark, rows, WEEKLY_RESULT_SCHEMA)


def fair_price_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the fair price model, and predict prices for the held-out listings."""
    examples = build_price_examples(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    return predict_fair_prices(
        examples, location or new_output_path(spark, "price-model"), cutoff
    )


def price_model_retraining(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = FIRST_TEST_WEEK,
) -> DataFrame:
    """Retrain the price model for four weeks from ``cutoff``, and flag any degraded weeks."""
    examples = build_price_examples(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    weeks = [cutoff + timedelta(weeks=offset) for offset in range(4)]
    return retrain_weekly(
        examples, location or new_output_path(spark, "price-models"), weeks
    )
