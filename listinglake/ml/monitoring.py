"""Weekly monitoring of the serving price model, with retraining triggered by error or new data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from listinglake.functions.dates import scraped_before, week_start
from listinglake.ml.price_model import LOG_PRICE, PRICE_ERROR, build_price_examples
from listinglake.ml.regression import Model, fit_regression
from listinglake.operators.quantiles import (
    compute_distribution,
    median,
    compute_medians,
)
from listinglake.schemas import DATE, DOUBLE, INT, LONG, STRING, struct
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import new_output_path, staging_scope
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import publish

FIRST_SERVED_WEEK = date(2026, 3, 2)
WEEK = timedelta(weeks=1)
WEEKLY_DECISION_SCHEMA = struct(
    week_start=DATE,
    model_version=INT,
    train_rows=LONG,
    test_rows=LONG,
    new_rows=LONG,
    baseline_error=DOUBLE,
    model_error=DOUBLE,
    decision=STRING,
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining thresholds for the latest-to-initial error ratio and new-to-training row ratio."""

    error_factor: float = 1.2
    volume_share: float = 0.25

    def decide(self, errors: list[float], new_rows: int, train_rows: int) -> str:
        """Return the reason to retrain ("degraded" or "volume"), or "keep".

        ``errors`` holds the version's weekly errors so far, or is empty if this week had no
        examples.
        """
        if errors and errors[-1] > self.error_factor * errors[0]:
            return "degraded"
        return "volume" if new_rows > self.volume_share * train_rows else "keep"


def monitor_model(
    examples: DataFrame,
    location: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
    week: date = FIRST_SERVED_WEEK,
) -> DataFrame:
    """Return a retraining decision for each week from ``week`` (a Monday) to the last example.

    Model versions are saved to ``models`` under ``location``, and degraded weeks to ``alerts``.
    Without examples before ``week``, no initial version can be trained and the result is empty.
    """
    weekly_counts = dict(examples.groupBy(week_start()).count().collect())
    cumulative_rows = sum(
        count for start, count in weekly_counts.items() if start < week
    )
    rows, version, decision = [], 0, "start"
    while cumulative_rows and week <= max(weekly_counts):
        if decision != "keep":
            version = version + 1
            train_rows = cumulative_rows
            errors = []
            notes = {"model_version": version, "reason": decision, **vars(policy)}
            metrics = _train_and_evaluate_version(
                examples, f"{location}/models", week, notes
            )
        test_rows = weekly_counts.get(week, 0)
        cumulative_rows += test_rows
        new_rows = cumulative_rows - train_rows
        baseline_error, model_error = (
            metrics.get((week, name)) for name in ("baseline", "model")
        )
        errors += [model_error] * bool(test_rows)
        decision = policy.decide(errors if test_rows else [], new_rows, train_rows)
        rows.append(
            (
                week,
                version,
                train_rows,
                test_rows,
                new_rows,
                baseline_error,
                model_error,
                decision,
            )
        )
        week += WEEK
    decisions = create_literal_df(examples.sparkSession, rows, WEEKLY_DECISION_SCHEMA)
    publish(decisions.filter("decision = 'degraded'"), f"{location}/alerts")
    return decisions


@staging_scope()
def _train_and_evaluate_version(
    examples: DataFrame, location: str, cutoff: date, notes: dict
) -> dict[tuple[date, str], float]:
    """Fit and save a model on data before ``cutoff``, then reload and evaluate it on later weeks."""
    spark = examples.sparkSession
    train_df = examples.filter(scraped_before(cutoff))
    model = fit_regression(train_df, LOG_PRICE)
    train_stats = compute_medians(
        model.predict(train_df),
        median_price="current_price",
        training_error=PRICE_ERROR,
    )
    model.card |= {"cutoff": cutoff, **notes, **train_stats}
    model.save(spark, location)

    predictions = Model.load(spark, location).predict(
        examples.filter(~scraped_before(cutoff))
    )
    baseline_error = f"abs(ln({train_stats['median_price']!r}D / current_price))"
    errors = predictions.withColumn("week", week_start()).selectExpr(
        "week",
        f"stack(2, 'baseline', {baseline_error}, 'model', {PRICE_ERROR}) AS (name, error)",
    )
    errors_by_week = compute_distribution(errors, ["week", "name"], "error").groupBy(
        "week", "name"
    )
    return {
        (week, name): error
        for week, name, error in errors_by_week.agg(median("error")).collect()
    }


def triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    error_factor: float = RetrainingPolicy.error_factor,
    volume_share: float = RetrainingPolicy.volume_share,
) -> DataFrame:
    """Evaluate the serving price model weekly, and retrain on degradation or enough new data."""
    examples = build_price_examples(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    location = location or new_output_path(spark, "serving-price-model")
    return monitor_model(
        examples, location, RetrainingPolicy(error_factor, volume_share)
    )
