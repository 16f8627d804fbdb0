"""Price recommendations that maximise each listing's expected revenue.

A listing is a single item, so its expected revenue is its price times its sale probability.

* The *market price* blends the predicted fair price with competitor prices. Competitors
  (``rivals``) are the current offers in the same category that the listing's page recommends.
* The *interest* is its viewer count relative to the category average, adjusted to a fair price.
* The odds of a sale fall as a power of the ratio of price to market price, with exponent
  *sensitivity*. They also depend on the interest, and on the seller's own price, which reflects
  the item's unobserved condition.

These effects are estimated from listing outcomes after a final, freely chosen price. With few or
no outcomes they stay close to a prior under which the market price is optimal at average interest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, log1p, when

from listinglake.graph.recommendations import build_category_edges
from listinglake.ml.anomalies import PRICE_RESIDUAL, build_listing_inputs
from listinglake.ml.price_model import LOG_PRICE
from listinglake.ml.regression import fit_regression
from listinglake.operators.grouping import get_latest_per_key
from listinglake.operators.joins import salted_join
from listinglake.schemas import DOUBLE, LONG, MONEY, STRING, struct
from listinglake.snapshots import priced
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import stage
from listinglake.sources.tables import read_optional_table, read_tables

# Weight of the fair price in the market price, as an equivalent number of competitors.
FAIR_PRICE_WEIGHT = 4
# Prices that deviate by more than this on the log scale are treated as data errors and ignored.
MAX_CREDIBLE_LOG_GAP = 1.0
# Ridge penalty: a category's elasticity is halved when its squared price gaps sum to this value.
ELASTICITY_PRIOR = 2.0
# Final prices were only tested within this factor of listed prices, so recommendations are
# clamped to the same range.
MAX_DEVIATION = 2.0
NEWTON_STEPS = 12
PRICE_RECOMMENDATION_SCHEMA = struct(
    ref_no=STRING,
    current_price=MONEY,
    fair_price=DOUBLE,
    rivals=LONG,
    market_price=DOUBLE,
    interest=DOUBLE,
    sensitivity=DOUBLE,
    recommended_price=MONEY,
    sale_chance_now=DOUBLE,
    sale_chance_recommended=DOUBLE,
)


class SaleCurve(NamedTuple):
    """Logistic regression coefficients for the sale probability. The defaults are the prior."""

    level: float = math.log(2)
    interest: float = 1.0
    own_gap: float = 0.0
    sensitivity: float = 3.0

    @staticmethod
    def inputs(price: str) -> list[str]:
        """Return the SQL feature expressions at ``price``, in coefficient order."""
        return ["1D", "ln(interest)", "own_gap", f"(ln(market_price) - ln({price}))"]

    def log_odds(self, price: str) -> str:
        return " + ".join(
            f"{w!r}D * {x}" for w, x in zip(self, self.inputs(price), strict=True)
        )

    def chance(self, price: str) -> str:
        return f"1 / (1 + exp(-({self.log_odds(price)})))"


def with_market_price(offers: DataFrame, similar: DataFrame) -> DataFrame:
    """Add ``rivals`` (the count of plausibly priced competitors), ``market_price`` and ``own_gap``.

    ``own_gap`` is the log ratio of the listing's price to the market price, or 0 if that price is
    missing or an outlier.
    """
    competitor_stats = (
        build_category_edges(similar, offers)
        .join(offers.select("ref_no", "fair_price"), "ref_no")
        .withColumn("rival_gap", expr("ln(price / fair_price)"))
        .filter(f"abs(rival_gap) < {MAX_CREDIBLE_LOG_GAP}")
        .groupBy("ref_no")
        .agg(count("*").alias("rivals"), F.sum("rival_gap").alias("rival_gaps"))
    )
    market_price = expr(
        f"fair_price * exp(rival_gaps / (rivals + {FAIR_PRICE_WEIGHT}))"
    )
    offers_with_stats = offers.join(competitor_stats, "ref_no", "left").fillna(
        0, ["rivals", "rival_gaps"]
    )
    own_gap = expr(
        f"if(abs(gap) < {MAX_CREDIBLE_LOG_GAP}, ln(current_price / market_price), 0)"
    )
    return offers_with_stats.withColumn("market_price", market_price).withColumn(
        "own_gap", own_gap
    )


def with_interest(offers: DataFrame) -> DataFrame:
    """Add ``interest`` (1 if unknown) and the category's price ``elasticity`` of viewer counts."""
    is_valid = expr(f"people_viewing >= 0 AND abs(gap) < {MAX_CREDIBLE_LOG_GAP}")
    observed = offers.withColumn("viewers", when(is_valid, log1p("people_viewing")))
    slope = f"regr_sxy(viewers, gap) / (regr_sxx(viewers, gap) + {ELASTICITY_PRIOR})"
    category_stats = observed.groupBy("product_name").agg(
        avg("viewers").alias("usual_viewers"), expr(f"least({slope}, 0) AS elasticity")
    )
    return (
        salted_join(observed, stage(category_stats), ["product_name"], "ref_no", "left")
        .fillna(0, ["elasticity"])
        .withColumn(
            "interest", expr("nvl(exp(viewers - elasticity * gap - usual_viewers), 1)")
        )
    )


def fit_sale_curve(offers: DataFrame, outcomes: DataFrame) -> SaleCurve:
    """Fit a logistic regression on each listing's latest outcome.

    Only sold or removed listings with a plausible final price are used. Each Newton step runs one
    aggregation, and the prior carries the weight of a few observations.
    """
    feature_exprs = SaleCurve.inputs("final_price")
    train_df = stage(
        get_latest_per_key(outcomes, ["ref_no"], "outcome_id")
        .filter("outcome IN ('sold', 'removed')")
        .join(offers, "ref_no")
        .filter(
            f"abs({feature_exprs[-1]}) < {MAX_CREDIBLE_LOG_GAP + math.log(MAX_DEVIATION)}"
        )
    )
    gradient_sql = ", ".join(
        f"nvl(sum((int(outcome = 'sold') - p) * {x}), 0)" for x in feature_exprs
    )
    hessian_sql = ", ".join(
        f"nvl(sum(p * (1 - p) * {x} * {y}), 0)"
        for x in feature_exprs
        for y in feature_exprs
    )
    weights = np.zeros(len(feature_exprs))
    identity = np.eye(len(feature_exprs))
    for _ in range(NEWTON_STEPS):
        predictions = train_df.withColumn(
            "p", expr(SaleCurve(*weights.tolist()).chance("final_price"))
        )
        gradient, hessian = predictions.selectExpr(
            f"array({gradient_sql})", f"array({hessian_sql})"
        ).first()
        posterior_gradient = np.array(gradient) + np.array(SaleCurve()) - weights
        step = np.linalg.solve(
            np.reshape(hessian, identity.shape) + identity, posterior_gradient
        )
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return SaleCurve(*weights.tolist())


def with_recommended_price(offers: DataFrame, curve: SaleCurve) -> DataFrame:
    """Add ``recommended_price`` and the sale probabilities at the current and recommended prices."""
    # Expected revenue peaks where the odds of a sale equal sensitivity - 1. If sensitivity <= 1,
    # it always increases with price, so use the upper bound.
    base_price = "market_price * exp(own_gap)"
    max_log_change = math.log(MAX_DEVIATION)
    log_change = f"{max_log_change}D"
    if curve.sensitivity > 1:
        log_change = f"({curve.log_odds(base_price)} - ln({curve.sensitivity - 1}D)) / {curve.sensitivity}D"
    optimal_price = f"{base_price} * exp(least(greatest({log_change}, -{max_log_change}D), {max_log_change}D))"
    clamped_price = f"least(greatest({optimal_price}, 0.01), 9999999999.99)"
    recommendations = offers.withColumn("recommended_price", expr(clamped_price))
    return recommendations.selectExpr(
        "*",
        f"{curve.sensitivity}D AS sensitivity",
        f"{curve.chance('current_price')} AS sale_chance_now",
        f"{curve.chance('recommended_price')} AS sale_chance_recommended",
    )


def recommend_prices(
    parts: DataFrame, prices: DataFrame, similar: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the price that maximises expected revenue for every listing, priced or not.

    The result is empty only if there are no priced listings to train on.
    """
    inputs = build_listing_inputs(parts, prices)
    model = fit_regression(priced(inputs), LOG_PRICE)
    if model is None:
        return create_literal_df(parts.sparkSession, [], PRICE_RECOMMENDATION_SCHEMA)
    listing_cols = ["ref_no", "product_name", "people_viewing", "current_price"]
    offers = stage(
        model.predict(inputs).selectExpr(
            *listing_cols, "exp(prediction) fair_price", f"{PRICE_RESIDUAL} gap"
        )
    )
    interest_scores = with_interest(offers).select("ref_no", "interest")
    features = stage(with_market_price(offers, similar).join(interest_scores, "ref_no"))
    return with_recommended_price(features, fit_sale_curve(features, outcomes)).to(
        PRICE_RECOMMENDATION_SCHEMA
    )


def dynamic_price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a revenue-maximising price for each listing, given demand and competing offers."""
    silver_tables = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_similar"
    )
    return recommend_prices(
        *silver_tables, read_optional_table(spark, data_dir, "listing_outcomes")
    )
