"""The regression used by the price, demand and anomaly models, and model persistence.

Prices and demand are multiplicative: a category factor, times a make factor, times a discount for
age. On a log scale that is a linear model, which MLlib solves in one pass over any number of rows,
where a tree ensemble would need hundreds.

Every categorical value gets a coefficient, regardless of cardinality. Coefficients of the most
frequent values are solved jointly by the normal equations. Those of rare values are stored in
lookup tables, each a regularized mean of the partial residuals. The two parts are fitted
alternately (backfitting).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from listinglake.ml.features import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from listinglake.sources.storage import StoragePath, stage
from listinglake.sources.versions import VersionStore

# Caps the size of the normal equations. Values beyond the cap get coefficients by backfitting.
MAX_JOINT_FEATURES = 1_000
# Number of alternating joint and rare-value fits. Only applies when there are rare values.
BACKFITTING_ITERATIONS = 4
# L2 penalty, expressed as the number of pseudo-examples shrinking each coefficient towards 0.
RIDGE_PENALTY = 4.0
# From the second fit on, an example with a log-scale residual of this size gets half weight.
OUTLIER_SCALE = 0.5
MODEL_CARD_FILE = "card.json"


@dataclass
class Model:
    """A fitted pipeline with its model card and rare-value coefficients.

    ``card`` holds parameters and error metrics. ``levels`` maps each categorical feature that has
    rare values to a ``(trait, level)`` coefficient table.
    """

    pipeline: PipelineModel
    card: dict[str, Any] = field(default_factory=dict)
    levels: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, on the scale of the label. Unseen categorical values are ignored."""
        predictions = self.pipeline.transform(df).select(*df.columns, "prediction")
        for feature, coefficients in self.levels.items():
            vocabulary = self.pipeline.stages[0].vocabulary
            predictions = _with_rare_coefficient(
                predictions, feature, coefficients, vocabulary
            )
        return predictions.select(
            *df.columns, _total_prediction(self.levels).alias("prediction")
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a new version at ``location``."""
        card_json = json.dumps(self.card, indent=2, default=str)
        with VersionStore(spark, location).writing() as path:
            self.pipeline.save(f"{path}/pipeline")
            for feature, coefficients in self.levels.items():
                coefficients.write.parquet(f"{path}/levels/{feature}")
            StoragePath(spark, f"{path}/{MODEL_CARD_FILE}").create(card_json)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Model:
        """Load the latest model version from ``location``."""
        version = StoragePath(spark, VersionStore(spark, location).latest())
        rare_coefficients = {
            entry.name: spark.read.parquet(entry.path)
            for entry in version.glob("levels/*")
        }
        card = json.loads((version / MODEL_CARD_FILE).read_text())
        return cls(
            PipelineModel.load(f"{version.path}/pipeline"), card, rare_coefficients
        )


def fit_regression(
    examples: DataFrame,
    label: str,
    numeric_features: Sequence[str] = tuple(NUMERIC_FEATURES),
) -> Model | None:
    """Fit a ridge regression of ``label`` (a SQL expression) on ``traits`` and ``numeric_features``.

    The fit is iteratively reweighted to down-weight large residuals, so that mistyped prices do not
    bias it. ``examples`` is read several times and should be cheap to scan. Returns None if it is
    empty.
    """
    df = examples.selectExpr(
        "traits", *numeric_features, f"double({label}) AS target", "1D AS weight"
    )
    row_count = df.count()
    if not row_count:
        return None
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="counts", vocabSize=MAX_JOINT_FEATURES
    ).fit(df)
    encoders = [
        vectorizer,
        VectorAssembler(inputCols=["counts", *numeric_features], outputCol="features"),
    ]
    ridge = LinearRegression(
        solver="normal",
        regParam=RIDGE_PENALTY / row_count,
        standardization=False,
        weightCol="weight",
    )
    vocabulary = vectorizer.vocabulary
    backfit_features = (
        _find_rare_value_attributes(df, vocabulary)
        if len(vocabulary) == MAX_JOINT_FEATURES
        else []
    )
    rare_coefficients: dict[str, DataFrame] = {}
    for _ in range(BACKFITTING_ITERATIONS if backfit_features else 2):
        partial_residual = col("target") - _total_prediction(
            rare_coefficients, start=lit(0.0)
        )
        encoded = PipelineModel(encoders).transform(
            df.withColumn("label", partial_residual)
        )
        linear_model = ridge.fit(encoded)
        df = linear_model.transform(encoded).select(*df.columns, "prediction")
        for feature in backfit_features:
            other_terms = _total_prediction(
                [other for other in rare_coefficients if other != feature]
            )
            rare_coefficients[feature] = stage(
                _fit_rare_coefficients(
                    df, feature, col("target") - other_terms, vocabulary
                )
            )
            df = stage(
                _with_rare_coefficient(
                    df, feature, rare_coefficients[feature], vocabulary
                )
            )
        scaled_residual = (
            col("target") - _total_prediction(rare_coefficients)
        ) / OUTLIER_SCALE
        df = df.withColumn("weight", 1 / (1 + scaled_residual * scaled_residual)).drop(
            "prediction"
        )
    card = {
        "label": label,
        "measures": list(numeric_features),
        "training_rows": row_count,
        "prior_examples": RIDGE_PENALTY,
        "outlier_scale": OUTLIER_SCALE,
    }
    return Model(PipelineModel([*encoders, linear_model]), card, rare_coefficients)


def _feature_token(feature: str) -> Column:
    return expr(f"get(filter(traits, trait -> startswith(trait, '{feature}=')), 0)")


def _total_prediction(features: Iterable[str], start: Column | None = None) -> Column:
    """Add the rare-value coefficients of ``features`` to ``start`` (default: ``prediction``)."""
    start = col("prediction") if start is None else start
    return sum((col(f"{feature}_level") for feature in features), start)


def _find_rare_value_attributes(df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Return the categorical features that have values outside ``vocabulary``."""
    rare_tokens = df.select(explode("traits").alias("trait")).filter(
        ~col("trait").isin(vocabulary)
    )
    feature_rows = (
        rare_tokens.select(substring_index("trait", "=", 1)).distinct().collect()
    )
    return [feature for feature in CATEGORICAL_FEATURES if (feature,) in feature_rows]


def _fit_rare_coefficients(
    df: DataFrame, feature: str, residual: Column, vocabulary: list[str]
) -> DataFrame:
    """Fit ridge coefficients for a feature's rare values, holding all other coefficients fixed."""
    penalty = RIDGE_PENALTY / CATEGORICAL_FEATURES[feature][1] ** 2
    rare_df = df.withColumn("trait", _feature_token(feature)).filter(
        ~col("trait").isin(vocabulary)
    )
    coefficient = F.sum(col("weight") * residual) / (F.sum("weight") + penalty)
    return rare_df.groupBy("trait").agg(coefficient.alias("level"))


def _with_rare_coefficient(
    df: DataFrame, feature: str, coefficients: DataFrame, vocabulary: list[str]
) -> DataFrame:
    # Only in-vocabulary values can be hot keys. They never match the lookup, so any salt is safe.
    salt = when(col("trait").isin(vocabulary), xxhash64(*df.columns)).otherwise(0)
    with_token = df.withColumn("trait", _feature_token(feature))
    salted = with_token.withColumn("trait", struct("trait", salt))
    lookup = coefficients.select(
        struct("trait", lit(0).cast("long")).alias("trait"), "level"
    )
    joined = salted.join(lookup, "trait", "left")
    return joined.withColumn(f"{feature}_level", expr("nvl(level, 0)")).drop(
        "trait", "level"
    )
