"""Batch scoring of newly ingested records. Training and scoring share only the saved models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from listinglake.ingest.bronze import BRONZE_TABLE, parse_bronze_records
from listinglake.ingest.silver import SILVER_TABLES
from listinglake.ml import recommender
from listinglake.ml.anomalies import fit_anomaly_model, build_offer_inputs, score_offers
from listinglake.ml.features import NUMERIC_FEATURES, with_model_inputs
from listinglake.ml.price_model import LOG_PRICE, build_price_examples
from listinglake.ml.regression import Model, fit_regression
from listinglake.operators.joins import salted_join
from listinglake.schemas import DOUBLE, SNAPSHOT_KEYS, STRING, TIMESTAMP, struct
from listinglake.session import run_concurrently
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import new_output_path, stage, staging_scope
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import publish, read_published

SCORE_SCHEMA = struct(
    source_key=STRING,
    ref_no=STRING,
    scraped_at=TIMESTAMP,
    asking_price=DOUBLE,
    predicted_price=DOUBLE,
    anomaly_score=DOUBLE,
    recommended_ref_no=STRING,
)


@staging_scope()
def train_models(
    parts: DataFrame, prices: DataFrame, similar: DataFrame, location: str
) -> bool:
    """Train and save new versions of the ``price``, ``anomaly`` and ``recommendation`` models.

    Returns False without saving anything if silver has no priced listings to train on.
    """
    spark = parts.sparkSession
    examples = build_price_examples(parts, prices)
    if examples.isEmpty():
        return False

    def train_price_model(path: str) -> None:
        fit_regression(examples, LOG_PRICE).save(spark, path)

    def train_anomaly_model(path: str) -> None:
        model = fit_anomaly_model(
            build_offer_inputs(parts, prices)
        ) or fit_anomaly_model(examples)
        model.save(spark, path)

    def train_recommender(path: str) -> None:
        listings = stage(recommender.build_listing_segments(parts, date.max))
        links = stage(recommender.get_organic_links(similar, listings))
        members = recommender.build_segment_members(listings, links)
        weights = recommender.fit_segment_weights(listings, links, members)
        publish(recommender.top_segment_candidates(members, weights), path)

    trainers = {
        "price": train_price_model,
        "anomaly": train_anomaly_model,
        "recommendation": train_recommender,
    }
    run_concurrently(spark, lambda name: trainers[name](f"{location}/{name}"), trainers)
    return True


@staging_scope()
def score_records(bronze: DataFrame, parts: DataFrame, location: str) -> DataFrame:
    """Score bronze records not yet in silver with the latest models, and publish as ``scores``.

    No model is refitted, and each record is scored independently of the others.
    """
    spark = bronze.sparkSession
    new_bronze = bronze.filter("ref_no <> ''").join(parts, SNAPSHOT_KEYS, "left_anti")
    records = SILVER_TABLES["silver_parts"].rows(
        parse_bronze_records(
            new_bronze, ["price", "specifications", "description", "people_viewing_now"]
        ),
        "price.current_price AS asking_price",
        "if(price.current_price > 0, least(price.current_price, 1e300), NULL) AS current_price",
        "price.original_price",
    )
    base_columns = [
        "source_key",
        *SNAPSHOT_KEYS,
        "asking_price",
        "current_price",
        "original_price",
    ]
    inputs = recommender.with_segments(with_model_inputs(records))
    offers = stage(inputs.select(*base_columns, "circles", "traits", *NUMERIC_FEATURES))
    predictions = Model.load(spark, f"{location}/price").predict(offers)
    predictions = predictions.withColumn("predicted_price", exp("prediction")).drop(
        "prediction"
    )
    scored = score_offers(Model.load(spark, f"{location}/anomaly"), predictions)
    recommendations = _find_most_similar(
        offers, read_published(spark, f"{location}/recommendation")
    )
    return publish(
        scored.join(recommendations, "source_key", "left").to(SCORE_SCHEMA),
        f"{location}/scores",
    )


def _find_most_similar(offers: DataFrame, segment_candidates: DataFrame) -> DataFrame:
    """Return the top-scoring other listing for each record, preferring its own category."""
    in_category = lit(
        ["product_name" in columns for columns in recommender.SEGMENT_KEYS.values()]
    )
    sort_key = F.struct(~in_category[col("kind")], -col("score"), "target")
    memberships = offers.selectExpr(
        "source_key", "ref_no", "explode(circles) AS circle"
    )
    candidates = salted_join(memberships, segment_candidates, ["circle"], "source_key")
    top_candidate = F.min(sort_key)["target"].alias("recommended_ref_no")
    return (
        candidates.filter("target <> ref_no").groupBy("source_key").agg(top_candidate)
    )


def score_new_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train the three models on silver and save them, then load them to score new bronze records."""
    bronze, parts, prices, similar = read_tables(
        spark, data_dir, BRONZE_TABLE, "silver_parts", "silver_prices", "silver_similar"
    )
    location = location or new_output_path(spark, "serving-models")
    if not train_models(parts, prices, similar, location):
        return create_literal_df(spark, [], SCORE_SCHEMA)
    return score_records(bronze, parts, location)
