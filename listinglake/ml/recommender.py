"""Cold-start recommendations of similar parts for new listings.

Links are modelled as a mixture: first choose a *segment* that both listings share, such as "same
category and make" or "similar description", then choose a member in proportion to its popularity.
The weight of each segment type is learned from historical links. A new listing gets the most
probable members of its own segments, which needs only an equi-join with each segment's top-k
candidates and no pairwise comparison of listings.

Segments are called "circles" in column names and in the model card.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    transform,
    xxhash64,
)

from listinglake.functions.dates import scraped_before
from listinglake.functions.text import tokens
from listinglake.graph.recommendations import build_recommendation_edges
from listinglake.ml.features import TRAINING_CUTOFF
from listinglake.ml.regression import MODEL_CARD_FILE
from listinglake.operators.grouping import prepare_skew_join_lookup, get_top_k_per_key
from listinglake.operators.joins import salted_join
from listinglake.sources.storage import StoragePath, checkpoint, new_output_path, stage
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import VersionStore

NUM_RECOMMENDATIONS = 10
# The marketplace's tag for paid placements, which carry no similarity signal.
SPONSORED_TAG = "SPONSORED"
# The key columns that define each segment type.
SEGMENT_KEYS = {
    "generation": ["product_name", "make", "model", "model_code"],
    "vehicle": ["product_name", "make", "model"],
    "make": ["product_name", "make"],
    "wording": ["product_name", "wording"],
    "category": ["product_name"],
    "donor": ["make", "model"],
    "market": [],
}
# Additive smoothing for link counts, so listings with no inbound links have non-zero popularity.
LINK_PSEUDOCOUNT = 0.3
EM_ITERATIONS = 4


def build_listing_segments(parts: DataFrame, cutoff: date) -> DataFrame:
    """Return each listing's segments and ``is_old``, true if first seen before ``cutoff``.

    ``circles`` has one entry per segment type, which is null if the listing has no such segment.
    """
    attributes = ["product_name", "make", "model", "model_code", "description"]
    latest_non_null = (
        expr(f"max_by({name}, if({name} IS NULL, NULL, scraped_at)) AS {name}")
        for name in attributes
    )
    listings = parts.groupBy("ref_no").agg(
        F.min("scraped_at").alias("scraped_at"), *latest_non_null
    )
    is_old = scraped_before(cutoff).alias("is_old")
    return with_segments(listings).select("ref_no", is_old, "circles")


def with_segments(parts: DataFrame) -> DataFrame:
    """Add ``circles``, an array of one segment ID per type, null where an attribute is missing."""
    # Bottom-2 MinHash: two texts match with probability close to their Jaccard similarity squared.
    hashes = transform(
        array_distinct(tokens("description")), lambda token: xxhash64(token)
    )
    parts_with_minhash = parts.withColumn(
        "wording", F.slice(sort_array(hashes), 1, 2).cast("string")
    )
    segment_ids_sql = ", ".join(
        "md5(upper(concat(" + ", '|', ".join([f"'{segment_type}'", *columns]) + ")))"
        for segment_type, columns in SEGMENT_KEYS.items()
    )
    return parts_with_minhash.withColumn(
        "circles", expr(f"array({segment_ids_sql})")
    ).drop("wording")


def get_organic_links(similar: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct non-sponsored links whose target is an existing (``is_old``) listing."""
    links = build_recommendation_edges(
        similar.filter(~col("tag").eqNullSafe(SPONSORED_TAG))
    )
    existing_listings = listings.filter("is_old").selectExpr("ref_no AS target")
    return links.join(existing_listings, "target", "left_semi")


def build_segment_members(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per existing listing and segment.

    ``pull`` is the listing's smoothed inbound link count, and ``total`` is its sum per segment.
    """
    popularity = links.groupBy("target").count()
    members = (
        listings.filter("is_old")
        .selectExpr("ref_no AS target", "circles")
        .join(popularity, "target", "left")
        .selectExpr(
            "target",
            f"nvl(count, 0) + {LINK_PSEUDOCOUNT}D AS pull",
            "posexplode(circles) AS (kind, circle)",
        )
    )
    members = checkpoint(members.dropna())
    totals = stage(
        members.groupBy("circle").agg(
            F.sum("pull").alias("total"), count("*").alias("count")
        )
    )
    return salted_join(
        members, totals.drop("count"), ["circle"], "target", sizes=totals
    )


def fit_segment_weights(
    listings: DataFrame, links: DataFrame, members: DataFrame
) -> list[float]:
    """Estimate the mixture weight of each segment type by expectation-maximisation.

    Likelihoods are leave-one-out: each link is excluded from its own target's popularity, as the
    smallest segments would otherwise dominate.
    """
    type_indices = range(len(SEGMENT_KEYS))
    shared_segments = (
        links.join(listings, "ref_no")
        .join(members, "target")
        .filter("circles[kind] = circle")
    )
    likelihoods = checkpoint(
        shared_segments.groupBy("ref_no", "target").agg(
            *(
                expr(f"sum(if(kind = {k}, (pull - 1) / (total - 1), 0)) AS p{k}")
                for k in type_indices
            )
        )
    )
    weights = [1 / len(SEGMENT_KEYS)] * len(SEGMENT_KEYS)
    for _ in range(EM_ITERATIONS):
        terms = [f"{weight!r}D * p{k}" for k, weight in enumerate(weights)]
        weight_exprs = (
            f"(nvl(sum({term} / ({' + '.join(terms)})), 0) + 1) / (count(*) + {len(SEGMENT_KEYS)})"
            for term in terms
        )
        weights = list(likelihoods.selectExpr(*weight_exprs).first())
    return weights


def top_segment_candidates(members: DataFrame, weights: list[float]) -> DataFrame:
    """Return ``(circle, kind, target, score)`` for the top-scoring members of each segment."""
    scored = members.withColumn(
        "score", lit(weights)[col("kind")] * expr("pull / total")
    )
    top_candidates = get_top_k_per_key(
        scored, ["circle"], [desc("score"), "target"], NUM_RECOMMENDATIONS
    )
    return top_candidates.select("circle", "kind", "target", "score")


def recommend(
    listings: DataFrame, members: DataFrame, weights: list[float]
) -> DataFrame:
    """Return the top existing listings for each new one, ranked by their best shared-segment score.

    A listing in the overall top k is also in the top k of its best-scoring segment, so pruning
    candidates per segment does not change the result.
    """
    order_by: list[Column | str] = [desc("score"), "target"]
    new_listings = listings.filter("NOT is_old").selectExpr(
        "ref_no", "explode(circles) AS circle"
    )
    candidates = (
        salted_join(
            new_listings,
            stage(top_segment_candidates(members, weights)),
            ["circle"],
            "ref_no",
        )
        .groupBy("ref_no", "target")
        .agg(F.max("score").alias("score"))
    )
    return get_top_k_per_key(
        candidates, ["ref_no"], order_by, NUM_RECOMMENDATIONS
    ).selectExpr("ref_no", "pos", "target AS recommended_ref_no", "score")


def hit_rate(recommendations: DataFrame, links: DataFrame) -> float | None:
    """Return the fraction of listings whose recommendations include one of their link targets.

    Only listings with both recommendations and links are counted.
    """
    recommended_refs = collect_list("recommended_ref_no").alias("top")
    recommendation_lists = recommendations.groupBy("ref_no").agg(recommended_refs)
    links_by_listing = links.join(
        prepare_skew_join_lookup(recommendation_lists), "ref_no"
    ).groupBy("ref_no")
    hit_flags = links_by_listing.agg(expr("any(array_contains(top, target)) AS hit"))
    return hit_flags.selectExpr("avg(int(hit))").first()[0]


def publish_recommendations(
    parts: DataFrame, similar: DataFrame, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on links before ``cutoff``; publish the new listings' recommendations and hit rate."""
    spark = parts.sparkSession
    listings = checkpoint(build_listing_segments(parts, cutoff))
    train_links = checkpoint(
        get_organic_links(similar.filter(scraped_before(cutoff)), listings)
    )
    members = build_segment_members(listings, train_links)
    weights = fit_segment_weights(listings, train_links, members)
    recommendations = recommend(listings, members, weights)
    with VersionStore(spark, location).writing() as path:
        recommendations.write.parquet(f"{path}/recommendations")
        published = spark.read.schema(recommendations.schema).parquet(
            f"{path}/recommendations"
        )
        model_card = {
            "cutoff": cutoff.isoformat(),
            "circle_weights": dict(zip(SEGMENT_KEYS, weights)),
            "hit_rate": hit_rate(published, get_organic_links(similar, listings)),
        }
        StoragePath(spark, f"{path}/{MODEL_CARD_FILE}").create(
            json.dumps(model_card, indent=2)
        )
    return published


def similar_parts_recommender(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten similar existing parts for every new listing, and publish them for serving."""
    parts, similar = read_tables(spark, data_dir, "silver_parts", "silver_similar")
    location = location or new_output_path(spark, "recommendations")
    return publish_recommendations(parts, similar, location, cutoff)
