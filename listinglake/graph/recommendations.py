"""Graph analyses of the marketplace's recommendations between listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, greatest, least

from listinglake.operators.components import connected_components
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.pagerank import pagerank
from listinglake.snapshots import get_current_offers
from listinglake.sources.storage import checkpoint
from listinglake.sources.tables import read_table, read_tables


def build_recommendation_edges(similar: DataFrame) -> DataFrame:
    """Return distinct ``(ref_no, target)`` edges across all snapshots, excluding self-loops."""
    edges_df = similar.selectExpr(
        "listing_ref_no AS ref_no", "similar_ref_no AS target"
    )
    return edges_df.filter("ref_no <> target").distinct()


def find_mutual_components(similar: DataFrame) -> DataFrame:
    """Find connected components of mutual recommendations, labelled by minimum ``ref_no``."""
    mutual_edges_df = checkpoint(
        similar.filter("listing_ref_no <> similar_ref_no")
        .groupBy(
            least("listing_ref_no", "similar_ref_no").alias("smaller"),
            greatest("listing_ref_no", "similar_ref_no").alias("larger"),
        )
        .agg(expr("bit_or(if(listing_ref_no < similar_ref_no, 1, 2)) = 3 AS both_ways"))
        .filter("both_ways")
        .drop("both_ways")
    )
    endpoints_df = mutual_edges_df.selectExpr(
        "explode(array(smaller, larger)) AS ref_no"
    )
    degrees_df = endpoints_df.groupBy("ref_no").agg(count("*").alias("partners"))
    members_df = connected_components(mutual_edges_df).toDF("ref_no", "family_ref_no")
    sizes_df = members_df.groupBy("family_ref_no").agg(count("*").alias("family_size"))
    return (
        members_df.join(degrees_df, "ref_no")
        .join(prepare_skew_join_lookup(sizes_df), "family_ref_no")
        .select("ref_no", "partners", "family_ref_no", "family_size")
    )


def build_category_edges(similar: DataFrame, offers: DataFrame) -> DataFrame:
    """Return edges between ``offers`` sharing a ``product_name``, with the target's ``price``."""
    targets_df = offers.selectExpr(
        "ref_no AS target", "product_name", "current_price AS price"
    )
    return (
        build_recommendation_edges(similar)
        .join(offers.select("ref_no", "product_name"), "ref_no")
        .join(targets_df, ["target", "product_name"])
        .select("ref_no", "target", "price")
    )


def find_cheapest_within_hops(
    similar: DataFrame, parts: DataFrame, prices: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Find each listing's cheapest same-product offer within ``max_hops``, if strictly cheaper.

    Each hop propagates only the best candidate per listing, so paths are never enumerated. If
    that candidate is the listing itself, no cheaper offer is reachable.
    """
    offers_df = get_current_offers(parts, prices, "product_name")
    offers_df = checkpoint(offers_df.select("ref_no", "product_name", "current_price"))
    edges_df = checkpoint(build_category_edges(similar, offers_df))
    direct_expr = "struct(price, target AS found, 1 AS hops)"
    indirect_expr = (
        "if(best IS NULL, NULL, struct(best.price, best.found, best.hops + 1 AS hops))"
    )
    best_df = edges_df.groupBy("ref_no").agg(expr(f"min({direct_expr}) AS best"))
    for _ in range(max_hops - 1):
        candidates_df = edges_df.join(
            prepare_skew_join_lookup(best_df).toDF("target", "best"), "target", "left"
        )
        best_df = candidates_df.groupBy("ref_no").agg(
            expr(f"min(least({direct_expr}, {indirect_expr})) AS best")
        )
    alternatives_df = offers_df.join(best_df, "ref_no").filter(
        "best.price < current_price"
    )
    return alternatives_df.selectExpr(
        "ref_no",
        "current_price",
        "best.found AS alternative_ref_no",
        "best.price AS alternative_price",
        "best.hops",
    )


def similar_item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interchangeable parts into families connected by mutual recommendations."""
    return find_mutual_components(read_table(spark, data_dir, "silver_similar"))


def similar_item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by running 20 iterations of PageRank on the recommendation graph."""
    edges_df = build_recommendation_edges(read_table(spark, data_dir, "silver_similar"))
    return pagerank(edges_df).withColumnRenamed("node", "ref_no")


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's cheapest same-product alternative within three recommendation hops."""
    return find_cheapest_within_hops(
        *read_tables(spark, data_dir, "silver_similar", "silver_parts", "silver_prices")
    )
