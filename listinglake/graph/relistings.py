"""Entity resolution for physical items relisted under new reference numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from listinglake.operators.components import connected_components
from listinglake.operators.grouping import prepare_skew_join_lookup, get_top_k_per_key
from listinglake.sources.storage import checkpoint
from listinglake.sources.tables import read_tables

# Photos shared by more listings than this are treated as placeholders and excluded from matching.
MAX_LISTINGS_PER_PHOTO = 10


def find_relisted_groups(parts: DataFrame, images: DataFrame) -> DataFrame:
    """Group listings connected by a shared photo, or by part number, registration and mileage.

    Listings that share a match key link to their minimum ``ref_no`` rather than to each other,
    so the edge count grows linearly instead of quadratically.
    """
    part_no_expr = "upper(regexp_replace(genuine_parts_no, '[^A-Za-z0-9]', ''))"
    listings_df = checkpoint(
        parts.groupBy("ref_no").agg(
            F.min("scraped_at").alias("first_seen"),
            expr(
                f"max_by(array({part_no_expr}, reg_year_month, mileage), scraped_at) AS fingerprint"
            ),
        )
    )
    fingerprinted_df = listings_df.filter("forall(fingerprint, value -> value <> '')")
    min_refs_df = fingerprinted_df.groupBy("fingerprint").agg(
        F.min("ref_no").alias("other")
    )
    fingerprint_edges_df = fingerprinted_df.join(
        prepare_skew_join_lookup(min_refs_df), "fingerprint"
    ).select("ref_no", "other")

    listing_photos_df = (
        images.select("image_url", "ref_no")
        .distinct()
        .join(listings_df, "ref_no", "left_semi")
    )
    # Keeping one listing over the limit is enough to detect a placeholder photo.
    photo_edges_df = (
        get_top_k_per_key(
            listing_photos_df, ["image_url"], ["ref_no"], MAX_LISTINGS_PER_PHOTO + 1
        )
        .groupBy("image_url")
        .agg(collect_list("ref_no").alias("users"))
        .filter(f"size(users) BETWEEN 2 AND {MAX_LISTINGS_PER_PHOTO}")
        .selectExpr("explode(users) AS ref_no", "array_min(users) AS other")
    )
    components_df = connected_components(
        fingerprint_edges_df.union(photo_edges_df).distinct()
    )
    members_df = checkpoint(
        components_df.toDF("ref_no", "component").join(listings_df, "ref_no")
    )
    groups_df = members_df.groupBy("component").agg(
        expr("min(struct(first_seen, ref_no)).ref_no AS original_ref_no"),
        count("*").alias("group_size"),
    )
    return members_df.join(prepare_skew_join_lookup(groups_df), "component").select(
        "ref_no", "first_seen", "original_ref_no", "group_size"
    )


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same item and identify the earliest listing in each group."""
    return find_relisted_groups(
        *read_tables(spark, data_dir, "silver_parts", "silver_images")
    )
