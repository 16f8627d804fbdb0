"""Data quality rules: quarantine invalid snapshots and compute daily quality scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, avg, count, explode, expr, lit

from listinglake.functions.dates import scrape_date
from listinglake.functions.vehicles import leading_year
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import publish

# Each rule is a SQL predicate that is true on violation. A null result (missing value) passes.
ACCURACY_RULES = {
    "price_not_positive": "current_price <= 0",
    "future_year": "stated_year > year(scraped_at)",
}
CONSISTENCY_RULES = {
    "missing_parts_row": "parts_id IS NULL",
    "missing_price_row": "price_id IS NULL",
    "original_below_current": "original_price < current_price",
    "saving_mismatch": "abs(you_save_amount - (original_price - current_price)) > 0.01",
    # Both sides are multiplied by the original price to avoid rounding errors from division.
    "percent_mismatch": (
        "original_price > 0 AND original_price < "
        "abs(you_save_percent * original_price - 100 * (original_price - current_price))"
    ),
}
COMPLETENESS_COLUMNS = [
    "title",
    "make",
    "model",
    "item_condition",
    "genuine_parts_no",
    "current_price",
]


def validate_snapshots(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join parts and prices, and list each snapshot's violations in ``broken_rules``."""
    rules = ACCURACY_RULES | CONSISTENCY_RULES
    violation_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in rules.items()
    )
    return (
        parts.withColumnRenamed("id", "parts_id")
        .join(prices.withColumnRenamed("id", "price_id"), SNAPSHOT_KEYS, "full")
        .withColumn("stated_year", leading_year())
        .withColumn("broken_rules", expr(f"array_compact(array({violation_exprs}))"))
        .drop("stated_year")
    )


def write_validated_snapshots(validated: DataFrame, location: str) -> DataFrame:
    """Write the snapshots in one pass, partitioned by ``verdict`` (trusted or quarantined)."""
    verdict = expr("if(size(broken_rules) = 0, 'trusted', 'quarantined')")
    return publish(validated.withColumn("verdict", verdict), location, "verdict")


def daily_quality_scores(validated: DataFrame) -> DataFrame:
    """Compute completeness and the pass rate of each rule group per scrape date."""
    populated_count = " + ".join(
        f"if(string({name}) <> '', 1, 0)" for name in COMPLETENESS_COLUMNS
    )
    pass_conditions = {
        metric: ~arrays_overlap("broken_rules", lit(list(rules)))
        for metric, rules in (
            ("accuracy", ACCURACY_RULES),
            ("consistency", CONSISTENCY_RULES),
        )
    }
    return validated.groupBy(scrape_date().alias("scrape_date")).agg(
        count("*").alias("snapshots"),
        expr(f"avg({populated_count}) / {len(COMPLETENESS_COLUMNS)} AS completeness"),
        *(
            avg(passed.cast("int")).alias(metric)
            for metric, passed in pass_conditions.items()
        ),
    )


def quality_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write every snapshot as trusted or quarantined, and return one row per rule violation."""
    validated = validate_snapshots(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    published = write_validated_snapshots(
        validated, location or new_output_path(spark, "quality")
    )
    quarantined = published.filter("verdict = 'quarantined'")
    return quarantined.select(
        *SNAPSHOT_KEYS, explode("broken_rules").alias("rule_name")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's data for completeness, accuracy and consistency."""
    parts, prices = read_tables(spark, data_dir, "silver_parts", "silver_prices")
    return daily_quality_scores(validate_snapshots(parts, prices))
