"""Extract category, make and model from descriptions to fill in missing specifications.

Every attribute value in the training listings becomes a dictionary entry (``name``) to match in the
text. The mapping from names to attribute values is learned from the same listings: a name usually
maps only to its own value, but a model also implies its make, and unreliable names are ignored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    posexplode,
    upper,
)

from listinglake.functions.dates import scraped_before
from listinglake.functions.text import tokens
from listinglake.ml.features import TRAINING_CUTOFF
from listinglake.operators.grouping import get_first_per_key
from listinglake.operators.joins import build_key_selector, salted_join
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.sources.storage import new_output_path, stage, staging_scope
from listinglake.sources.tables import read_table
from listinglake.sources.versions import publish

PARSED_COLUMNS = {
    "product_name": "parsed_product",
    "make": "parsed_make",
    "model": "parsed_model",
}
# Smoothing pseudo-counts for each name: votes for its own value, and votes for no value.
OWN_EXAMPLES, DOUBTING_EXAMPLES = 8, 3
MIN_CONFIDENCE = 0.7


def get_first_described_snapshots(parts: DataFrame) -> DataFrame:
    """Return each listing's earliest snapshot with a non-null description."""
    return get_first_per_key(
        parts.filter("description IS NOT NULL"), ["ref_no"], ["scraped_at"]
    )


def add_parsed_attributes(
    listings: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Add ``PARSED_COLUMNS`` to materialized ``listings``, training on rows before ``cutoff``.

    Parsed values are upper case, or null when they cannot be inferred from the text.
    """
    stack_args = ", ".join(f"'{name}', upper({name})" for name in PARSED_COLUMNS)
    labels = (
        listings.filter(scraped_before(cutoff))
        .selectExpr(
            "ref_no",
            f"stack({len(PARSED_COLUMNS)}, {stack_args}) AS (attribute, value)",
        )
        .filter("value IS NOT NULL")
    )
    mentions = stage(find_mentions(listings, labels.select("value").distinct()))
    candidates = salted_join(
        mentions, stage(_learn_attribute_mappings(mentions, labels)), ["name"], "ref_no"
    )
    rank_key = "struct(is_own, confidence, -pos, value)"
    parsed = candidates.groupBy("ref_no").agg(
        *(
            expr(
                f"max(if(attribute = '{name}', {rank_key}, NULL)).value AS {parsed_col}"
            )
            for name, parsed_col in PARSED_COLUMNS.items()
        )
    )
    return listings.join(parsed, "ref_no", "left")


def find_mentions(listings: DataFrame, values: DataFrame) -> DataFrame:
    """Return ``(ref_no, name, pos)`` for each value's first mention not nested in a longer one."""
    names = stage(
        values.select(tokens("value").alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    texts = stage(
        listings.select("ref_no", tokens(upper("description")).alias("words"))
    )
    first_tokens = names.selectExpr(
        "words[0] AS word", "size(words) AS length"
    ).distinct()
    token_positions = texts.select("ref_no", posexplode("words").alias("pos", "word"))
    span_starts = stage(
        build_key_selector(first_tokens.select("word").distinct())(token_positions)
    )
    spans = salted_join(span_starts, first_tokens, ["word"], "ref_no").groupBy("ref_no")
    name_expr = "array_join(slice(words, s.pos + 1, s.length), ' ')"
    span_to_mention = f"s -> struct(s.pos, s.length, {name_expr} AS name)"
    candidates = (
        spans.agg(expr("collect_list(struct(pos, length)) AS spans"))
        .join(texts, "ref_no")
        .selectExpr("ref_no", f"inline(transform(spans, {span_to_mention}))")
    )
    matches = build_key_selector(names.selectExpr("array_join(words, ' ') AS name"))(
        candidates
    )
    window = Window.partitionBy("ref_no").orderBy("pos", desc("length"))
    max_prev_end = F.max(expr("pos + length")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = matches.withColumn("covered", max_prev_end).filter(
        "pos + length > nvl(covered, 0)"
    )
    return outermost.groupBy("ref_no", "name").agg(F.min("pos").alias("pos"))


def _learn_attribute_mappings(mentions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(name, attribute, value, is_own, confidence)`` rows that meet ``MIN_CONFIDENCE``."""
    vote_counts = (
        mentions.join(labels, "ref_no")
        .groupBy("name", "attribute", "value")
        .count()
        .withColumn("is_own", array_join(tokens("value"), " ") == col("name"))
        .withColumn("votes", expr(f"count + if(is_own, {OWN_EXAMPLES}, 0)"))
    )
    top_values = vote_counts.groupBy("name", "attribute").agg(
        expr("max(struct(votes, value, is_own)) AS winner"),
        expr(f"max(votes) / (sum(votes) + {DOUBTING_EXAMPLES}) AS confidence"),
    )
    confident = top_values.filter(col("confidence") >= MIN_CONFIDENCE)
    return confident.select(
        "name", "attribute", "winner.value", "winner.is_own", "confidence"
    )


def parse_descriptions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fill missing attributes from descriptions, publish the listings and return parsed values."""
    fill_exprs = {
        name: coalesce(name, parsed_col) for name, parsed_col in PARSED_COLUMNS.items()
    }
    with staging_scope():
        listings = stage(
            get_first_described_snapshots(read_table(spark, data_dir, "silver_parts"))
        )
        filled = add_parsed_attributes(listings, cutoff).withColumns(fill_exprs)
        published = publish(filled, location or new_output_path(spark, "filled-parts"))
    return published.select(*SNAPSHOT_KEYS, *PARSED_COLUMNS.values())
