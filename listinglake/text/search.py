"""Full-text keyword search over listings, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from listinglake.operators.grouping import prepare_skew_join_lookup, get_top_k_per_key
from listinglake.operators.joins import salted_join
from listinglake.sources.storage import checkpoint_with_metrics, stage
from listinglake.sources.tables import read_tables
from listinglake.text.documents import documents, tokenize_keywords

RESULTS_PER_SEARCH = 20
# BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


def bm25_search(
    searches: DataFrame, parts: DataFrame, k: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Return the top ``k`` listings per search by BM25, among those containing a query token.

    Each document is tokenized once, and only tokens that appear in a query are indexed.
    """
    query_tokens = tokenize_keywords(searches)
    # One empty sentinel token per document yields the corpus statistics in the same pass.
    token_lookup = prepare_skew_join_lookup(
        query_tokens.selectExpr("explode(array(token, '')) AS token").distinct()
    )
    occurrences = documents(parts).selectExpr(
        "ref_no", "size(tokens) AS length", "explode(array_append(tokens, '')) AS token"
    )
    postings, metrics = checkpoint_with_metrics(
        occurrences.join(token_lookup, "token", "left_semi")
        .groupBy("ref_no", "length", "token")
        .count(),
        size=expr("count_if(token = '')"),
        mean_length=expr("avg(if(token = '', length, NULL))"),
    )
    idf = expr(
        f"ln(1 + ({metrics['size']} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf"
    )
    terms = stage(query_tokens.join(postings.groupBy("token").agg(idf), "token"))
    length_norm = (
        f"{K1}D * ({1 - B}D + {B}D * length / {metrics['mean_length'] or 1.0!r}D)"
    )
    score = expr(f"sum(idf * {K1 + 1}D * count / (count + {length_norm})) AS score")
    hits = salted_join(postings, terms, ["token"], "ref_no")
    scored = hits.groupBy("search_id", "ref_no").agg(score)
    top_k = get_top_k_per_key(
        scored, ["search_id"], [F.round("score", 6).desc(), "ref_no"], k
    )
    return top_k.select("search_id", "pos", "ref_no", "score")


def full_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant listings for each saved keyword search."""
    return bm25_search(*read_tables(spark, data_dir, "saved_searches", "silver_parts"))
