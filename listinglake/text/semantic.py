"""Semantic search using query expansion learned from listings and buyers' relevance judgments.

A word expands to a sparse vector of the terms overrepresented in listings that contain it or were
judged relevant to it. For example, "dynamo" expands to "alternator", and a model implies its make.
Expansions are rows keyed by term, for any vocabulary size, and a query sums those of its words.

Listings are clustered by category and make (``shelf``). A cluster's maximum term weights give an
upper bound on its listings' scores. Each query scores its highest-bound clusters first, then any
others whose bound reaches its k-th score, which gives the same results as scoring all listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, inline, xxhash64

from listinglake.operators.grouping import prepare_skew_join_lookup, get_top_k_per_key
from listinglake.operators.joins import (
    build_key_selector,
    compute_salt_counts,
    salted_join,
    join_with_salt_counts,
)
from listinglake.snapshots import get_latest_parts
from listinglake.sources.storage import stage
from listinglake.sources.tables import read_optional_table, read_tables
from listinglake.text.documents import (
    Corpus,
    documents,
    tokenize_keywords,
    compute_tf_idf,
)
from listinglake.text.search import RESULTS_PER_SEARCH

MAX_EXPANSION_TERMS = 12
# Pseudo-count that smooths toward corpus frequencies, so a rare word expands mostly to itself.
SMOOTHING_COUNT = 5
# Among listings that match the same terms, the boost for those with higher term weights.
TERM_WEIGHT_BOOST = 0.1
SCORE_EXPR = f"sum(share * (1 + {TERM_WEIGHT_BOOST} * weight))"
# Scores are rounded to nine decimal places, so a bound this far below a score may still tie it.
SCORE_TOLERANCE = 1e-9


def search_with_query_expansion(
    searches: DataFrame,
    parts: DataFrame,
    judgments: DataFrame | None = None,
    k: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the ``k`` listings that best match each search's expanded keywords.

    ``score`` is roughly the fraction of the expanded query's weight that a listing matches.
    Keywords found in neither the listings nor ``judgments`` produce no rows.
    """
    corpus = compute_tf_idf(documents(parts))
    clusters = get_latest_parts(parts, "product_name", "make").selectExpr(
        "ref_no", "xxhash64(upper(product_name), 0, upper(make)) AS shelf"
    )
    listings = stage(corpus.vectors.join(clusters, "ref_no"))
    postings = listings.select("ref_no", "shelf", inline("terms"))
    query_words = stage(
        tokenize_keywords(searches).select("search_id", xxhash64("token").alias("word"))
    )
    expanded = query_words.join(
        expand_query_terms(query_words.select("word").distinct(), corpus, judgments),
        "word",
    )
    strength = F.sum("strength")
    share = strength / F.sum(strength).over(Window.partitionBy("search_id"))
    queries = stage(expanded.groupBy("search_id", "term").agg(share.alias("share")))

    by_cluster_term = postings.groupBy("shelf", "term")
    term_stats = stage(
        by_cluster_term.agg(count("*").alias("count"), F.max("weight").alias("weight"))
    )
    by_search_cluster = salted_join(term_stats, queries, ["term"], "shelf").groupBy(
        "search_id", "shelf"
    )
    bounds = stage(by_search_cluster.agg(expr(f"{SCORE_EXPR} AS bound")))
    salt_counts = compute_salt_counts(term_stats, ["shelf", "term"])

    def score_listings(selected_clusters: DataFrame) -> DataFrame:
        probes = selected_clusters.select("search_id", "shelf").join(
            queries, "search_id"
        )
        hits = join_with_salt_counts(
            postings, probes, ["shelf", "term"], "ref_no", salt_counts
        )
        return hits.groupBy("search_id", "ref_no").agg(
            expr(f"round({SCORE_EXPR}, 9) AS score")
        )

    def select_top_k(scores: DataFrame) -> DataFrame:
        return get_top_k_per_key(scores, ["search_id"], [desc("score"), "ref_no"], k)

    top_clusters = stage(
        get_top_k_per_key(bounds, ["search_id"], [desc("bound"), "shelf"], k)
    )
    initial_results = stage(select_top_k(score_listings(top_clusters)))
    remaining_clusters = _prune_by_score_bound(
        bounds.join(top_clusters, ["search_id", "shelf"], "left_anti"),
        initial_results,
        k,
    )
    results = select_top_k(
        initial_results.drop("pos").unionByName(score_listings(remaining_clusters))
    )
    return results.select("search_id", "pos", "ref_no", "score")


def expand_query_terms(
    words: DataFrame, corpus: Corpus, judgments: DataFrame | None
) -> DataFrame:
    """Expand hashed ``words`` into ``(word, term, strength)`` rows.

    Strength is the squared increase in a term's frequency given the word, scaled so that common
    terms count for less. A word that occurs in the listings also expands to itself.
    """
    postings = corpus.vectors.select("ref_no", explode("terms.term").alias("word"))
    word_docs = (
        postings
        if judgments is None
        else postings.unionByName(_get_relevant_keywords(judgments))
    )
    word_docs = stage(build_key_selector(words)(word_docs).distinct())
    cooccurrences = word_docs.join(corpus.vectors, "ref_no").withColumn(
        "term", explode("terms.term")
    )
    pair_counts = stage(cooccurrences.groupBy("word", "term").count())
    word_counts = prepare_skew_join_lookup(
        word_docs.groupBy("word").agg(count("*").alias("uses"))
    )
    frequency = f"if(word = term, 1, (count + {SMOOTHING_COUNT} * exp(-idf)) / (uses + {SMOOTHING_COUNT}))"
    scored_terms = (
        salted_join(pair_counts, corpus.vocabulary, ["term"], "word")
        .join(word_counts, "word")
        .withColumn("lift", expr(f"{frequency} - exp(-idf)"))
        .filter("lift > 1e-9")
        .withColumn("strength", expr("lift * lift / -expm1(-idf)"))
    )
    sort_cols = [expr("word <> term"), desc("strength"), "term"]
    top_terms = get_top_k_per_key(
        scored_terms, ["word"], sort_cols, MAX_EXPANSION_TERMS
    )
    return stage(top_terms.select("word", "term", "strength"))


def _get_relevant_keywords(judgments: DataFrame) -> DataFrame:
    """Return ``(ref_no, word)`` for listing-keyword pairs judged relevant by majority vote."""
    votes = judgments.groupBy("keywords", "ref_no").agg(
        expr("avg(int(relevant)) AS approval")
    )
    relevant = votes.filter("approval > 0.5").withColumnRenamed("ref_no", "search_id")
    return tokenize_keywords(relevant).selectExpr(
        "search_id AS ref_no", "xxhash64(token) AS word"
    )


def _prune_by_score_bound(
    bounds: DataFrame, initial_results: DataFrame, k: int
) -> DataFrame:
    """Keep clusters that could reach a search's ``k``-th score, or all if it has fewer results."""
    kth_scores = initial_results.filter(f"pos = {k}").select("search_id", "score")
    return bounds.join(kth_scores, "search_id", "left").filter(
        f"nvl(bound >= score - {SCORE_TOLERANCE}, true)"
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most semantically relevant listings for each saved search."""
    searches, parts = read_tables(spark, data_dir, "saved_searches", "silver_parts")
    return search_with_query_expansion(
        searches, parts, read_optional_table(spark, data_dir, "search_judgments")
    )
