"""Tests for text search and similarity, checked against brute-force reference results."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from listinglake.sources.tables import read_tables
from listinglake.sources.versions import read_published
from listinglake.text import attributes, duplicates, neighbors, search, semantic
from listinglake.text.documents import (
    DOCUMENT_COLUMNS,
    documents,
    tokenize_keywords,
    compute_tf_idf,
)
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    run_sql,
    stored,
    table,
)

CUTOFF = datetime(2026, 5, 1)


def words(*texts):
    return [
        word.lower() for word in re.findall(r"[^\W_]+", " ".join(filter(None, texts)))
    ]


def get_latest_tokens(data_dir, columns):
    rows = sorted(
        stored(data_dir, "silver_parts"),
        key=lambda row: (row["ref_no"], row["scraped_at"]),
    )
    return {row["ref_no"]: words(*(row[name] for name in columns)) for row in rows}


def make_listings_df(spark, texts):
    """Build test listings with the given descriptions and ref_no values 0000, 0001, ..."""
    rows = [
        {"ref_no": f"{n:04}", "scraped_at": make_timestamp(), "description": t}
        for n, t in enumerate(texts)
    ]
    return table(spark, "silver_parts", rows)


def make_searches_df(spark, *keywords):
    rows = [{"search_id": n, "keywords": text} for n, text in enumerate(keywords)]
    return table(spark, "saved_searches", rows)


def test_bm25_matches_reference_implementation(spark, data_dir):
    docs = {
        ref: Counter(tokens)
        for ref, tokens in get_latest_tokens(data_dir, DOCUMENT_COLUMNS).items()
    }
    doc_freq = Counter(word for doc in docs.values() for word in doc)
    mean_length = sum(doc.total() for doc in docs.values()) / len(docs)

    def score_term(doc, word):
        idf = math.log(1 + (len(docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        return idf * 2.2 * doc[word] / (doc[word] + length_norm)

    expected = []
    for saved_search in stored(data_dir, "saved_searches"):
        query_terms = set(words(saved_search["keywords"]))
        scores = {
            ref: sum(score_term(d, w) for w in query_terms)
            for ref, d in docs.items()
            if query_terms & d.keys()
        }
        top_refs = sorted(scores, key=lambda ref: (-round(scores[ref], 6), ref))[:20]
        expected += [
            {
                "search_id": saved_search["search_id"],
                "pos": pos,
                "ref_no": ref,
                "score": scores[ref],
            }
            for pos, ref in enumerate(top_refs, 1)
        ]
    assert_same_rows(search.full_text_search(spark, data_dir), expected)


def test_search_handles_long_and_non_ascii_text(spark):
    parts_df = make_listings_df(
        spark, [None, "", "filler " * 30_000 + "PIÈCE", "棚番号 piece"]
    )
    result_df = search.bm25_search(
        make_searches_df(spark, "pièce pièce", "棚番号", "?!", None), parts_df
    )
    assert sorted(result_df.select("search_id", "ref_no").collect()) == [
        (0, "0002"),
        (1, "0003"),
    ]


def test_near_duplicates_match_brute_force_jaccard(spark, data_dir):
    shingles = {
        ref: set(zip(tokens, tokens[1:], tokens[2:]))
        for ref, tokens in get_latest_tokens(data_dir, ["description"]).items()
        if len(tokens) >= 3
    }

    def jaccard(a, b):
        return len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])

    max_similarity = {
        a: max((jaccard(a, b) for b in shingles if b < a), default=0) for a in shingles
    }
    expected_refs = {ref for ref, value in max_similarity.items() if value >= 0.8}
    rows = duplicates.near_duplicate_descriptions(spark, data_dir).collect()
    assert sorted(row.ref_no for row in rows) == sorted(expected_refs)
    assert all(b < a and value == jaccard(a, b) >= 0.8 for a, b, value in rows)


@pytest.mark.usefixtures("hot_keys")
def test_finds_large_duplicate_groups_and_matches_in_skewed_buckets(spark):
    repeated_text, template = (
        " ".join(f"{letter}{n}" for n in range(60)) for letter in "sf"
    )
    dissimilar_texts = [
        template + "".join(f" u{n}x{i}" for i in range(8)) for n in range(150)
    ]
    texts = [
        *dissimilar_texts,
        template + " u149x0",
        *[repeated_text] * 200,
        *(f"{repeated_text} {n}" for n in range(200)),
        "a b",
    ]
    duplicates_df = duplicates.find_near_duplicates(
        duplicates.build_shingle_sets(make_listings_df(spark, texts))
    )
    assert sorted(int(row.ref_no) for row in duplicates_df.collect()) == [
        150,
        *range(152, 551),
    ]


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_best_matches = duplicates._best_matches
    monkeypatch.setattr(
        duplicates,
        "_best_matches",
        lambda pairs_df, shingles_df: pair_counts.append(pairs_df.count())
        or original_best_matches(pairs_df, shingles_df),
    )
    template = " ".join(f"t{n}" for n in range(60))
    texts = [template + "".join(f" u{n}x{i}" for i in range(10)) for n in range(2000)]
    parts_df = make_listings_df(spark, [*texts, template])
    duplicates_df = duplicates.find_near_duplicates(
        duplicates.build_shingle_sets(parts_df)
    )
    assert [row.ref_no for row in duplicates_df.collect()] == ["2000"] and sum(
        pair_counts
    ) < len(texts)


@pytest.mark.parametrize(
    ("listings", "length", "stock"), [(3000, 40, 12), (150, 3000, 24)]
)
def test_small_vocabulary_candidates_are_pruned_before_exact_comparison(
    spark, monkeypatch, listings, length, stock
):
    compared_pairs = set()
    original_best_matches = duplicates._best_matches

    def best_matches_spy(pairs_df, shingles_df):
        compared_pairs.update(
            map(tuple, pairs_df.select("ref_no", "match_ref_no").distinct().collect())
        )
        return original_best_matches(pairs_df, shingles_df)

    monkeypatch.setattr(duplicates, "_best_matches", best_matches_spy)
    randrange = random.Random(1).randrange
    texts = [
        " ".join(f"w{randrange(stock)}" for _ in range(length)) for _ in range(listings)
    ]
    parts_df = make_listings_df(spark, [*texts, texts[-1] + " again"])
    duplicates_df = duplicates.find_near_duplicates(
        duplicates.build_shingle_sets(parts_df)
    )
    expected_pair = (f"{listings:04}", f"{listings - 1:04}")
    assert [row[:2] for row in duplicates_df.collect()] == [expected_pair] and len(
        compared_pairs
    ) == 1


def test_finds_pairs_at_exact_similarity_threshold_for_any_length(spark):
    texts = [
        " ".join(f"p{unit_size}w{n}" for n in range(num_units * unit_size + 2))
        for unit_size in (*range(1, 70), 200, 1000, 5000)
        for num_units in (5, 4)
    ]
    duplicates_df = duplicates.find_near_duplicates(
        duplicates.build_shingle_sets(make_listings_df(spark, texts))
    )
    expected = [(f"{n + 1:04}", f"{n:04}", 0.8) for n in range(0, len(texts), 2)]
    assert sorted(map(tuple, duplicates_df.collect())) == expected


def test_finds_match_in_buckets_too_large_to_prefilter(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "SCREENED", 4)
    template = " ".join(f"f{n}" for n in range(60))
    suffixes = [
        " ".join(f"u{n}x{i}" for i in range(length))
        for n, length in enumerate([12] * 20 + [8, 6])
    ]
    parts_df = make_listings_df(spark, [f"{template} {suffix}" for suffix in suffixes])
    shingles_df = duplicates.build_shingle_sets(parts_df)
    assert duplicates.find_near_duplicates(shingles_df).collect() == [
        ("0021", "0020", 58 / 72)
    ]


def compute_reference_cosines(data_dir):
    """Return row indices by ref_no, the cosine matrix, and the sum of every row's top five."""
    docs = get_latest_tokens(data_dir, DOCUMENT_COLUMNS)
    doc_freq = Counter(word for tokens in docs.values() for word in set(tokens))
    term_index, doc_index = (
        {key: n for n, key in enumerate(keys)} for keys in (doc_freq, docs)
    )
    weights = np.zeros((len(docs), len(doc_freq)))
    for ref, tokens in docs.items():
        for word, count in Counter(tokens).items():
            idf = math.log(len(docs) / doc_freq[word])
            weights[doc_index[ref], term_index[word]] = (1 + math.log(count)) * idf
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    cosines = weights @ weights.T
    np.fill_diagonal(cosines, 0)
    return doc_index, cosines, sum(np.partition(row, -5)[-5:].sum() for row in cosines)


def test_neighbors_are_near_optimal_on_largest_sample(spark, large_dir):
    total_df = (
        neighbors.similar_description_neighbors(spark, large_dir)
        .groupBy()
        .sum("similarity")
    )
    assert total_df.first()[0] >= 0.9 * compute_reference_cosines(large_dir)[2]


def test_neighbor_search_raises_below_quality_threshold(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(neighbors, "LARGEST_BLOCK", 1)
    vectors_df = compute_tf_idf(
        documents(*read_tables(spark, tiny_dir, "silver_parts"))
    ).vectors
    with pytest.raises(RuntimeError, match="reach only"):
        neighbors.find_nearest_neighbors(vectors_df, block_size=1)


def test_neighbors_have_exact_scores_and_are_near_optimal_with_small_blocks(
    spark, data_dir
):
    doc_index, cosines, optimal_total = compute_reference_cosines(data_dir)
    vectors_df = compute_tf_idf(
        documents(spark.read.parquet(f"{data_dir}/silver_parts.parquet"))
    ).vectors
    small_block_df = neighbors.find_nearest_neighbors(vectors_df, block_size=24)
    for result_df in (
        neighbors.similar_description_neighbors(spark, data_dir),
        small_block_df,
    ):
        scores_by_ref = defaultdict(list)
        for ref, pos, neighbor_ref, similarity in result_df.orderBy("pos").collect():
            assert (
                math.isclose(
                    similarity, cosines[doc_index[ref], doc_index[neighbor_ref]]
                )
                and similarity > 0
            )
            scores_by_ref[ref].append(similarity)
            assert pos == len(scores_by_ref[ref]) <= 5 and similarity == min(
                scores_by_ref[ref]
            )
        assert sum(map(sum, scores_by_ref.values())) >= 0.9 * optimal_total


def test_identical_texts_get_five_neighbors_and_empty_texts_get_none(spark):
    parts_df = make_listings_df(spark, [None, "alone", *["stock phrase"] * 3_000])
    neighbors_df = neighbors.find_nearest_neighbors(
        compute_tf_idf(documents(parts_df)).vectors
    )
    assert (
        neighbors_df.filter(
            "similarity > 0.999999 AND ref_no <> neighbor_ref_no"
        ).count()
        == 15_000
    )
    assert neighbors_df.filter("ref_no < '0002'").isEmpty()


def test_semantic_search_finds_listings_without_keyword_overlap(spark):
    light_texts = [
        "headlamp lens bulb",
        "headlight lens bulb",
        "headlamp headlight beam",
    ]
    gearbox_texts = [
        "gearbox clutch shaft",
        "transmission clutch shaft",
        "gearbox transmission oil",
    ]
    texts = (light_texts + gearbox_texts) * 5
    searches_df = make_searches_df(spark, "HEADLAMP", "gearbox", "unheard of", None)
    rows = semantic.search_with_query_expansion(
        searches_df, make_listings_df(spark, texts), k=15
    ).collect()
    matches = {(row.search_id, texts[int(row.ref_no)]) for row in rows}
    assert matches == {(0, text) for text in light_texts} | {
        (1, text) for text in gearbox_texts
    }


def test_semantic_search_top_result_usually_contains_query_term(spark, data_dir):
    docs = get_latest_tokens(data_dir, DOCUMENT_COLUMNS)
    query_terms = {
        row["search_id"]: words(row["keywords"])
        for row in stored(data_dir, "saved_searches")
    }
    top_results = semantic.semantic_search(spark, data_dir).filter("pos = 1").collect()
    assert len(top_results) > 40
    assert (
        np.mean(
            [
                bool(set(query_terms[row.search_id]) & set(docs[row.ref_no]))
                for row in top_results
            ]
        )
        >= 0.9
    )


def test_semantic_search_matches_brute_force_scoring(spark, large_dir):
    table_names = "saved_searches", "silver_parts", "search_judgments"
    searches_df, parts_df, judgments_df = read_tables(spark, large_dir, *table_names)
    corpus = compute_tf_idf(documents(parts_df))
    query_terms_df = tokenize_keywords(searches_df).selectExpr(
        "search_id", "xxhash64(token) AS word"
    )
    expansions_df = semantic.expand_query_terms(
        query_terms_df.select("word").distinct(), corpus, judgments_df
    )
    expanded_queries = defaultdict(Counter)
    postings = defaultdict(list)
    for row in query_terms_df.join(expansions_df, "word").collect():
        expanded_queries[row.search_id][row.term] += row.strength
    for ref, term, weight in corpus.vectors.selectExpr(
        "ref_no", "inline(terms)"
    ).collect():
        postings[term].append((ref, weight))

    expected = []
    for search_id, strengths in expanded_queries.items():
        scores, total_strength = Counter(), strengths.total()
        for term, strength in strengths.items():
            for ref, weight in postings[term]:
                scores[ref] += (
                    strength
                    / total_strength
                    * (1 + semantic.TERM_WEIGHT_BOOST * weight)
                )
        top_refs = sorted(scores, key=lambda ref: (-round(scores[ref], 9), ref))[:20]
        expected += [
            {
                "search_id": search_id,
                "pos": pos,
                "ref_no": ref,
                "score": round(scores[ref], 9),
            }
            for pos, ref in enumerate(top_refs, 1)
        ]
    assert len(expected) > 1000
    assert_same_rows(semantic.semantic_search(spark, large_dir), expected)


def test_semantic_search_breaks_ties_by_ref_no_regardless_of_group_size(spark):
    listings = [(f"kind {n}", "relay") for n in range(30)] + [("kind 0", "gasket")] * 20
    rows = [
        dict(
            ref_no=f"{n:04}",
            scraped_at=make_timestamp(),
            product_name=name,
            description=text,
        )
        for n, (name, text) in enumerate(listings)
    ]
    result_df = semantic.search_with_query_expansion(
        make_searches_df(spark, "relay"), table(spark, "silver_parts", rows), k=3
    )
    assert [row.ref_no for row in result_df.orderBy("pos").collect()] == [
        "0000",
        "0001",
        "0002",
    ]


def test_semantic_search_finds_rare_term_in_large_vocabulary(spark):
    texts = [" ".join(f"w{n // 3}x{i}" for i in range(110)) for n in range(600)]
    parts_df = make_listings_df(
        spark, [*texts, "solitary gasket", f"solitary {texts[0]}"]
    )
    result_df = semantic.search_with_query_expansion(
        make_searches_df(spark, "solitary"), parts_df
    ).filter("pos <= 2")
    assert sorted(row.ref_no for row in result_df.collect()) == ["0600", "0601"]


def test_relevance_judgments_generalize_to_held_out_queries(spark, large_dir):
    holdout_filter = "length(keywords) % 7 = 0"
    expected = run_sql(
        large_dir,
        f"""SELECT keywords, mode(product_name) AS product_name, mode(upper(make)) AS make
        FROM search_judgments JOIN (SELECT DISTINCT ON (ref_no) * FROM silver_parts) USING (ref_no)
        WHERE relevant AND {holdout_filter} AND keywords SIMILAR TO '.*[a-zA-Z].*'
        GROUP BY keywords HAVING count(*) >= 5""",
    )
    parts_df, judgments_df = read_tables(
        spark, large_dir, "silver_parts", "search_judgments"
    )
    searches_df = make_searches_df(spark, *(row["keywords"] for row in expected))
    result_df = semantic.search_with_query_expansion(
        searches_df, parts_df, judgments_df.filter(f"NOT ({holdout_filter})"), k=3
    )
    docs = get_latest_tokens(large_dir, DOCUMENT_COLUMNS)
    relevant_count = sum(
        set(words(expected[n]["product_name"], expected[n]["make"]))
        <= set(docs[ref_no])
        for n, ref_no in result_df.select("search_id", "ref_no").collect()
    )
    assert len(expected) > 50 and relevant_count >= 0.8 * 3 * len(expected)


def test_parses_attributes_from_held_out_descriptions_and_fills_nulls(
    spark, data_dir, location
):
    earliest_sql = "FROM silver_parts WHERE description NOTNULL QUALIFY scraped_at = min(scraped_at)"
    examples = run_sql(data_dir, f"{earliest_sql} OVER (PARTITION BY ref_no)")
    result_df = attributes.parse_descriptions(spark, data_dir, location)
    parsed_by_ref = {row["ref_no"]: row for row in collect_dicts(result_df)}
    filled_by_ref = {
        row["ref_no"]: row for row in collect_dicts(read_published(spark, location))
    }
    assert {(r, row["scraped_at"]) for r, row in parsed_by_ref.items()} == {
        (row["ref_no"], row["scraped_at"]) for row in examples
    }
    for column, parsed_column in attributes.PARSED_COLUMNS.items():
        pairs = [(row, parsed_by_ref[row["ref_no"]][parsed_column]) for row in examples]
        labeled = [(row, value) for row, value in pairs if row[column] is not None]
        held_out = [
            (row[column], value)
            for row, value in labeled
            if row["scraped_at"] >= CUTOFF
        ]
        assert np.mean([value == label.upper() for label, value in held_out]) >= 0.8
        assert (
            np.mean([value not in (None, label.upper()) for label, value in held_out])
            <= 0.02
        )
        for row, value in pairs:
            assert filled_by_ref[row["ref_no"]][column] == (
                value if row[column] is None else row[column]
            )


def test_parser_prefers_longest_match_infers_make_and_avoids_data_leakage(spark):
    training_rows = [
        ("Kor", "Dor", "a Kor Dor"),
        ("Zen", "Dor Van", "a Zen Dor Van"),
    ] * 9
    held_out_texts = ["for  DOR\nvan", "a dor", "a Novel one", ""]
    rows = [(0, *row) for row in training_rows] + [
        (99, "Novel", "Novel", text) for text in held_out_texts
    ]
    parts = [
        dict(
            ref_no=f"{n:02}",
            scraped_at=make_timestamp(day),
            make=make,
            model=model,
            description=text,
        )
        for n, (day, make, model, text) in enumerate(rows)
    ]
    parsed_df = attributes.add_parsed_attributes(
        table(spark, "silver_parts", parts)
    ).orderBy("ref_no")
    assert parsed_df.select("parsed_make", "parsed_model").tail(4) == [
        ("ZEN", "DOR VAN"),
        ("KOR", "DOR"),
        (None, None),
        (None, None),
    ]
