"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from listinglake.llm import near_dedup
from listinglake.llm.minhash import MinHash, posterior_tail_probabilities
from listinglake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from listinglake.llm.queries import near_duplicate_components
from listinglake.llm.shingles import compute_overlap_sizes, shingle_hashes
from listinglake.operators.joins import BROADCAST_KEYS_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support.frames import assert_same_rows, collect_dicts, stored


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_dedup(rows, threshold):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    min_jaccard, component_ids = Fraction(str(threshold)), {
        doc_id: doc_id for doc_id, _ in rows
    }
    for (left_id, left), (right_id, right) in combinations(
        [s for s in doc_shingles if s[0] is not None], 2
    ):
        if (overlap := len(left & right)) and overlap >= min_jaccard * len(
            left | right
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        {
            "doc_id": i,
            "n_shingles": len(s),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i, s in doc_shingles
    ]


def make_edge_case_corpus():
    """Build clusters that straddle the threshold, a transitive chain, and shared boilerplate."""
    texts = [edited(generate_random_text(2, 200), n, 1 + n % 5) for n in range(120)]
    texts += [
        edited(generate_random_text(10 + n % 9, 120), n, n % 4) for n in range(60)
    ]
    texts += [
        " ".join(generate_random_text(3, 400).split()[7 * n : 7 * n + 100])
        for n in range(30)
    ]
    texts += [
        f"{generate_random_text(4, 100)} {generate_random_text(100 + n, 2 + n % 30)}"
        for n in range(150)
    ]
    # One pair exactly at the threshold (17 of 20 shingles shared) and one just below (16 of 20).
    texts += [
        generate_random_text(5, 24),
        generate_random_text(5, 21).upper(),
        generate_random_text(6, 24),
        generate_random_text(6, 20),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded", [3, 1000])
def test_components_near_threshold_match_brute_force(spark, crowded):
    rows = make_edge_case_corpus()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(threshold=0.85), crowded=crowded
    )
    assert_same_rows(result_df, brute_force_dedup(rows, 0.85))


def test_edge_case_rows_with_key_broadcast_disabled(spark, setting):
    setting(BROADCAST_KEYS_SETTING, "-1")
    long_near_duplicate = edited(generate_random_text(1, 150_000), 1, 50)
    shared_prefix_text = generate_random_text(1, 100_000) + generate_random_text(
        9, 50_000
    )
    rows = [
        *make_edge_case_rows(),
        (50, long_near_duplicate),
        (51, shared_prefix_text),
        (52, " ONE\n"),
        (53, "É"),
        (54, "é"),
    ]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 0.8),
    )


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_random_text(1, 300)
    docs_df = make_documents_df(
        spark, [(3, text), (2, edited(text, 1, 2)), (2, edited(text, 1, 2)), (4, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row["doc_id"] for row in collect_dicts(deduped_df)
    ) == [2, 4]


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    assert_same_rows(
        near_duplicate_components(spark, data_dir), brute_force_dedup(rows, 0.85)
    )


def test_candidate_pair_count_is_linear_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    original_plausible = near_dedup._plausible
    monkeypatch.setattr(
        near_dedup,
        "_plausible",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_plausible(pairs_df, *args),
    )
    near_duplicates = [edited(generate_random_text(1, 150), n, 1) for n in range(1500)]
    templated = [
        f"{generate_random_text(2, 64)} {generate_random_text(n + 10, 10)}"
        for n in range(1500)
    ]
    actual = collect_dicts(
        find_near_duplicates(
            make_documents_df(spark, list(enumerate(near_duplicates + templated)))
        )
    )
    assert sum(row["kept"] for row in actual) == 1 + 1500
    assert sum(pair_counts) < 10 * len(actual)


def test_shingle_hash_counts_and_overlap_sizes_match_python_sets():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_random_text(n, n, vocabulary=3) for n in range(1, 40)
    ]
    shingle_sets = list(map(shingle_set, texts))
    assert list(map(len, shingle_hashes(pa.array(texts), 5))) == list(
        map(len, shingle_sets)
    )
    actual = compute_overlap_sizes(pa.array(texts[1:]), pa.array(texts[:-1]), 5)
    assert list(actual) == [
        (len(a & b), len(a | b)) for a, b in zip(shingle_sets[1:], shingle_sets)
    ]


def test_posterior_matches_beta_distribution_tail():
    rates = np.linspace(0, 1, 200_001)
    density = rates**25 * (1 - rates) ** 7
    tail = density[rates >= 0.8].sum() / density.sum()
    assert posterior_tail_probabilities(0.8, 32)[25] == pytest.approx(tail, abs=1e-4)


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(80, 0.99, 1), (60, 0, 0.01), (20, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHash(threshold=0.8, miss_probability=0.02)
    hash_sets = np.random.default_rng(0).integers(
        2**64, size=(3000, 100), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        np.frombuffer(b"".join(minhash.signatures(side)), np.uint8).reshape(
            len(hash_sets), -1
        )
        for side in (hash_sets, hash_sets[:, :shared])
    )
    assert (
        least
        <= len(minhash.survivors(left_signatures, right_signatures)) / len(hash_sets)
        <= most
    )
