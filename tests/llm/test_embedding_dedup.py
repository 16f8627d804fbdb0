"""Test near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa

from listinglake.llm import embedding_dedup
from listinglake.llm.embedding_dedup import find_embedding_duplicates
from listinglake.llm.projection import SortedProjections
from listinglake.llm.queries import embedding_components
from tests.llm.corpora import add_conflicting_columns
from tests.support.frames import assert_same_rows, collect_dicts, stored


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def brute_force_dedup(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = normalized @ normalized.T >= 0.9, np.arange(len(vectors))
    while (
        labels != (labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        pass
    return [
        {
            "vec_id": i,
            "n_links": int(row.sum()) - 1,
            "component_id": int(root),
            "kept": i in labels,
        }
        for i, (row, root) in enumerate(zip(adjacency, labels, strict=True))
    ]


def rotate_vectors(vectors, cosine, rng):
    """Return randomly rotated unit vectors with exactly ``cosine`` similarity to the inputs."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * normalized + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(600, 32))
    angles = np.arange(12)[:, None] * 0.25
    groups = [
        base,
        rotate_vectors(base[[0] * 700], 0.995, rng),
        rotate_vectors(base[[0] * 300], 0.92, rng),
        rotate_vectors(base[[1] * 400], 0.95, rng),
        base[[2] * 900 + [1] * 5 + [3]],
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    vectors = rng.permutation(np.concatenate(groups))
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    assert_same_rows(find_embedding_duplicates(df), brute_force_dedup(vectors))


def test_isolated_pairs_match_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(10_000, 64))
    neighbors = [
        rotate_vectors(base[:500], 0.9001, rng),
        rotate_vectors(base[500:1000], 0.8999, rng),
    ]
    df = make_vectors_df(
        spark, list(enumerate(np.concatenate([base, *neighbors]).tolist()))
    )
    dropped = collect_dicts(find_embedding_duplicates(df).filter("NOT kept"))
    assert len(dropped) >= 0.99 * 500
    assert all(row["component_id"] == row["vec_id"] - 10_000 < 500 for row in dropped)


def test_finds_links_in_dense_region_just_below_threshold(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 64))
    vectors = np.concatenate(
        [base, rotate_vectors(base[[0] * 6000], math.sqrt(0.83), rng)]
    )
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    actual = collect_dicts(find_embedding_duplicates(df).orderBy("vec_id"))
    pairs = list(zip(actual, brute_force_dedup(vectors), strict=True))
    links, expected_links = np.array(
        [(row["n_links"], expected["n_links"]) for row, expected in pairs]
    ).T
    assert (links <= expected_links).all()
    assert links.sum() >= 0.99 * expected_links.sum() > 5000
    assert np.mean([row == expected for row, expected in pairs]) >= 0.99


def test_finds_all_neighbors_of_cluster_inside_dense_region(spark):
    rng = np.random.default_rng(5)
    region = rotate_vectors(np.ones((3000, 64)), math.sqrt(0.84), rng)
    cluster = rotate_vectors(region[[0] * 2200], 0.999, rng)
    borderline = rotate_vectors(region[[0] * 100], 0.895, rng)
    vectors = rng.permutation(np.concatenate([region, cluster, borderline]))
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    actual = find_embedding_duplicates(df, SortedProjections(miss_probability=1e-7))
    assert_same_rows(actual, brute_force_dedup(vectors))


def test_single_pass_connects_cluster_across_task_boundaries(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOWS_PER_TASK", 10)
    search = SortedProjections(window=2, miss_probability=0.9)
    vectors = rotate_vectors(np.ones((400, 8)), 0.999, np.random.default_rng(2))
    actual = find_embedding_duplicates(
        make_vectors_df(spark, list(enumerate(vectors.tolist()))), search
    )
    assert search.passes(len(vectors)) == 1
    assert_same_rows(actual, brute_force_dedup(vectors))


def test_long_chain_links_are_counted_without_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.delattr(embedding_dedup, "crowd_links")
    rng = np.random.default_rng(3)
    chain = [rng.normal(size=(1, 32))]
    while len(chain) < 1000:
        chain.append(rotate_vectors(chain[-1], 0.91, rng))
    vectors = rng.permutation(np.concatenate(chain))
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    actual = find_embedding_duplicates(df, SortedProjections(miss_probability=1e-7))
    assert_same_rows(actual, brute_force_dedup(vectors))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    components = {20: 20, 21: 20, 23: 23}
    expected = [
        dict(
            vec_id=i,
            n_links=int(i in components),
            component_id=components.get(i, i),
            kept=i != 21,
        )
        for i, _ in rows
    ]
    assert_same_rows(find_embedding_duplicates(make_vectors_df(spark, rows)), expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(make_vectors_df(spark, [])).isEmpty()


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = sorted(stored(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert_same_rows(embedding_components(spark, data_dir), expected)
