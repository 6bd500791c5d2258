"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from basketcast.llm import jobs
from basketcast.llm.embedding_dedup import find_embedding_duplicates
from basketcast.llm.quantizing import Quantizer, learn_rotation
from basketcast.llm.vectors import normalize_rows
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    find_component_roots,
    read_table_rows,
    table,
)


def brute_force_dedup(rows, min_cosine=0.93):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_component_roots(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids, adjacency.sum(1), strict=True)
    )


def make_near_duplicates(cluster_sizes, noise, offset=0.0):
    rng = np.random.default_rng(0)
    centroids = normalize_rows(
        rng.normal(size=(len(cluster_sizes), 64)) + offset
    ).repeat(cluster_sizes, axis=0)
    vectors = centroids + noise * rng.normal(size=centroids.shape)
    vectors *= rng.uniform(1, 9, (len(centroids), 1))
    return [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("tile_rows", [1000, 40])
def test_near_duplicate_clusters_match_brute_force_with_and_without_tiling(
    spark, tile_rows
):
    rows = make_near_duplicates([300, 20, 5, *[2] * 50, *[1] * 400], noise=0.01)
    rows += [(2000 + i, *rows[i % 3][1:]) for i in range(30)]
    actual = find_embedding_duplicates(
        table(spark, rows, EMBEDDINGS_SCHEMA), tile_rows=tile_rows
    )
    assert sorted(actual.collect()) == brute_force_dedup(rows)


@pytest.mark.parametrize("offset", [0.0, 1.0])
def test_finds_pairs_near_threshold_without_false_positives(spark, offset):
    rows = make_near_duplicates([10] * 200, noise=0.034, offset=offset)
    actual = np.array(
        sorted(
            find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA)).collect()
        )
    )
    expected = np.array(brute_force_dedup(rows))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.998 * expected[:, 1].sum() > 5000


@pytest.mark.parametrize(("min_cosine", "recall"), [(0.3, 1), (0.8, 0.99999)])
def test_low_thresholds_count_each_pair_once(spark, min_cosine, recall):
    rows = make_near_duplicates([4] * 100, noise=0.055)
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = find_embedding_duplicates(
        embeddings, min_cosine, recall=recall, tile_rows=100
    )
    assert sorted(actual.collect()) == brute_force_dedup(rows, min_cosine)


def test_quantizer_raises_when_target_recall_is_unreachable(monkeypatch):
    monkeypatch.setattr("basketcast.llm.quantizing._MAX_TABLES", 3)
    with pytest.raises(ValueError, match="Hashing finds only"):
        Quantizer.fit(np.eye(16), 8, 0.93, 0.9995)


def test_handles_edge_case_rows(spark):
    rows = [(10 + i, vector, 0) for i, vector in enumerate(EDGE_CASE_VECTORS * 2)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, [1.0, 1.0], 0)] * 2 + [
        (None, [3e38, 3e38], 0),
        (4, [1.0, 1.0, 0.1], 0),
    ]
    expected_duplicates = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (4, 3, 2, False),
    ]
    actual = find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(
        rng.normal(size=(5000, 16)) * np.geomspace(5, 0.5, 16) + 0.5
    )
    centred = unit_vectors - unit_vectors.mean(axis=0)
    rotation = learn_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert np.abs(centred @ rotation).sum() > np.abs(centred @ random_rotation).sum()

    codes = (
        Quantizer.fit(unit_vectors, 8, 0.93, 0.999)
        .substrings(unit_vectors)
        .astype(np.uint8)
    )
    assert np.abs(np.unpackbits(codes, axis=1).mean(axis=0) - 0.5).max() < 0.06


def test_job_finds_injected_near_duplicates(spark, small_shop, tmp_path):
    rows = [tuple(row.values()) for row in read_table_rows(small_shop, "embeddings")]
    rows += [
        (10_000 + vec_id, [0.0, *vector[1:]], label)
        for vec_id, vector, label in rows[::9]
    ]
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(jobs.group_similar_embeddings(spark, str(tmp_path)).collect())
    assert (
        actual == brute_force_dedup(rows) and sum(not row.kept for row in actual) > 10
    )
