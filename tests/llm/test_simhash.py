"""Test SimHash grouping, the Gray-order index and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from basketcast.llm import jobs
from basketcast.llm.components import connected_components
from basketcast.llm.gray_index import GrayIndex, gray_rank
from basketcast.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    link_fingerprints,
    group_near_duplicates,
)
from basketcast.sources.tables import create_local_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    find_component_roots,
    read_table_rows,
    table,
)


def reference_simhash(text):
    normalized_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", normalized_text)
    shingles = [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close(left, right, max_distance):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def make_clustered_codes(count):
    """Generate distinct 64-bit codes by random bit-flip walks from a few seed codes."""
    rng = random.Random(count)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(set(codes)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        codes.append(rng.choice(codes) ^ flip_mask)
    return np.array(sorted(set(codes)), np.uint64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c a b c", generate_text(0, 34_000)], ids=range(10)
)
def test_compute_simhash_matches_reference(text):
    assert compute_simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(64), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize(
    ("count", "distance"), [(13, 2), (700, 0), (700, 3), (700, 40)]
)
def test_gray_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    codes = make_clustered_codes(count)
    codes = codes[np.argsort(gray_rank(codes))]
    batches = GrayIndex(codes).pairs(distance, np.full(count, count))
    actual = sorted(pair for batch in batches for pair in zip(*batch, strict=True))
    int_codes = codes.tolist()
    pairs = combinations(range(count), 2)
    assert actual == [
        (i, j) for i, j in pairs if close(int_codes[i], int_codes[j], distance)
    ]


@pytest.mark.parametrize(
    ("distance", "max_cell_rows"), [(2, 1000), (2, 4), (3, 20), (0, 1)]
)
def test_splitting_cells_preserves_connected_components(spark, distance, max_cell_rows):
    codes = make_clustered_codes(400).view(np.int64).tolist()
    fingerprints_df = create_local_table(spark, zip(codes), "fingerprint long")
    actual = dict(link_fingerprints(fingerprints_df, distance, max_cell_rows).collect())
    edges = [pair for pair in combinations(codes, 2) if close(*pair, distance)]
    assert actual == find_component_roots(codes, edges)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600))]
    edges += [(700, 700), (2, 3), (3, 2)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_table(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 5000)
    rows = [
        *[(7, long_text, "a"), (3, long_text + " Extra", "a"), (None, long_text, "a")],
        *[(5, "a row that comes twice", None)] * 2,
        *[(9, None, "b"), (8, " ", "b"), (None, "alone and without an id", "c")],
        (5, "another text under the same id", "c"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    groups = (
        group_near_duplicates(documents_df).select("doc_id", "component_id").collect()
    )
    expected = [(7, 3), (3, 3), (None, 3), *[(5, 5)] * 3, (9, 8), (8, 8), (None, None)]
    assert Counter(map(tuple, groups)) == Counter(expected)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.schema == documents_df.schema
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (1, 3, 6, 7, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_group_similar_documents_job_matches_reference(spark, small_shop):
    rows = read_table_rows(small_shop, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b], 2)
    ]
    roots = find_component_roots(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert edges
    assert sorted(jobs.group_similar_documents(spark, small_shop).collect()) == sorted(
        expected
    )
