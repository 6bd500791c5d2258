"""Test substring deduplication against brute-force sliding-window references."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketcast.llm import jobs
from basketcast.llm.repeats import remove_repeats, with_repeated_spans
from basketcast.llm.suffix_sorting import common_prefix_length, deep_shallow_sort
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)

PARTS = [b"a", b"b", b"\0", b"\xff", b"a" * 20]
STRINGS = st.lists(st.sampled_from(PARTS), max_size=8).map(b"".join)


def spans_by_counting(texts, window):
    encoded_texts = [(text or "").encode() for text in texts]
    starts_per_text = [range(len(content) - window + 1) for content in encoded_texts]
    window_counts = Counter(
        content[start : start + window]
        for content, starts in zip(encoded_texts, starts_per_text, strict=True)
        for start in starts
    )
    for content, starts in zip(encoded_texts, starts_per_text, strict=True):
        repeat_mask = bytearray(len(content))
        for start in starts:
            if window_counts[content[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def spans_by_reading_in_order(texts, window):
    seen = set()
    for content in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_spans(spark, texts, window, keep_first, **options):
    spans_df = with_repeated_spans(
        make_documents(spark, texts), window, keep_first=keep_first, **options
    )
    actual = [
        list(map(tuple, row.repeated_spans)) for row in sorted(spans_df.collect())
    ]
    reference_fn = spans_by_reading_in_order if keep_first else spans_by_counting
    assert actual == list(reference_fn(texts, window))


@pytest.fixture(params=[True, False], ids=["first kept", "all removed"])
def keep_first(request):
    return request.param


@given(st.lists(STRINGS, max_size=40), st.sampled_from([0, 8, 32]))
def test_deep_shallow_sort_is_stable(strings, shallow_depth):
    expected = sorted(range(len(strings)), key=strings.__getitem__)
    assert deep_shallow_sort(strings, shallow_depth) == expected


@given(STRINGS, STRINGS)
def test_common_prefix_length_matches_reference(left, right):
    assert common_prefix_length(left, right) == len(os.path.commonprefix([left, right]))


def test_spans_handle_threshold_lengths_overlaps_and_document_boundaries(
    spark, keep_first
):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    below_threshold = letters[:399]
    at_threshold = letters[500:900]
    intra_doc_repeat = letters[1000:1450]
    split_passage = letters[2000:]
    long_text = generate_text(1, 30_000)
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (below_threshold, at_threshold)
            for delimiter in "12"
        ),
        f"{intra_doc_repeat} twice in one text {intra_doc_repeat}",
        *(split_passage[:600], split_passage[:300], split_passage[300:600]),
        *("q" * 400, "r" * 401, "st" * 900, "the " * 90 + "of " * 170),
        *(long_text, long_text[60_000:64_000], long_text[-400:]),
        *EDGE_CASE_TEXTS,
    ]
    assert_spans(spark, texts, 400, keep_first)


@pytest.mark.parametrize(
    ("window", "max_group_variants"),
    [(1, 1000), (14, 1000), (14, 2), (60, 1000), (60, 2)],
)
def test_spans_handle_partial_matches_in_regular_and_oversized_groups(
    spark, window, max_group_variants, keep_first
):
    rng = random.Random(window)

    def make_random_string(parts, min_parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(min_parts, max_parts)))

    phrases = [make_random_string("ab", 1, window // 3 + 1) for _ in range(6)]
    texts = [make_random_string([*phrases, "a", "b"], 0, 40) for _ in range(80)]
    assert_spans(
        spark, texts, window, keep_first, max_group_variants=max_group_variants
    )


def test_spans_handle_skew_from_passage_repeated_in_many_contexts(spark, keep_first):
    passages = [generate_text(0, 200)[:size] for size in (330, 370, 700)]
    texts = [
        generate_text(seed % 50, 40) + passages[seed % 3] + generate_text(seed, 40)
        for seed in range(1, 240)
    ]
    assert_spans(spark, texts, 400, keep_first, max_group_variants=10)


def test_remove_repeats_preserves_rows_schema_and_utf8_boundaries(spark):
    shared_passage = "0123456789"
    rows = [
        *[(1, f"é{shared_passage}é one", "a"), (2, f"ĩ{shared_passage}ü two", "a")],
        *[(3, "a repeated row", None)] * 2,
        *[(None, f"x{shared_passage}", "b"), (None, "left alone", "b"), (1, None, "c")],
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumnRenamed(
        "source", "repeated_spans"
    )
    cleaned_df = remove_repeats(documents_df, 10)
    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [
        (1, " one", "a"),
        (2, " two", "a"),
        (3, "", None),
        (3, "", None),
        (None, "x", "b"),
    ]
    assert Counter(row[:3] for row in cleaned_df.collect()) == Counter(
        [*expected, *rows[-2:]]
    )
    plan = (
        cleaned_df.where("text != ''")._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_keep_first_prefers_lowest_id_and_treats_duplicate_rows_as_one_document(spark):
    expected_texts = {
        (None, "a0123456789"): "a",
        (2**63 - 1, "b0123456789"): "b",
        (0, "c0123456789"): "c",
        (-(2**63), "d0123456789"): "d0123456789",
        (3, "a repeated row"): "a repeated row",
        (4, "loop" * 20): "loop",
        (5, None): None,
    }
    tied_rows = [(6, "-tied on an id"), (6, "+tied on an id")]
    rows = [
        (*row, None) for row in [*expected_texts, (3, "a repeated row"), *tied_rows]
    ]
    cleaned_rows = remove_repeats(
        table(spark, rows, DOCUMENTS_SCHEMA), 10, keep_first=True
    ).collect()
    expected = [(doc_id, expected_texts[doc_id, text]) for doc_id, text, _ in rows[:-2]]
    assert Counter(row[:2] for row in cleaned_rows if row.doc_id != 6) == Counter(
        expected
    )
    assert sorted(row.text[1:] for row in cleaned_rows if row.doc_id == 6) == [
        "",
        "tied on an id",
    ]


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    rows = [(1, generate_text(0, 100), None)] * 20_000 + [
        (2, generate_text(1, 100), None)
    ]
    lengths_df = remove_repeats(table(spark, rows, DOCUMENTS_SCHEMA)).selectExpr(
        "length(text) AS length"
    )
    assert dict(lengths_df.groupBy("length").count().collect()) == {
        0: 20_000,
        len(rows[-1][1]): 1,
    }


def test_empty_input_returns_no_rows(spark, keep_first):
    assert (
        remove_repeats(make_documents(spark, []), keep_first=keep_first).collect() == []
    )


def test_remove_repeated_passages_job_matches_reference(spark, small_shop):
    rows = read_table_rows(small_shop, "documents")
    expected = []
    for row, spans in zip(
        rows, spans_by_counting([row["text"] for row in rows], 400), strict=True
    ):
        content = row["text"].encode()
        cleaned_bytes = bytearray(content)
        masked_bytes = bytearray(content)
        for start, end in reversed(spans):
            del cleaned_bytes[start:end]
            masked_bytes[start:end] = b"\xff"
        stats = len(content), len(content) - len(cleaned_bytes), len(spans)
        digest = hashlib.sha256(cleaned_bytes).hexdigest()
        expected.append(
            (row["doc_id"], *stats, digest, masked_bytes.decode(errors="ignore"))
        )
    assert sorted(jobs.remove_repeated_passages(spark, small_shop).collect()) == sorted(
        expected
    )
