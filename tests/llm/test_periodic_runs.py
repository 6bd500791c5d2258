"""Test suffix trees and periodic run detection against brute-force references."""

import hashlib
import itertools
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import jobs
from basketcast.llm.periodic_runs import (
    RunThresholds,
    find_runs,
    summarize_runs,
    with_periodic_runs,
)
from basketcast.llm.suffix_trees import SuffixForest, build_suffix_tree
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)

REPEATED_STRINGS = st.builds(
    lambda pattern, repeats: pattern * repeats,
    st.text("abc", max_size=4),
    st.integers(1, 6),
)
STRINGS = st.builds(
    lambda parts, repeats: "".join(parts) * repeats,
    st.lists(REPEATED_STRINGS, max_size=3),
    st.integers(1, 5),
)


def brute_force_runs(words, min_words=6, min_repeats=4):
    symbols = np.unique(np.array(list(words), object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if stop - start >= period:
                min_period_by_span.setdefault((start, stop - start + period), period)
    runs = [
        (start, length, period)
        for (start, length), period in min_period_by_span.items()
    ]
    qualifying_runs = [
        run for run in runs if run[1] >= max(min_words, min_repeats * run[2])
    ]
    return sorted(qualifying_runs, key=lambda run: run[::2])


def expected_summary(text):
    words = (text or "").encode().split()
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    longest_run = [None] * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run))
        longest_run = [start, length, period, 1000 * length // period]
    return (
        len(runs),
        *longest_run,
        *(
            hashlib.sha256(part).hexdigest()
            for part in (serialized_runs, collapsed_text)
        ),
    )


@given(STRINGS)
def test_suffix_tree_internal_nodes_match_branching_substrings(string):
    text = string[:60] + "$"
    parents, depths, starts = build_suffix_tree(list(text.encode()))
    path_labels = [
        text[start : start + depth] for start, depth in zip(starts, depths, strict=True)
    ]
    suffixes = [text[i:] for i in range(len(text))]
    branching_substrings = {
        os.path.commonprefix(pair) for pair in itertools.combinations(suffixes, 2)
    } | {""}
    assert path_labels[: len(text)] == suffixes and sorted(
        path_labels[len(text) :]
    ) == sorted(branching_substrings)
    for label, parent in zip(path_labels, parents, strict=True):
        assert path_labels[parent] == max(
            (
                prefix
                for prefix in branching_substrings
                if label[:-1].startswith(prefix)
            ),
            key=len,
        )


@settings(deadline=None)
@given(st.lists(STRINGS.map(lambda string: string[:40]), min_size=1, max_size=4))
def test_common_extension_matches_common_prefix_length(strings):
    forest = SuffixForest(strings)
    for string, offset in zip(strings, forest.offsets, strict=False):
        pairs = np.array(list(itertools.permutations(range(len(string) + 1), 2)), int)
        expected = [
            len(os.path.commonprefix([string[i:], string[j:]])) for i, j in pairs
        ]
        assert (
            forest.common_extension(*pairs.reshape(-1, 2).T + offset).tolist()
            == expected
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(STRINGS, min_size=1, max_size=4), st.sampled_from([(6, 4), (0, 2), (9, 3)])
)
def test_find_runs_matches_brute_force(strings, thresholds):
    runs_per_string = (brute_force_runs(string, *thresholds) for string in strings)
    expected = [
        [i, *run] for i, runs in enumerate(runs_per_string) for run in sorted(runs)
    ]
    assert sorted(find_runs(strings, RunThresholds(*thresholds)).tolist()) == expected


def test_find_runs_on_all_binary_strings_up_to_length_twelve():
    strings = [
        "".join(bits) for n in range(13) for bits in itertools.product("01", repeat=n)
    ]
    runs_per_string = (brute_force_runs(string, 0, 2) for string in strings)
    expected = [[i, *run] for i, runs in enumerate(runs_per_string) for run in runs]
    assert find_runs(strings, RunThresholds(0, 2)).tolist() == expected


def test_nested_runs_are_listed_and_collapsed(spark):
    text = "so\n" + ("ha " * 6 + "ho\t") * 4 + "ha end"
    (row,) = with_periodic_runs(make_documents(spark, [text])).collect()
    assert row.runs == [(1, 6, 1), (1, 29, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert row.collapsed_text == "so ha ho end"


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    tied_runs_text = "a b " * 4 + "x " + "c d " * 4
    texts = [
        *EDGE_CASE_TEXTS,
        tied_runs_text,
        "é é " * 9,
        "A a A a A a a",
        generate_text(1, 300),
    ]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    rows += [rows[-4], (None, tied_runs_text, None)]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumnRenamed(
        "source", "longest"
    )
    runs_df = with_periodic_runs(documents_df)
    assert runs_df.columns == [*documents_df.columns, "runs", "collapsed_text"]
    expected = Counter((doc_id, *expected_summary(text)) for doc_id, text, _ in rows)
    assert Counter(summarize_runs(runs_df).collect()) == expected


def test_long_texts_are_not_truncated(spark):
    pattern = [f"w{i}" for i in range(30_000)]
    texts = ["x " * 150_000, " ".join(["intro", *pattern * 4, "w0", "outro"])]
    actual = sorted(with_periodic_runs(make_documents(spark, texts)).collect())
    assert [row.runs for row in actual] == [[(0, 150_000, 1)], [(1, 120_001, 30_000)]]
    assert [row.collapsed_text.split() for row in actual] == [
        ["x"],
        ["intro", *pattern, "outro"],
    ]


def test_empty_input_returns_no_rows(spark):
    assert summarize_runs(with_periodic_runs(make_documents(spark, []))).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunThresholds(min_repeats=1)


def test_find_periodic_runs_job_matches_reference_without_shuffle(spark, small_shop):
    summary_df = jobs.find_periodic_runs(spark, small_shop)
    assert "Exchange" not in summary_df._jdf.queryExecution().executedPlan().toString()
    rows = read_table_rows(small_shop, "documents")
    assert sorted(summary_df.collect()) == sorted(
        (row["doc_id"], *expected_summary(row["text"])) for row in rows
    )
