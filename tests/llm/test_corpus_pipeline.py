"""Integration tests that each corpus pipeline stage takes effect and preserves clean text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketcast.llm.runtime import materialize
from basketcast.sources.tables import create_local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, generate_text, table
from tests.llm.test_packing import encode, sort_and_validate_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LONG_ROW = (1, generate_text(1, 30_000), "en", "web", None)
NULL_ID_ROW = (None, generate_text(2, 200), "en", "web", 0)
DUPLICATE_ROW = (3, generate_text(3, 200), None, None, 0)
DUPLICATE_ID_ROWS = [(4, generate_text(seed, 200), "en", "books", 0) for seed in (4, 5)]
EDGE_CASE_TEXT_ROWS = [
    (10 + i, text, None, "web", None) for i, text in enumerate(EDGE_CASE_TEXTS)
]
NULL, EMPTY, BLANK, *SHORT, ONE_LETTER = EDGE_CASE_TEXT_ROWS
ALL_NULL_ROW = (None,) * 5
EDGE_CASE_ROWS = [
    LONG_ROW,
    NULL_ID_ROW,
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    *DUPLICATE_ID_ROWS,
    *EDGE_CASE_TEXT_ROWS,
    ALL_NULL_ROW,
]


def count_stage_output_rows(spark, stage):
    """Run a stage on ``EDGE_CASE_ROWS`` with conflicting column names and count each output row."""
    docs = table(spark, EDGE_CASE_ROWS, SCHEMA)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(list(row[5:]) == docs.columns[5:] for row in rows)
    return Counter(row[:5] for row in rows)


def test_each_stage_removes_only_expected_content(spark):
    passage = generate_text(999, 100)
    clean = {seed: generate_text(seed, 150 + seed) for seed in range(60)} | {
        60: generate_text(60, 6000)
    }
    overlapping = {
        100 + n: f"{generate_text(100 + n, 200)}{n}{passage}{n} The end."
        for n in range(3)
    }
    duplicates = {200: clean[1], 201: clean[60] + " More."}
    low_quality = {300 + seed: junk(300 + seed) for seed in range(12)} | {
        400: None,
        401: "",
    }
    texts = clean | overlapping | duplicates | low_quality
    rows = [
        (i, text, None, ["a", "b", None][i % 3], len(text or ""))
        for i, text in texts.items()
    ]

    docs = create_local_table(spark, rows, SCHEMA)
    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == create_local_table(spark, [], SCHEMA).dtypes
        results.append(docs.collect())
    filtered, doc_deduped, passage_deduped, mixed = results

    assert {
        row.doc_id: row.text for row in filtered
    } == clean | overlapping | duplicates
    assert {row.doc_id: row.text for row in doc_deduped} == clean | overlapping
    expected_texts = (
        clean
        | overlapping
        | {i: overlapping[i].replace(passage, "") for i in (101, 102)}
    )
    assert {row.doc_id: row.text for row in passage_deduped} == expected_texts
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {
        copy_counts[row.doc_id] for row in passage_deduped if row.source == "a"
    } == {0, 1}
    assert (
        max(copy_counts[row.doc_id] for row in passage_deduped if row.source is None)
        > 1
    )

    pieces = sort_and_validate_pieces(
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect(), 2048
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(encode(row.text)) for row in mixed
    )
    num_splits = len(pieces) - len(mixed)
    num_tokens = sum(piece.length for piece in pieces)
    assert num_splits <= num_tokens // corpus_pipeline.PACKET_TOKENS + 3


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_quality_filter_classifies_edge_cases_by_text_only(spark):
    row_counts = count_stage_output_rows(spark, corpus_pipeline.filter_quality)
    assert (
        Counter(
            [LONG_ROW, NULL_ID_ROW, DUPLICATE_ROW, DUPLICATE_ROW, *DUPLICATE_ID_ROWS]
        )
        <= row_counts
        <= Counter(EDGE_CASE_ROWS)
    )
    assert not {NULL, EMPTY, BLANK, ALL_NULL_ROW} & set(row_counts)


def test_document_dedup_collapses_duplicate_rows_and_blank_texts(spark):
    expected = [
        LONG_ROW,
        NULL_ID_ROW,
        DUPLICATE_ROW,
        *DUPLICATE_ID_ROWS,
        NULL,
        *SHORT,
        ONE_LETTER,
    ]
    assert count_stage_output_rows(
        spark, corpus_pipeline.deduplicate_documents
    ) == Counter(expected)


def test_passage_dedup_drops_empty_texts_collapses_repeats_and_updates_n_chars(spark):
    collapsed_row = (ONE_LETTER[0], ONE_LETTER[1][0], *ONE_LETTER[2:])
    retained_rows = (
        LONG_ROW,
        NULL_ID_ROW,
        DUPLICATE_ROW,
        DUPLICATE_ROW,
        *DUPLICATE_ID_ROWS,
        BLANK,
        *SHORT,
        collapsed_row,
    )
    expected = [(*row[:4], len(row[1])) for row in retained_rows]
    assert count_stage_output_rows(
        spark, corpus_pipeline.deduplicate_passages
    ) == Counter(expected)


def test_mix_upsamples_edge_case_rows_of_small_sources_three_times(spark):
    row_counts = count_stage_output_rows(spark, corpus_pipeline.mix)
    assert row_counts <= Counter(3 * EDGE_CASE_ROWS)
    assert [
        row_counts[row]
        for row in (DUPLICATE_ROW, ALL_NULL_ROW, *DUPLICATE_ID_ROWS, LONG_ROW)
    ] == [6, 3, 3, 3, 1]


def test_pack_preserves_token_counts_for_edge_case_rows(spark):
    pieces = corpus_pipeline.pack(
        spark, table(spark, EDGE_CASE_ROWS, SCHEMA), ""
    ).collect()
    actual, expected = Counter(), Counter()
    for piece in sort_and_validate_pieces(pieces, 2048):
        actual[piece.doc_id] += piece.length
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode(text))
    assert actual == expected


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate_documents, corpus_pipeline.mix]
)
def test_tie_breaking_is_independent_of_input_order(spark, stage):
    rows = [(1, generate_text(1, 20), lang, "web", 0) for lang in ("de", "en", None)]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        docs = create_local_table(spark, ordered_rows, SCHEMA).coalesce(1)
        tagged = docs.withColumn("tags", F.create_map("source", "lang"))
        results.append(stage(spark, tagged, "").collect())
    assert results[0] and results[0] == results[1]
