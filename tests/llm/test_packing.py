"""Test sequence packing against a sequential deficit round-robin and reference token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from basketcast.llm import jobs
from basketcast.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from basketcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    decode_token_ids,
    generate_text,
    read_table_rows,
    table,
)

TOKENIZER_PATH = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces sorted by position, asserting that they fill the sequences without gaps."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


def reference_round_robin(quanta, token_totals, packet_tokens):
    """Yield each token's queue index in standard deficit round-robin order."""
    remaining = list(token_totals)
    deficits = [0] * len(token_totals)
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                remaining[queue] and deficits[queue] >= packet_tokens * CREDIT_PER_TOKEN
            ):
                num_tokens = min(packet_tokens, remaining[queue])
                remaining[queue] -= num_tokens
                deficits[queue] -= packet_tokens * CREDIT_PER_TOKEN
                yield from [queue] * num_tokens


@pytest.mark.parametrize(
    ("round_tokens", "packet"), [(64, 1), (1000, 1), (64, 25), (64, 150)]
)
def test_distributed_packing_matches_sequential_schedule(spark, round_tokens, packet):
    texts = [
        generate_text(seed, 5 + seed * 7 % 90) for seed in range(60)
    ] + EDGE_CASE_TEXTS
    sources = (None, "books", "web")
    weights = {None: 0.02, "books": 1.0, "web": 2.3}
    documents_df = make_documents(spark, texts, sources)
    size_options = {
        "sequence_length": 64,
        "round_tokens": round_tokens,
        "packet_tokens": packet,
    }
    pieces_df = pack_documents(
        documents_df, TOKENIZER_PATH, 1, weights=weights, **size_options
    )
    sorted_pieces = sort_and_validate_pieces(pieces_df.collect(), 64)

    token_totals = [
        sum(len(encode(text)) for text in texts[queue::3]) for queue in range(3)
    ]
    quanta = DeficitRoundRobin.of(
        list(weights.values()), token_totals, round_tokens
    ).quanta.tolist()
    schedule = [
        sources.index(piece.source)
        for piece in sorted_pieces
        for _ in range(piece.length)
    ]
    assert schedule == list(reference_round_robin(quanta, token_totals, packet))

    tokens_by_doc = defaultdict(list)
    for piece in sorted_pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert tokens_by_doc == {doc_id: encode(text) for doc_id, text in enumerate(texts)}

    sequences = assemble_sequences(pieces_df, 0, 64).orderBy("sequence_id").collect()
    token_stream = [
        token for piece in sorted_pieces for token in decode_token_ids(piece.ids)
    ]
    padded_stream = [
        token for sequence in sequences for token in decode_token_ids(sequence.ids)
    ]
    assert padded_stream == token_stream + [0] * (-len(token_stream) % 64)


def test_sequences_match_source_weights_until_a_queue_is_exhausted(spark):
    documents_df = make_documents(
        spark, [generate_text(seed, 200) for seed in range(30)], ("a", "b")
    )
    pieces = pack_documents(
        documents_df, TOKENIZER_PATH, 1, sequence_length=100, weights={"a": 1, "b": 2}
    ).collect()
    source_a_counts = Counter()
    for piece in pieces:
        source_a_counts[piece.sequence_id] += piece.length * (piece.source == "a")
    assert {source_a_counts[sequence_id] for sequence_id in range(60)} == {33, 34}
    assert sum(
        source_a_counts[sequence_id] for sequence_id in range(60)
    ) == pytest.approx(2000, abs=1)


def test_sequences_preserve_proportions_of_many_sources(spark):
    sources = [f"source {i}" for i in range(100)]
    documents_df = make_documents(
        spark, [generate_text(seed, 10 + seed % 100) for seed in range(300)], sources
    )
    token_totals = Counter()
    counts_by_sequence = defaultdict(Counter)
    for piece in sort_and_validate_pieces(
        pack_documents(documents_df, TOKENIZER_PATH, 1).collect(), 2048
    ):
        token_totals[piece.source] += piece.length
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
    expected_counts = {
        source: 2048 * token_totals[source] / token_totals.total() for source in sources
    }
    _, *full_sequence_counts, _, _ = counts_by_sequence.values()
    # Sources at a sequence boundary absorb the rounding error of all other sources by shifting
    # tokens to or from the adjacent sequences.
    for source_counts in full_sequence_counts:
        errors = sorted(
            abs(source_counts[source] - expected_counts[source]) for source in sources
        )
        assert errors[-4] < 1.01 and errors[-1] < 12
    assert len(full_sequence_counts) > 10


def test_deficit_carryover_limits_document_splits_and_source_drift(spark):
    sources = [*"aaaabbcd"]
    documents_df = make_documents(
        spark, [generate_text(seed, 40 + seed % 31) for seed in range(800)], sources
    )
    pieces = sort_and_validate_pieces(
        pack_documents(documents_df, TOKENIZER_PATH, 1, packet_tokens=1024).collect(),
        2048,
    )
    token_totals = Counter()
    running_totals = Counter()
    for piece in pieces:
        token_totals[piece.source] += piece.length
    for piece in pieces:
        running_totals[piece.source] += piece.length
        progress = running_totals.total() / token_totals.total()
        assert all(
            abs(running_totals[source] - progress * token_totals[source]) < 2 * 1024
            for source in token_totals
        )
    # Documents split only at packet boundaries or, after the first short packet, sequence boundaries.
    assert len(pieces) - 800 <= token_totals.total() // 1024 + len(token_totals)
    assert sum(piece.length == piece.doc_tokens for piece in pieces) > 600


def test_duplicate_documents_are_rarely_adjacent(spark):
    rows = [(doc_id, generate_text(doc_id, 5), "web") for doc_id in range(200)] * 3
    pieces = sort_and_validate_pieces(
        pack_documents(
            table(spark, rows, DOCUMENTS_SCHEMA), TOKENIZER_PATH, 1
        ).collect(),
        2048,
    )
    doc_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert (
        len(doc_ids) == 600
        and sum(left == right for left, right in pairwise(doc_ids)) < 10
    )


def test_packing_handles_duplicates_nulls_and_long_text(spark):
    rows = [(1, "same", "a")] * 3 + [
        (None, "no id", "b"),
        (1, None, "c"),
        (2, generate_text(1, 9000), "d"),
    ]
    pieces = pack_documents(
        table(spark, rows, DOCUMENTS_SCHEMA), TOKENIZER_PATH, 1
    ).collect()
    token_counts = Counter(
        token
        for piece in sort_and_validate_pieces(pieces, 2048)
        for token in decode_token_ids(piece.ids)
    )
    assert token_counts == Counter(
        token for _, text, _ in rows for token in encode(text)
    )


def test_empty_input_returns_no_pieces(spark):
    pieces_df = pack_documents(make_documents(spark, []), TOKENIZER_PATH, 1)
    assert pieces_df.collect() == assemble_sequences(pieces_df, 0).collect() == []


def test_pack_sequences_job_packs_each_token_exactly_once(spark, small_shop):
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(small_shop, "documents")
    }
    packed_counts = Counter()
    for piece in sort_and_validate_pieces(
        jobs.pack_sequences(spark, small_shop).collect(), 2048
    ):
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in expected_tokens)
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
