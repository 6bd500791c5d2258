"""Test lossless round trips, checkpoints and checksums for the rANS codec and token shards."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketcast.llm import jobs
from basketcast.llm.__main__ import main
from basketcast.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from basketcast.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from basketcast.llm.tokenizing import resolve_tokenizer_path
from basketcast.sources.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    decode_token_ids,
    generate_text,
    read_table_rows,
    table,
)

TOKENIZER_PATH = resolve_tokenizer_path(jobs.SHARD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def make_skewed_ids(count, vocab_size=50_000):
    return np.random.default_rng(count).zipf(1.3, count) % vocab_size


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 4000), st.sampled_from([1, 2, 50_000]), st.integers(1, 5), st.data()
)
def test_block_round_trips_for_any_range(count, vocab_size, lanes, data):
    token_ids = make_skewed_ids(count, vocab_size)
    freq_table = FrequencyTable.from_counts(np.bincount(token_ids))
    block = encode_block(token_ids, freq_table, lanes)
    assert np.array_equal(decode_block(block, freq_table), token_ids)
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert np.array_equal(
        decode_block(block, freq_table, start, stop), token_ids[start:stop]
    )


def test_compressed_size_is_close_to_entropy():
    token_ids = make_skewed_ids(1_000_000)
    counts = np.bincount(token_ids)
    entropy_bytes = -np.log2(counts[token_ids] / len(token_ids)).sum() / 8
    assert (
        len(encode_block(token_ids, FrequencyTable.from_counts(counts)))
        < 1.03 * entropy_bytes
    )


def test_decodes_from_checkpoint_when_another_segment_is_corrupt():
    token_ids = make_skewed_ids(5000)
    freq_table = FrequencyTable.from_counts(np.bincount(token_ids))
    # Deliberately corrupt the middle of the stream, for this test only.
    block = bytearray(encode_block(token_ids, freq_table, 2))
    block[len(block) // 8 * 4] ^= 0xFF
    assert np.array_equal(decode_block(block, freq_table, 4500), token_ids[4500:])
    with pytest.raises(CorruptDataError):
        decode_block(block, freq_table)


def test_rejects_token_id_with_zero_frequency():
    with pytest.raises(ValueError, match="lacks"):
        encode_block(np.array([1]), FrequencyTable.from_counts(np.array([4, 0, 4])))


def test_edge_case_rows_round_trip_in_order_and_corruption_is_detected(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(1, 80)),
    ]
    rows = [(7 * i - 100, text, None) for i, text in enumerate(texts)]
    rows = [(None, "no id", None)] * 2 + rows + [rows[-1]]
    write_token_shards(
        table(spark, rows[::-1], DOCUMENTS_SCHEMA),
        str(tmp_path),
        TOKENIZER_PATH,
        2,
        500,
    )

    token_stream, expected = [], []
    for doc_id, text, _ in rows:
        expected.append((doc_id, len(token_stream), len(encode(text)), encode(text)))
        token_stream += encode(text)
    stored_rows = sorted(
        read_token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [(*row[:3], decode_token_ids(row.ids)) for row in stored_rows] == expected

    chunks = sorted(
        read_token_range(
            spark, str(tmp_path), 30_000, len(token_stream) - 700
        ).collect()
    )
    assert [
        token for chunk in chunks for token in decode_token_ids(chunk.ids)
    ] == token_stream[30_000:-700]

    # Deliberately corrupt a shard, for this test only.
    shard_path = min((tmp_path / "shards").iterdir())
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_token_shards(make_documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2)
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_export_tokens_job_matches_reference(spark, medium_shop):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(medium_shop, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(jobs.export_tokens(spark, medium_shop).collect()) == expected


def test_cli_writes_shards_and_report(spark, small_shop, tmp_path):
    main(["export_tokens", small_shop, str(tmp_path)])
    report_df = read_table(spark, f"{tmp_path}/results", "export_tokens")
    assert (
        read_token_shards(spark, f"{tmp_path}/export_tokens").count()
        == report_df.count()
        == 200
    )
