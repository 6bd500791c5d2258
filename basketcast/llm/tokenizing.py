"""Tokenize documents into a single ordered stream of token ids.

Most words in a corpus are repeats, so texts are split at the tokenizer's own boundaries and the
``tokenizers`` library encodes each distinct word once. The resulting ids are identical to those
from encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketcast.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    slice_by_weight,
    split_batches,
)
from basketcast.llm.runtime import Batches, map_arrow_batches, materialize, utf8_bytes
from basketcast.sources.tables import create_local_table

# Token id columns are binary, with the ids packed contiguously in this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_BYTES_PER_CALL = 2**15
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
# Covers every kind of split point, plus whitespace that tokenizers tend to treat specially.
_PROBE_TEXT = "It's 12 été, or 3.5.  So...\nÉlan\nnext\n\nThen, x \ny\t z (a) b.c,d "
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
# One or more UTF-8 encoded _LETTERS, with an optional leading space.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# An added token of this form contains no split point and cannot occur inside a plain word.
_TAG_PATTERN = re.compile(r"[<\[][^\s.,]*")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_token_stream(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign stream offsets in ``order``.

    Returns one row per input row: ``doc_id``, the ``carry`` columns, ``ids``, ``n_tokens`` and
    ``start``, the global token offset. Null text is treated as empty. Ties are broken by a hash of
    the text, so the result does not depend on how the input is partitioned.
    """
    order = [*order, F.xxhash64("text")]
    sorted_df = (
        documents.select(
            F.col("doc_id").cast("long"), *carry, utf8_bytes("text").alias("text")
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    encode = partial(_encode_partition, Path(tokenizer_path).read_text("utf-8"), end_id)
    token_fields = "ids binary, n_tokens long, start long, block int"
    schema = f"{sorted_df.drop('text').schema.toDDL()}, {token_fields}"
    encoded_df = materialize(map_arrow_batches(sorted_df, encode, schema), "tokens")

    # There is one block per shuffle partition, so the totals are small enough to collect.
    block_totals = sorted(encoded_df.groupBy("block").agg(F.sum("n_tokens")).collect())
    prefix_sums = accumulate((n_tokens for _, n_tokens in block_totals), initial=0)
    block_offsets = zip((block for block, _ in block_totals), prefix_sums, strict=False)
    offsets_df = create_local_table(
        documents.sparkSession, block_offsets, "block int, before long"
    )
    return encoded_df.join(F.broadcast(offsets_df), "block").select(
        "doc_id",
        *carry,
        "ids",
        "n_tokens",
        (F.col("before") + F.col("start")).alias("start"),
    )


def flatten_token_ids(column: pa.Array) -> np.ndarray:
    """Return all token ids in a binary column as one flat array."""
    return unpack_binary_array(column)[0].view(TOKEN_ID_DTYPE)


def _encode_partition(definition: str, end_id: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for batch in split_batches(batches, "text"):
        ids, offsets = _get_worker_encoder(definition).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield (
            batch.drop_columns("text")
            .append_column("ids", to_binary_array(ids, offsets))
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column("start", pa.array(token_count + offsets[:-1]))
            .append_column(
                "block", pa.array(np.full(len(batch), partition_id, np.int32))
            )
        )
        token_count += len(ids)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingWordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingWordEncoder(Tokenizer.from_str(definition))


class CachingWordEncoder:
    """A tokenizer wrapper with a bounded LRU cache of encoded words.

    For a word of Latin letters, normalisation and pre-tokenization reduce to a per-character
    mapping, so such words go straight to the tokenizer's model. This fast path and word splitting
    are both verified on probe text first, with a fallback to the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.remembered = pa.record_batch([[], []], _WORD_CACHE_SCHEMA)
        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        words = np.split(probe, np.flatnonzero(_safe_split_mask(probe)))
        per_word_pieces = [
            piece for word in words for piece in self._pieces(word.tobytes().decode())
        ]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_words = per_word_pieces == self._pieces(_PROBE_TEXT) and all(
            map(_TAG_PATTERN.fullmatch, added_tokens)
        )
        self.spelling = self._learn_spelling() if self.cuts_words else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and each text's offset into them."""
        data, text_offsets = unpack_binary_array(texts)
        split_mask = (
            _safe_split_mask(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        # Arrow would otherwise retain the memory pages of every previous copy of the word cache.
        pa.default_memory_pool().release_unused()
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[first_word_indices] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self.remembered["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        is_miss = cache_indices < 0
        is_plain = np.zeros(len(words), bool)
        encoded = self.remembered["ids"].take(pa.array(cache_indices, mask=is_miss))

        if self.spelling:
            is_plain[is_miss] = pc.match_substring_regex(
                words.filter(is_miss), _PLAIN_WORD_PATTERN
            )
        for mask, encode in (
            (is_plain, self._by_model),
            (is_miss & ~is_plain, self._by_tokenizer),
        ):
            if mask.any():
                uncached = words.filter(mask)
                chunks = slice_by_weight(
                    pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
                )
                encoded_chunks = [
                    encode(uncached[chunk].to_numpy(zero_copy_only=False))
                    for chunk in chunks
                ]
                encoded = pc.replace_with_mask(
                    encoded, mask, pa.concat_arrays(encoded_chunks)
                )

        # Move these words to the front of the cache and evict the least recently used.
        recent_entries = pa.record_batch([words, encoded], _WORD_CACHE_SCHEMA)
        recent_entries = recent_entries.filter(
            pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        )
        older_entries = self.remembered.filter(word_indices.is_null())
        self.remembered = pa.concat_batches([recent_entries, older_entries])[
            :_CACHED_WORDS
        ]
        return encoded

    def _by_model(self, words: Iterable[bytes]) -> pa.Array:
        pieces = b"\0".join(words).decode().translate(self.spelling).split("\0")
        tokenize = self._tokenizer.model.tokenize
        return _pack_token_ids(
            [token.id for token in tokenize(piece)] for piece in pieces
        )

    def _by_tokenizer(self, words: Iterable[bytes]) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _pack_token_ids(encoding.ids for encoding in encodings)

    def _learn_spelling(self) -> list[str] | None:
        """Build the translation table from code point to model input, or None if a probe fails."""
        char_map = [chr(code_point) for code_point in range(256)]
        for letter in _LETTERS:
            char_map[ord(letter)] = "".join(self._pieces(letter))
        char_map[ord(" ")] = "".join(self._pieces(" a")).removesuffix(
            char_map[ord("a")]
        )
        probes = (_LETTERS, f" {_LETTERS[::-1]}")
        probes_match = all(
            self._pieces(word) == [word.translate(char_map)] for word in probes
        )
        return char_map if probes_match else None

    def _pieces(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        if self._tokenizer.pre_tokenizer is None:
            return [text]
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 bytes can be split without changing the tokens.

    These are: between a visible character and a space or line feed, after such a line feed if a
    letter follows, and between a letter and a full stop or comma.
    """
    case_folded = data | 0x20
    is_ascii_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    # The two-byte characters from U+00C0 on are all visible; up to U+00FF all but two are letters.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_letter = is_ascii_letter.copy()
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_letter[1:] |= (data[:-1] == 0xC3) & (case_folded[1:] != 0xB7)
    is_line_feed = data == ord("\n")

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = ends_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    split_mask[1:-1] |= ends_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    split_mask[2:-1] |= (
        ends_visible[:-2] & is_line_feed[1:-1] & (is_ascii_letter | (data == 0xC3))[2:]
    )
    return split_mask
