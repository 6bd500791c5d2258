"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from basketcast.llm import tokenizing
from basketcast.llm.tokenizing import CachingWordEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = [*" \n\t\r.,'!aZ7é×÷ßΣж \u0085́ 漢🙂", "'s", "the", "<|endoftext|>"]


def load(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder_and_tokenizer(name):
    return CachingWordEncoder(load(name)), load(name)


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PARTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_tokenizer_on_mixed_whitespace_and_scripts(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    assert encoder.cuts_words and encoder.spelling
    assert_same_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    encoder = CachingWordEncoder(load(name))
    tokenizer = load(name)
    for seed in range(3):
        assert_same_ids(
            encoder, tokenizer, [generate_text(seed, 500), *EDGE_CASE_TEXTS[1:]]
        )
        assert len(encoder.remembered) <= 50


def test_encoder_handles_added_tokens_within_words():
    tokenizer = load(TOKENIZER_FILES[0])
    tokenizer.add_tokens(["renka", "of the"])
    assert_same_ids(CachingWordEncoder(tokenizer), tokenizer, [generate_text(0, 3000)])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load(TOKENIZER_FILES[0])
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingWordEncoder(tokenizer)
    assert not encoder.cuts_words
    assert_same_ids(encoder, tokenizer, [generate_text(0, 200), ""])
