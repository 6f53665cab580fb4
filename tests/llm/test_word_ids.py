import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tipsmith.llm.packing import Tokenization
from tipsmith.llm.queries import TOKENIZER_FILE
from tipsmith.llm.word_ids import ALPHABETIC_CODE_POINT_LIMIT, WordEncoder

# Synthetic word fragments that trigger edge cases in normalization or pre-tokenization.
TEXT_FRAGMENTS = (
    *"aZsStñÉßẞİıΣςЖ中한0²'.,<|_-\x00\x1f\x85\xa0̸́​😀",
    *("'s", "'LL", "word", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"),
)


def load():
    return Tokenizer.from_str(Tokenization.from_file(TOKENIZER_FILE).definition)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(load())


def assert_matches_full_encoding(encoder, words):
    expected = [
        encoder.tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]
    ids, token_counts = encoder.encode(pa.array(words, pa.string()))
    assert ids.dtype == np.uint32
    assert token_counts.tolist() == [len(tokens) for tokens in expected]
    assert ids.tolist() == [token for tokens in expected for token in tokens]


def test_encodes_every_alphabetic_character_in_every_word_position(encoder):
    assert {"a", "Z", "ñ", "Ж"} <= set(map(chr, encoder.spellings))
    characters = map(chr, range(ALPHABETIC_CODE_POINT_LIMIT + 100))
    words = [
        word
        for char in characters
        for word in (char, f"{char}e", f"e{char}", f"É{char}{char}s.")
    ]
    assert_matches_full_encoding(encoder, words)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=6).map("".join)
    )
)
def test_encodes_edge_case_words(encoder, words):
    assert_matches_full_encoding(encoder, words)


def test_encodes_empty_input_and_very_long_word(encoder):
    assert_matches_full_encoding(encoder, [])
    assert_matches_full_encoding(encoder, ["añB" * 50_000 + "!"])


def test_supports_tokenizer_that_does_not_split_on_punctuation():
    tokenizer = load()
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert_matches_full_encoding(
        WordEncoder(tokenizer), ["word", "word,", "Don't", "a1"]
    )


def test_supports_tokenizer_with_added_token():
    tokenizer = load()
    tokenizer.add_tokens(["tipsmith"])
    assert_matches_full_encoding(
        WordEncoder(tokenizer), ["tipsmith", "atipsmiths,", "word"]
    )
