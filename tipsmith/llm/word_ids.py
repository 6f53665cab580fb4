"""Encode individual words as token ids, with a fast path for their alphabetic prefixes.

A tokenizer spends most of its time on normalization and pre-tokenization, which for a run of plain
letters amount to a per-character mapping. Such prefixes are normalized with a translation table and
passed directly to the tokenizer's model. The table is built by probing the tokenizer, and any text
it does not cover goes through the full pipeline.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tipsmith.llm.batches import (
    binary_slices,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)

WORDS_PER_CALL = 2000
# End of the Latin, Greek and Cyrillic blocks. None of their letters combines with the previous one.
ALPHABETIC_CODE_POINT_LIMIT = 0x530


class WordEncoder:
    """Encodes each word to the token ids that the tokenizer produces for it in isolation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.spellings = self._spellings()
        self.ends_run = np.array(
            [byte < 128 and self._ends_run(chr(byte)) for byte in range(256)]
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        prefixes, suffixes = (part.dictionary_encode() for part in self._halves(words))
        prefix_ids, prefix_sizes = self._by_model(prefixes.dictionary.to_pylist())
        suffix_ids, suffix_sizes = self._in_full(suffixes.dictionary.to_pylist())
        ids = np.concatenate([prefix_ids, suffix_ids])
        sizes = np.concatenate([prefix_sizes, suffix_sizes])
        entries = np.column_stack(
            [prefixes.indices, suffixes.indices.to_numpy() + len(prefix_sizes)]
        )
        positions = concat_ranges(
            lengths_to_offsets(sizes)[entries.ravel()], sizes[entries.ravel()]
        )
        return ids[positions], sizes[entries].sum(axis=1)

    def _halves(self, words: pa.Array) -> list[pa.Array]:
        """Split each word into an alphabetic prefix and the remaining suffix.

        The prefix is empty unless the tokenizer would split at the same position.
        """
        data, offsets = get_text_buffers(words)
        starts, stops = offsets[:-1], offsets[1:]
        suffixes = pc.utf8_ltrim(words, "".join(map(chr, self.spellings)))
        splits = stops - pc.binary_length(suffixes).to_numpy()
        is_boundary = (splits == stops) | self.ends_run[np.append(data, 0)[splits]]
        bounds = np.append(
            np.column_stack([starts, np.where(is_boundary, splits, starts)]), len(data)
        )
        parts = binary_slices(data, bounds).cast(pa.string())
        return [parts.take(np.arange(first, len(parts), 2)) for first in range(2)]

    def _by_model(self, prefixes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for prefix in prefixes:
            if prefix:
                ids += [
                    token.id for token in tokenize(prefix.translate(self.spellings))
                ]
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets)

    def _in_full(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(chain(*sizes), np.int64)

    def _spellings(self) -> dict[int, str]:
        """Map letters to their normalized form, if it is position-independent and causes no split."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.single_word or token.content[0].isalpha() for token in added_tokens
        ):
            return {}
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(ALPHABETIC_CODE_POINT_LIMIT))):
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"{letter}a{letter}") == [f"{normalized}a{normalized}"]:
                translation_table[ord(letter)] = normalized
        return translation_table

    def _ends_run(self, character: str) -> bool:
        return self._pieces(f"a{character}a") == ["a", *self._pieces(f"{character}a")]

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the strings passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
