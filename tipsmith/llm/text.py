"""Spark expressions for tokenization, word n-grams and document keys."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches anything except spaces, letters, digits and combining marks. The first class is a fast path
# that rejects most characters in one lookup. The non-BMP letter forces Java's lookbehind to work on
# whole code points.
PUNCTUATION_PATTERN = (
    rf"[^{ascii_lowercase} ](?<![\p{{L}}\p{{N}}\p{{M}}{chr(0x10400)}])"
)
# Composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return [doc_id, xxhash64(text_or_empty()).alias("text_hash")]


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return _split_at(text, r"[\x09-\x0D]")


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return _split_at(lower(text), PUNCTUATION_PATTERN)


def normalize_text(text: Column) -> Column:
    """Return the ``tokenize_words`` tokens joined by single spaces, without splitting the text."""

    def collapse_spaces(value: Column) -> Column:
        collapsed = regexp_replace(value, "  +", " ")
        return trim(when(value.contains("  "), collapsed).otherwise(value))

    return let(
        regexp_replace(lower(text), f"{PUNCTUATION_PATTERN} ?", " "), collapse_spaces
    )


def word_ngrams(tokens: Column, n: int, count: Column) -> Column:
    """Return the first ``count`` word n-grams as structs, null-padded past the end of the text."""
    shifted = (
        F.slice(tokens, offset + 1, count).alias(f"word_{offset}")
        for offset in range(n)
    )
    return arrays_zip(*shifted)


def ngram_to_string(ngram: Column, n: int) -> Column:
    """Join the first ``n`` words of a ``word_ngrams`` struct with spaces."""
    return concat_ws(" ", *(ngram[f"word_{i}"] for i in range(n)))


def indexes(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` column."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _split_at(text: Column, separator: str) -> Column:
    """Replace separators with spaces and split, which is faster than regex-matching each word."""
    return array_remove(split(regexp_replace(text, separator, " "), " "), "")
