"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate

import pandas as pd

from tipsmith.sources.inputs import create_local_df

SYLLABLES = ["ka", "lo", "mi", "re", "tu", "san", "vé", "or", "pi", "ung", "ß", "de"]
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))
# These names collide with columns that the operators create or use internally.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "lines",
    "hashes",
    "text_hash",
    "node",
    "fingerprint",
    "first",
    "key",
    "count",
    "length",
    "block",
    "n_words",
    "kept",
    "score",
    "features",
    "shard",
    "slot",
    "host",
    "a.b `c`",
)


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text with randomly chosen words replaced by out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, unusual characters, ties, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f\n"),
        (903, "One"),
        (904, "two WORDS"),
        (
            905,
            "ÉCOLE İstanbul 日本語\u00a0😀 e\u0301 \x00 a\x1cb <|endoftext|> it's #1 & 2%",
        ),
        (906, generate_text(906, 30_000)),
        (907, "x" * 5000),
        (908, "la " * 400),
        (909, generate_text(909, 80)),
        (909, generate_text(909, 80)),
        (910, generate_text(909, 80)),
        (911, generate_text(911, 70)),
        (911, generate_text(912, 70)),
        (None, generate_text(913, 90)),
        (None, None),
        (
            -5,
            f"{generate_text(914, 30)}\n\n{generate_text(914, 30)}\n \n \n{generate_text(915, 60)}\n",
        ),
    ]


def make_docs_df(spark, rows: Iterable[tuple], partitions: int = 3):
    """Build a documents DataFrame with extra conflicting columns, each holding its own name."""
    extra_fields = "".join(
        f", `{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    schema = f"doc_id long, text string{extra_fields}"
    return create_local_df(
        spark, (row + CONFLICTING_COLUMNS for row in rows), schema
    ).coalesce(partitions)


def assert_extra_columns_preserved(result_df, replaced: Iterable[str] = ()) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def read_fixture_rows(
    data_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    df = pd.read_parquet(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(df[column].tolist() for column in columns)))
