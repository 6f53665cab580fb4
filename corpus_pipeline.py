"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
written as Parquet to the shared directory before the next stage starts. Every stage processes
texts in full, without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tipsmith.llm import decontamination, line_dedup, near_duplicates, quality_rules
from tipsmith.llm.queries import compute_piece_placements, filter_trusted_documents
from tipsmith.llm.tables import store, row_as_struct
from tipsmith.llm.text import WORD_PATTERN
from tipsmith.sources.inputs import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The trusted set is the subset of ``docs`` that the labels table marks as good and non-toxic.
    Duplicate rows and null ids are evaluated like any other row, and all columns are preserved.
    Long texts are not truncated, and empty input gives empty output.
    """
    trusted_df = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    ratio_model = quality_rules.fit_likelihood_ratio(trusted_df, docs)
    evaluated_df = quality_rules.apply_quality_rules(
        docs.select(row_as_struct(docs), "text"), ratio_model
    )
    return evaluated_df.filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank.

    A text with no removed lines is unchanged, even if it is null or empty. ``n_chars`` is updated
    to match the text, and all other columns are preserved. Duplicate rows get the same result, and
    the text hash breaks ties between equal ids. Long lines are not truncated, and empty input
    gives empty output.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select(row_as_struct(docs), "doc_id", "text")
    )
    is_changed = size("removed_lines") > 0
    text = col("text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length(text)).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        deduped_df.filter(~is_changed | text.rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their 3-word shingles differ by at most 2 bits.
    Null and empty texts form one cluster. Duplicate rows are kept or dropped together, and all
    columns are preserved. The text hash breaks ties between equal ids. Long texts are not
    truncated, and empty input gives empty output.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 10 consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Each row is evaluated on its own text, and all columns are
    preserved. Long texts are not truncated, and empty input gives empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences of 2,048. A null or empty text is a single end token.

    Long texts are split into pieces, and duplicate rows are packed once per occurrence. Pieces of
    equal length are placed in id order. Other columns are dropped; empty input gives empty output.
    """
    return compute_piece_placements(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
