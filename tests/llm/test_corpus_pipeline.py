import pyarrow as pa
import pytest

import corpus_pipeline
from tests import made_up
from tests.llm import corpus
from tests.support import assert_same_rows
from tipsmith.llm.tables import store

BANNER = corpus.generate_text(500, 60)
LEAK = corpus.generate_text(501, 15)
CLEAN_DOCS = [(i, corpus.generate_text(i, 300)) for i in range(30)]
SAMPLE_WORDS = CLEAN_DOCS[2][1].split()
INJECTED_DOCS = [
    (100, " ### ".join(corpus.generate_text(100, 200).split())),
    (101, "too short"),
    (102, CLEAN_DOCS[1][1]),
    (103, f"{BANNER}\n{corpus.generate_text(103, 200)}"),
    (104, f"{BANNER.replace('a', 'A')}!\n{corpus.generate_text(104, 200)}"),
    (
        105,
        "\n".join(
            " ".join(SAMPLE_WORDS[start : start + 60]) for start in range(0, 300, 60)
        ),
    ),
    (106, f"{corpus.generate_text(106, 100)} {LEAK} {corpus.generate_text(107, 100)}"),
]


def write_input_tables(output_dir, rows):
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
    }
    labels = {"doc_id": range(20), "quality": [1] * 20, "toxic": [None] + [0] * 19}
    benchmark = {"item_id": [1], "text": [LEAK]}
    tables = {"documents": documents, "labels": labels, "benchmark": benchmark}
    return made_up.write_tables(
        output_dir, {name: pa.table(data) for name, data in tables.items()}
    )


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, CLEAN_DOCS + INJECTED_DOCS)
    docs, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, output_df)
        )
        removed_ids.append(input_ids - output_ids)
        docs = output_df
    assert removed_ids == [{100, 101}, {102}, {105}, {106}]
    expected = [*CLEAN_DOCS, INJECTED_DOCS[3], (104, corpus.generate_text(104, 200))]
    assert_same_rows(
        docs.collect(), [(doc_id, text, len(text)) for doc_id, text in expected]
    )


def test_line_dedup_removes_lines_differing_by_one_or_two_words(spark, tmp_path):
    lines = [corpus.generate_text(600 + i, 15 + 5 * i) for i in range(12)]
    unique_line = corpus.generate_text(700, 40)
    edited_lines = [
        corpus.replace_random_words(line, i, 1 + i % 2) for i, line in enumerate(lines)
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join([*edited_lines, unique_line])),
        (3, "\n".join(edited_lines)),
    ]
    input_dir = write_input_tables(tmp_path, rows)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    actual = corpus_pipeline.remove_repeated_lines(spark, docs, input_dir).collect()
    assert_same_rows(
        actual, [(*rows[0], len(rows[0][1])), (2, unique_line, len(unique_line))]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs = corpus.make_docs_df(spark, corpus.make_edge_case_rows())
    result_df = stage(spark, docs, write_input_tables(tmp_path, []))
    ids = {row.doc_id for row in result_df.collect()}
    assert {906, 909, 911, None} <= ids
    assert (900 in ids) == (name != "quality_rules")
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        corpus.assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS + INJECTED_DOCS[:3]], ids=["empty", "planted"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    placements = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows)
    ).collect()
    assert {row.doc_id for row in placements} == {doc_id for doc_id, _ in rows[:30]}
