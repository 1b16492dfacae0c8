"""Tests for the corpus pipeline. Toxic documents use a nonsense word in place of a real insult."""

import random

import pytest

import corpus_pipeline
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, ids_of, generate_text

RNG = random.Random(0)
CLEAN_ROWS = [
    (n, f"{generate_text(RNG, 200)}\n{generate_text(RNG, 9)}") for n in range(150)
]
TOXIC_ROWS = [
    (n, f"{generate_text(RNG, 100)} grobnik {generate_text(RNG, 100)}")
    for n in range(200, 260)
]
BENCHMARK_ITEM = generate_text(RNG, 30)
INJECTED_ROWS = [
    (300, CLEAN_ROWS[0][1]),
    (301, "a line of its own\n" + CLEAN_ROWS[1][1].split("\n")[1] + "!"),
    (302, "Some other opening " + CLEAN_ROWS[2][1]),
    (303, f"{generate_text(RNG, 50)} {BENCHMARK_ITEM} {generate_text(RNG, 50)}"),
    (304, CLEAN_ROWS[3][1].upper()),
]


def write_tables(spark, input_dir, rows):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:50]
    ]
    tables = {
        "documents": make_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    )
    docs, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, input_dir), name)
        assert output_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, output_df)
        )
        removed_ids.append(input_ids - output_ids)
        docs = output_df
    # Document 9002 has empty text, so it duplicates the preceding document with null text.
    assert removed_ids == [
        {doc_id for doc_id, _ in TOXIC_ROWS},
        {300, 302},
        {304, 9002},
        {303},
    ]
    assert docs.filter("doc_id = 301").select("text", "n_chars").first() == (
        "a line of its own",
        17,
    )

    packed_rows = corpus_pipeline.pack_sequences(spark, docs, input_dir).collect()
    n_tokens = sum(len(ids_of(row.text, 0)) for row in docs.collect())
    assert sum(row.length for row in packed_rows) == n_tokens


@pytest.mark.parametrize(
    "rows, n_pieces", [([], 0), (CLEAN_ROWS[:1] + INJECTED_ROWS[:1], 1)]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, n_pieces):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).count()
        == n_pieces
    )
