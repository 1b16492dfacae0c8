import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest

from tallyfit.llm import jobs, jobs_sql
from tallyfit.llm.__main__ import main
from tests.llm.corpus import checksum, ids_of
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_pii import find_reference_spans
from tests.support import assert_rows, collect_sorted_rows


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


@pytest.fixture
def texts(data_dir):
    table = run_duckdb_query(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    )
    return dict(sorted(collect_sorted_rows(table)))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.nearest_vectors, jobs_sql.NEAREST_VECTORS),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
        (jobs.page_archive, jobs_sql.ARCHIVED_PAGES),
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["vectors", "contamination", "archive", "similarity"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    actual = job(spark, data_dir).toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_sorted_rows(expected))


def test_packed_sequence_count_is_near_lower_bound(spark, data_dir, texts):
    packed_rows = jobs.packed_sequences(spark, data_dir).collect()
    token_ids = {doc_id: ids_of(text, 0) for doc_id, text in texts.items()}
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in packed_rows) == n_tokens
    for row in packed_rows:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert (
        validate_and_count_sequences(packed_rows, 2048) <= 1.001 * n_tokens / 2048 + 1
    )


def test_token_files_round_trip_all_documents(spark, data_dir, texts):
    token_ids = [ids_of(text, 2) for text in texts.values()]
    starts = [0, *accumulate(map(len, token_ids[:-1]))]
    expected = zip(
        texts, starts, map(len, token_ids), map(checksum, token_ids), strict=True
    )
    assert_rows(jobs.token_files(spark, data_dir), expected)


def test_personal_data_lists_rule_spans_before_learned_spans(spark, data_dir, texts):
    actual = jobs.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == list(texts)
    for row in actual:
        rule_spans = find_reference_spans(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in rule_spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        spans = [span.split(":") for span in row.spans.split(",") if span]
        assert [
            (kind, int(start), int(end))
            for kind, start, end in spans[: len(rule_spans)]
        ] == rule_spans
        assert len(spans) == len(rule_spans) + row.n_learnt


def test_shards_cover_all_documents_and_are_balanced_by_size(spark, data_dir, texts):
    rows = jobs.balanced_shards(spark, data_dir).collect()
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in payloads.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    shard_bytes = [sum(row.size for row in rows if row.shard == n) for n in range(40)]
    assert max(shard_bytes) <= max(
        1.05 * sum(shard_bytes) / 40, 1.05 * max(row.size for row in rows)
    )


def test_deduplicated_lines_are_unique(spark, data_dir, texts):
    rows = jobs.deduplicated_lines(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    line_counts = Counter(
        line for row in rows for line in (row.text or "").split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}
    assert len(line_counts) > 0.95 * len(
        {line for text in texts.values() for line in text.split("\n")}
    )


def test_toxicity_model_beats_all_negative_baseline_on_holdout(spark, data_dir):
    labels = dict(
        collect_sorted_rows(
            run_duckdb_query(
                data_dir, "SELECT doc_id, toxic FROM labels WHERE toxic >= 0"
            )
        )
    )
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    train_ids = {row.doc_id for row in jobs.training_labels(spark, data_dir).collect()}
    assert not train_ids & {row.doc_id for row in held_out}
    n_errors = sum(row.predicted != labels[row.doc_id] for row in held_out)
    assert n_errors < sum(labels[row.doc_id] for row in held_out)


def test_cli_writes_result_and_keeps_work_files(spark, data_dir, tmp_path):
    main(
        [
            "page_archive",
            data_dir,
            str(tmp_path / "result"),
            "--work-dir",
            str(tmp_path),
        ]
    )
    expected = collect_sorted_rows(run_duckdb_query(data_dir, jobs_sql.ARCHIVED_PAGES))
    assert_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    assert list(tmp_path.glob("archive/*.warc.zst"))
