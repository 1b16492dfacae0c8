"""Archiving web pages as WARC records in seekable Zstandard bundles.

An archive is a folder of ``.warc.zst`` bundles and the Parquet table ``_index``, which maps every
record's identifier to its bundle, frame, and offset in that frame. One record is fetched by reading
a bundle's seek table and a single frame.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm.arrays import Batches, split_batches_by_size, iter_rows
from tallyfit.llm.seekable import BundleReader, BundleWriter
from tallyfit.llm.task_files import TaskFolder, repartition_file_listing
from tallyfit.llm.warc_records import (
    REVISIT_PROFILE,
    base32,
    format_record,
    parse_record,
    record_id,
    target_uri,
)
from tallyfit.operators.joins import join_aggregates
from tallyfit.sources.scratch import materialize, write_table

BATCH_BYTES = 4 * 2**20

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 2**18,
    bundle_records: int = 100_000,
) -> DataFrame:
    """Write a record for each row of ``pages`` into the new folder ``path``; return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``, the UTF-8 payload; other columns are ignored.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by id, then URL,
    becomes a response record, and the rest, including duplicate rows, become revisit records.
    Null ``html`` is treated as empty, null ids sort last, and a missing URL is written as
    ``about:blank``. A record larger than a frame gets its own frame. Empty input produces an
    archive with no bundles.
    """
    folder = TaskFolder.create(pages.sparkSession, path)
    archive_id = uuid.uuid4().hex
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(split_batches_by_size(batches, "payload", BATCH_BYTES))
        for bundle_number, first_row in enumerate(rows):
            index_rows = []
            with folder.new_file(bundle_number, ".warc.zst") as (name, stream):
                bundle = BundleWriter(stream, frame_bytes)
                for n, row in enumerate(
                    chain([first_row], islice(rows, bundle_records - 1))
                ):
                    identifier, record = _build_record(
                        archive_id, f"{name}/{n}", date, *row
                    )
                    index_rows.append(
                        (identifier, row[0], name, *bundle.add(record), len(record))
                    )
                bundle.finish()
            yield pa.record_batch(list(zip(*index_rows, strict=True)), INDEX_SCHEMA)

    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_bundles, from_arrow_schema(INDEX_SCHEMA)
    )
    return write_table(index, f"{path}/_index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``file``, ``frame``, ``offset``, ``length``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/_index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of an archive as ``RECORD_SCHEMA`` rows. Corrupt data fails the job.

    A revisit record has the size and digest of its full payload, but not the ``payload`` itself,
    which is stored in the record ``refers_to_record``, of the page ``refers_to``.
    """
    folder = TaskFolder(spark, path)

    def read_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for (name,) in iter_rows(batches):
            with folder.open(name) as file:
                bundle = BundleReader(file)
                for frame in map(bundle.frame, range(bundle.n_frames)):
                    records, offset = [], 0
                    while offset < len(frame):
                        record, offset = parse_record(frame, offset)
                        records.append(record)
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    files = repartition_file_listing(read_index(spark, path).select("file").distinct())
    return files.mapInArrow(read_bundles, from_arrow_schema(RECORD_SCHEMA))


def fetch_records(path: str, record_ids: DataFrame) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``, reading only their frames."""
    folder = TaskFolder(record_ids.sparkSession, path)

    def fetch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for name, file_entries in groupby(iter_rows(batches), itemgetter(0)):
            with folder.open(name) as file:
                bundle = BundleReader(file)
                for frame_number, frame_entries in groupby(file_entries, itemgetter(1)):
                    frame = bundle.frame(frame_number)
                    records = [
                        parse_record(frame, offset)[0] for _, _, offset in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return (
        read_index(record_ids.sparkSession, path)
        .join(record_ids.select("record_id"), "record_id", "left_semi")
        .select("file", "frame", "offset")
        .repartition("file")
        .sortWithinPartitions("file", "frame", "offset")
        .mapInArrow(fetch_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's :func:`_build_record` arguments without shuffling duplicate payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        unhex(sha1(payload)).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    page_cols = ["page_id", "url", "digest", "size"]
    sort_keys = [isnull("page_id").alias("last"), "page_id", "url"]
    should_dedup = col("size") >= min_revisit_bytes

    def deduplicate(df: DataFrame, *extra_cols: str) -> DataFrame:
        first = F.min(struct(*sort_keys, *extra_cols)).alias("first")
        return (
            df.groupBy("digest", "size").agg(first).select("digest", "size", "first.*")
        )

    originals = deduplicate(hashed.where(should_dedup), "payload").withColumn(
        "is_original", lit(True)
    )
    metadata = materialize(hashed.where(should_dedup).select(page_cols), "pages")
    original = struct("page_id", "url").alias("original")
    targets = deduplicate(metadata).select("digest", "size", original)
    revisits = join_aggregates(
        metadata.exceptAll(deduplicate(metadata).select(page_cols)),
        targets,
        "digest",
        "size",
    )
    planned = originals.unionByName(revisits.withColumn("payload", lit(b"")), True)
    if min_revisit_bytes > 0:
        planned = planned.unionByName(hashed.where(~should_dedup), True)
    return planned.select(*page_cols, "payload", "is_original", "original")


def _build_record(
    archive_id: str,
    location: str,
    date: str,
    page_id: int | None,
    url: str | None,
    digest: bytes,
    size: int,
    payload: bytes,
    is_original: bool | None,
    original: dict | None,
) -> tuple[str, bytes]:
    """Return a record's ID and bytes. Originals get digest-based IDs that revisits can derive."""
    digest_key = f"{archive_id}/{digest.hex()}"
    identifier = record_id(digest_key if is_original else f"{archive_id}/{location}")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base32(digest)}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(digest_key),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return identifier, format_record(fields, size, payload)
