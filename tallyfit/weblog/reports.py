"""Standalone reports on parsed log records. Filled-in defaults are treated as ordinary values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from tallyfit.operators.heavy_hitters import heavy_hitters
from tallyfit.operators.kgrams import kgram_document_frequencies
from tallyfit.operators.ranking import count_by, most_common
from tallyfit.operators.running import with_row_number
from tallyfit.weblog.records import (
    FIELD_DEFAULTS,
    FIELDS,
    deduplicate_requests,
    find_fields,
    is_failure,
    is_not_found,
    count_missing_fields,
    count_failures,
    count_not_found,
    count_requests,
)


def compute_content_size_stats(records: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean response size."""
    return records.agg(
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        avg("bytes").alias("mean_bytes"),
    )


def rank_statuses_by_rarity(records: DataFrame) -> DataFrame:
    """Return each status with its count ``n`` and its ``rank`` by ascending count."""
    ranked = with_row_number(count_by(records, "status"), "rank", [], ["n", "status"])
    return ranked.withColumn("rank", col("rank").cast("int"))


def get_top_hosts(records: DataFrame, k: int = 10, more_than: int = 0) -> DataFrame:
    """Return the top ``k`` hosts by request count, among those whose count exceeds ``more_than``."""
    return most_common(
        count_by(records, "host").filter(col("n") > more_than), "host", k
    )


def compute_path_failure_stats(records: DataFrame) -> DataFrame:
    """Compute request, failure and 404 counts and the failure rate for each URI with a failure."""
    path_counts = records.groupBy("request_uri").agg(
        count_requests(), count_failures(), count_not_found()
    )
    failing_paths = path_counts.filter(col("n_non_ok") > 0)
    return failing_paths.withColumn("non_ok_rate", col("n_non_ok") / col("n_requests"))


def count_not_found_by_path(records: DataFrame) -> DataFrame:
    """Return the 404 count ``n`` for each URI with at least one 404."""
    return count_by(records.filter(is_not_found()), "request_uri")


def get_top_not_found_substrings(
    records: DataFrame, length: int = 8, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent substrings of 404 URIs, each with its distinct URI count."""
    gram_counts = kgram_document_frequencies(
        records.filter(is_not_found()), "request_uri", length
    )
    return most_common(gram_counts.withColumnRenamed("n_texts", "n_uris"), "gram", k)


def find_newly_broken_paths(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Find URIs that returned 200 in the archive but whose latest record by ``line_id`` is a 404."""
    served = deduplicate_requests(archive.filter(~is_failure()), "request_uri")
    served = served.groupBy("request_uri").agg(count("*").alias("n_ok_before"))

    # Non-404 records share a null host, so partial aggregation leaves one row per URI per task.
    by_host = (
        records.groupBy(
            "request_uri", when(is_not_found(), col("host")).alias("turned_away")
        )
        .agg(count_not_found(), F.max("line_id").alias("line_id"))
        .withColumn("not_found_line_id", when(col("n_not_found") > 0, col("line_id")))
    )
    has_uri = col("request_uri") != FIELD_DEFAULTS["request_uri"]
    latest_is_not_found = F.max("not_found_line_id") == F.max(
        when(has_uri, col("line_id"))
    )
    by_uri = by_host.groupBy("request_uri").agg(
        F.sum("n_not_found").alias("n_not_found"),
        count("turned_away").alias("n_hosts"),
        latest_is_not_found.alias("is_broken"),
    )
    return served.join(by_uri.filter("is_broken").drop("is_broken"), "request_uri")


def estimate_frequent_items(
    records: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Use sketches to find hosts, failing URIs and 404 URIs reaching ``min_share`` of their kind."""
    item_by_kind = create_map(
        lit("host"),
        col("host"),
        lit("error_path"),
        when(is_failure(), col("request_uri")),
        lit("not_found_path"),
        when(is_not_found(), col("request_uri")),
    )
    items = records.select(explode(item_by_kind).alias("kind", "item")).dropna(
        subset="item"
    )
    return heavy_hitters(items, "kind", "item", min_share, error)


def compute_parse_quality(lines: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Count each log file's missing values by field, fully parsed lines and unparseable lines."""
    parsed = find_fields(lines).withColumn("n_missing", count_missing_fields())
    null_count_aliases = {
        name: f"no_{name.removeprefix('request_')}" for name in FIELDS
    }
    return parsed.groupBy(file_col).agg(
        count("*").alias("n_lines"),
        *(
            count_if(col(field).isNull()).alias(name)
            for field, name in null_count_aliases.items()
        ),
        count_if(col("n_missing") == 0).alias("n_complete"),
        count_if(col("n_missing") == len(FIELDS)).alias("n_unreadable"),
    )
