"""Traffic metrics by time, status, host and directory.

Every function takes an archive of requests: ``request_id``, ``host``, ``requested_at`` (UTC),
``request_uri``, ``status`` and ``bytes``. All columns except the ID are nullable, and duplicate
requests are counted once. Distinct counts use two-stage aggregation, with the counted column in
the first grouping key, so that a skewed day, host or URI is spread across all tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tallyfit.functions.clock import (
    time_bucket_index,
    time_bucket_start,
    interval_to_seconds,
)
from tallyfit.operators.columns import sum_columns
from tallyfit.operators.quantiles import approximate_percentiles, exact_percentiles
from tallyfit.operators.ranking import count_by, top_k_per_key
from tallyfit.operators.running import with_running_max
from tallyfit.sources.scratch import materialize
from tallyfit.weblog.records import (
    FIELD_DEFAULTS,
    deduplicate_requests,
    fill_defaults,
    is_not_found,
    count_failures,
    count_not_found,
    count_requests,
    request_day,
    sum_bytes,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# The late request summary counts the requests whose delay exceeds each threshold.
LATENESS_THRESHOLDS_SECONDS = {"over_minute": 60, "over_hour": 3600, "over_day": 86400}


def _get_timestamped_requests(archive: DataFrame, *columns: str) -> DataFrame:
    timestamped = archive.filter(col("requested_at").isNotNull())
    return deduplicate_requests(timestamped, "requested_at", *columns)


def compute_daily_traffic(archive: DataFrame) -> DataFrame:
    """Compute daily requests, distinct hosts, requests per host, failures, 404s and bytes."""
    requests = fill_defaults(
        _get_timestamped_requests(archive, "host", "status", "bytes")
    )
    by_host = requests.groupBy(request_day(), "host").agg(
        count_requests(), count_failures(), count_not_found(), sum_bytes()
    )
    return by_host.groupBy("request_day").agg(
        *sum_columns("n_requests"),
        count("*").alias("unique_hosts"),
        avg("n_requests").alias("requests_per_host"),
        *sum_columns("n_non_ok", "n_not_found", "total_bytes"),
    )


def compute_hourly_error_rates(archive: DataFrame, prior_hours: int = 24) -> DataFrame:
    """Compute the failure rate of each hour with requests and of its preceding ``prior_hours``."""
    hourly_counts = (
        _get_timestamped_requests(archive, "status")
        .groupBy(time_bucket_index(col("requested_at"), HOUR).alias("hour"))
        .agg(count_requests(), count_failures(), count_not_found())
    )
    # Replicate each hour's counts for itself and every later hour whose lookback window includes it.
    exploded = hourly_counts.withColumn(
        "age", explode(sequence(lit(0), lit(prior_hours)))
    )

    def sum_current(name: str) -> Column:
        return F.sum(when(col("age") == 0, col(name)))

    def sum_prior(name: str) -> Column:
        return F.sum(when(col("age") > 0, col(name)))

    hour_start = time_bucket_start(col("hour") + col("age"), HOUR).alias("hour_start")
    rates = exploded.groupBy(hour_start).agg(
        *(
            sum_current(name).alias(name)
            for name in ("n_requests", "n_non_ok", "n_not_found")
        ),
        (sum_current("n_non_ok") / sum_current("n_requests")).alias("non_ok_rate"),
        (sum_prior("n_non_ok") / sum_prior("n_requests")).alias("prior_rate"),
    )
    return rates.dropna(subset="n_requests")


def get_daily_top_not_found_paths(archive: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` URIs by 404 count, with the number of distinct hosts affected."""
    requests = fill_defaults(
        _get_timestamped_requests(archive.filter(is_not_found()), "host", "request_uri")
    )
    path_counts = (
        count_by(requests, request_day(), "request_uri", "host")
        .groupBy("request_day", "request_uri")
        .agg(*sum_columns("n"), count("*").alias("n_hosts"))
    )
    ranked = top_k_per_key(path_counts, k, ["request_day"], [desc("n"), "request_uri"])
    return ranked.select("request_day", "rank", "request_uri", "n", "n_hosts")


def compute_size_stats_by_status(archive: DataFrame) -> DataFrame:
    """Compute response size statistics per status, both treating null sizes as 0 and excluding them."""
    requests = deduplicate_requests(archive, "status", "bytes").fillna(
        {"status": FIELD_DEFAULTS["status"]}
    )
    histogram = materialize(count_by(requests, "status", "bytes"), "sizes")

    size = zeroifnull("bytes")
    total_bytes = F.sum(size.cast("double") * col("n"))
    n_sized = F.sum(when(col("bytes").isNotNull(), col("n")))
    stats = histogram.groupBy("status").agg(
        F.sum("n").alias("n_requests"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        (total_bytes / F.sum("n")).alias("mean_bytes"),
        zeroifnull(n_sized).alias("n_sized"),
        (total_bytes / n_sized).alias("mean_sized"),
    )
    percentiles = exact_percentiles(
        histogram.dropna(subset="bytes"),
        "status",
        "bytes",
        {"median_sized": 50, "p99_sized": 99},
    )
    return stats.join(percentiles, "status", "left")


def estimate_daily_size_percentiles(archive: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of non-null response sizes using a sketch."""
    requests = _get_timestamped_requests(
        archive.filter(col("bytes").isNotNull()), "bytes"
    )
    sizes = requests.select(request_day(), col("bytes").alias("size_bytes"))
    return approximate_percentiles(sizes, "request_day", "size_bytes")


def build_host_profiles(archive: DataFrame) -> DataFrame:
    """Summarize each host's requests, 404s, bytes, distinct URIs, top URI and first and last timestamps."""
    requests = deduplicate_requests(
        archive, "host", "requested_at", "request_uri", "status", "bytes"
    )
    by_uri = (
        fill_defaults(requests)
        .groupBy("host", "request_uri")
        .agg(
            count_requests(),
            count_not_found(),
            sum_bytes(),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    most_requested = F.min(struct(-col("n_requests"), "request_uri"))
    return by_uri.groupBy("host").agg(
        *sum_columns("n_requests", "n_not_found", "total_bytes"),
        count("*").alias("n_uris"),
        most_requested["request_uri"].alias("top_uri"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def compute_host_peak_rates(archive: DataFrame) -> DataFrame:
    """Compute each host's request count, active clock minutes, peak rate and earliest peak minute."""
    minute = time_bucket_index(col("requested_at"), MINUTE).alias("minute")
    minute_counts = count_by(
        fill_defaults(_get_timestamped_requests(archive, "host")), "host", minute
    )
    peak_minute = F.min(struct(-col("n"), "minute"))["minute"]
    return minute_counts.groupBy("host").agg(
        F.sum("n").alias("n_requests"),
        count("*").alias("active_minutes"),
        F.max("n").alias("peak_requests"),
        time_bucket_start(peak_minute, MINUTE).alias("peak_minute"),
    )


def compute_directory_rollup(archive: DataFrame) -> DataFrame:
    """Roll up requests, 404s, bytes and distinct hosts by directory, including subdirectories."""
    measures = ("n_requests", "n_not_found", "total_bytes")
    path = substring_index("request_uri", "?", 1)
    requests = archive.filter(col("request_uri").startswith("/")).withColumn(
        "leaf", regexp_extract(path, r"(?s)^.*/", 0)
    )
    # Pre-aggregate by leaf directory before exploding to ancestor directories.
    leaf_totals = (
        fill_defaults(deduplicate_requests(requests, "leaf", "host", "status", "bytes"))
        .groupBy("leaf", "host")
        .agg(count_requests(), count_not_found(), sum_bytes())
    )
    depths = sequence(lit(0), regexp_count("leaf", lit("/")) - 1)
    directory = expr("substring_index(leaf, '/', depth + 1) || '/'").alias("directory")
    return (
        leaf_totals.withColumn("depth", explode(depths))
        .groupBy(directory, "depth", "host")
        .agg(*sum_columns(*measures))
        .groupBy("directory", "depth")
        .agg(*sum_columns(*measures), count("*").alias("unique_hosts"))
    )


def count_new_and_returning_hosts(archive: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct hosts per day."""
    valid_requests = archive.filter(
        col("host").isNotNull() & col("requested_at").isNotNull()
    )
    # In both windows, a partition holds at most one row per day, regardless of traffic volume.
    host_days = valid_requests.select("host", request_day()).distinct()
    first_day = F.min("request_day").over(Window.partitionBy("host"))
    daily_counts = (
        host_days.withColumn("is_new", col("request_day") == first_day)
        .groupBy("request_day")
        .agg(
            count_if("is_new").alias("new_hosts"),
            count_if(~col("is_new")).alias("returning_hosts"),
        )
    )
    return daily_counts.withColumn(
        "hosts_to_date", F.sum("new_hosts").over(Window.orderBy("request_day"))
    )


def summarize_late_requests(archive: DataFrame) -> DataFrame:
    """Summarize daily request lateness against the running maximum event time in arrival order."""
    event_time = col("requested_at")
    requests = with_running_max(
        _get_timestamped_requests(archive), "latest", event_time, [], ["request_id"]
    )
    delay = col("delay")
    return (
        requests.withColumn("delay", interval_to_seconds(col("latest") - event_time))
        .groupBy(request_day())
        .agg(
            count_requests(),
            *(
                count_if(delay > limit).alias(name)
                for name, limit in LATENESS_THRESHOLDS_SECONDS.items()
            ),
            F.max(delay).alias("max_delay_s"),
        )
    )
