"""Next-day request forecasts per URI, using a single ridge model on lagged daily counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from tallyfit.learning.model import RIDGE
from tallyfit.learning.samples import summarize_sample
from tallyfit.operators.ranking import count_by
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.weblog.records import deduplicate_requests, request_day

FORECAST_SCHEMA = "request_uri string, forecast_day date, forecast double"


def build_lagged_examples(daily_counts: DataFrame, history_days: int) -> DataFrame:
    """Build one example per URI and ``day`` with requests in the preceding ``history_days``.

    ``features`` holds the lagged counts, most recent first, and ``label`` is the count on ``day``.
    """

    def count_at_lag(lag: int) -> Column:
        return F.sum(when(col("lag") == lag, col("n")).otherwise(0)).cast("double")

    # Each URI has at most one row per day. Repartition before exploding to avoid shuffling each
    # row once per lag.
    by_uri = daily_counts.repartition("request_uri")
    lagged = by_uri.withColumn("lag", explode(sequence(lit(0), lit(history_days))))
    examples = lagged.groupBy(
        "request_uri", date_add("request_day", "lag").alias("day")
    ).agg(
        count_at_lag(0).alias("label"),
        array(*map(count_at_lag, range(1, history_days + 1))).alias("features"),
    )
    return examples.filter(array_max("features") > 0)


def forecast_demand(archive: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast next-day requests for each URI seen in the archive's last ``history_days``.

    The model is trained on all days with a full lookback window. If there are none, the result is
    empty.
    """
    valid_requests = archive.filter(
        col("request_uri").isNotNull() & col("requested_at").isNotNull()
    )
    requests = deduplicate_requests(valid_requests, "request_uri", "requested_at")
    daily_counts = materialize(
        count_by(requests, "request_uri", request_day()), "demand"
    )
    empty_forecast = create_local_dataframe(archive.sparkSession, [], FORECAST_SCHEMA)

    first_day, last_day = daily_counts.agg(
        F.min("request_day"), F.max("request_day")
    ).first()
    if first_day is None:
        return empty_forecast
    lookback = timedelta(days=history_days)
    examples = build_lagged_examples(daily_counts, history_days)
    has_full_history = col("day").between(first_day + lookback, last_day)
    train = summarize_sample(examples.filter(has_full_history), history_days)
    if not train.n:
        return empty_forecast

    next_day = last_day + timedelta(days=1)
    recent_examples = build_lagged_examples(
        daily_counts.filter(col("request_day") >= next_day - lookback), history_days
    )
    return recent_examples.filter(col("day") == next_day).select(
        "request_uri",
        col("day").alias("forecast_day"),
        train.fit(RIDGE).prediction().alias("forecast"),
    )
