"""Streaming jobs over raw log lines with columns ``line_id`` and ``line``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    flatten,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.operators.columns import sum_columns
from tallyfit.operators.ranking import count_by, top_k_per_key
from tallyfit.sources.stored_table import AggregateTable, StoredTable
from tallyfit.streaming.job import MicroBatchJob, StreamJob
from tallyfit.weblog import overview
from tallyfit.weblog.records import parse_log

RECORD_SCHEMA = "line_id bigint, host string, date string, request_uri string, status int, bytes bigint"


class LogIngest(StreamJob):
    """Appends one parsed record per line to the Parquet table ``<path>/records``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = parse_log(stream.select("line_id", "line"))
        return records.writeStream.format("parquet").option(
            "path", f"{self.path}/records"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/records")


class LiveOverview(MicroBatchJob):
    """Publishes the standard traffic and error reports, exact and cumulative, after each batch.

    The state store holds all counts, and each batch contains only the updated ones. Counts never
    decrease, so each ranking can be computed from the previous ranking plus the updates. The cost
    per batch therefore doesn't grow with the number of hosts and URIs seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.reports = StoredTable(spark, f"{path}/reports")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In streaming, current_timestamp() is the batch timestamp and is stable across retries.
        records = parse_log(stream).withColumn("batch_time", current_timestamp())
        return overview.aggregate_request_counts(
            records, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = overview.candidates(batch)
        n_hosts = count(when(col("is_new"), col("host")))
        if self.reports.exists():
            if batch.isEmpty():
                return
            published = self.reports.read()
            n_hosts += published.filter(col("report") == "unique_hosts").first().n
            combined = (
                published.dropna(subset="item")
                .select(candidates.columns)
                .union(candidates)
            )
            candidates = combined.groupBy("report", "item").agg(F.max("n").alias("n"))
        self.reports.replace(
            overview.build_overview_report(overview.rank(candidates), batch, n_hosts),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.reports.read()


class FrequentHosts(MicroBatchJob):
    """Counts requests per host and adds a host to ``alerts`` when it first exceeds ``limit``.

    The state store holds the running counts that trigger the alerts. The ``hosts`` table stores
    the ``limit + 1`` smallest line IDs per host, so the line that exceeded the limit can be
    identified regardless of arrival order.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, limit: int = 10):
        super().__init__(spark, path)
        self.hosts = AggregateTable(spark, f"{path}/hosts", self._add_up)
        self.alerts = StoredTable(spark, f"{path}/alerts")
        self._limit = limit

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit one row per request with its ``line_id`` and one per host with its ``total``."""
        requests = parse_log(stream).select("host", "line_id")
        totals = count_by(requests, "host").withColumnRenamed("n", "total")
        return totals.unionByName(requests, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        total = F.max("total").alias("total")
        counts = batch.groupBy("host").agg(count("line_id").alias("n"), total)
        requests = batch.dropna(subset="line_id")
        first_line_ids = (
            top_k_per_key(requests, self._limit + 1, ["host"], ["line_id"])
            .groupBy("host")
            .agg(sort_array(collect_list("line_id")).alias("line_ids"))
        )
        self.hosts.merge(counts.drop("total").join(first_line_ids, "host"), batch_id)

        new_alerts = counts.filter((col("total") - self._limit).between(1, col("n")))
        alert_batch = lit(batch_id).cast("bigint").alias("alert_batch")
        self.alerts.append(
            new_alerts.select("host", col("total").alias("n"), alert_batch), batch_id
        )

    def _add_up(self, hosts: DataFrame) -> DataFrame:
        line_ids = F.slice(
            sort_array(flatten(collect_list("line_ids"))), 1, self._limit + 1
        )
        return hosts.groupBy("host").agg(*sum_columns("n"), line_ids.alias("line_ids"))

    def result(self) -> DataFrame:
        """Return the hosts over the limit with their count ``n`` and ``passing_line_id``."""
        frequent = self.hosts.read().filter(col("n") > self._limit)
        return frequent.select(
            "host", "n", get("line_ids", self._limit).alias("passing_line_id")
        )
