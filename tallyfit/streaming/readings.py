"""Streaming job that scores track readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from tallyfit.learning.scoring import (
    READING_KEY,
    ModelTable,
    measured_day,
    predicted_year,
)
from tallyfit.operators.columns import sum_columns
from tallyfit.sources.stored_table import AggregateTable, StoredTable
from tallyfit.streaming.job import (
    BatchAccessMode,
    MicroBatchJob,
    drain,
    deduplicate_stream,
)


class LiveScoring(MicroBatchJob):
    """Appends each match's prediction once and tracks daily error per model to monitor drift."""

    batch_use = BatchAccessMode.DIRECT

    def __init__(self, spark: SparkSession, path: str, models: ModelTable):
        super().__init__(spark, path)
        self.predictions = StoredTable(spark, f"{path}/predictions")
        self.days = AggregateTable(spark, f"{path}/days", _merge_daily_totals)
        self._models = models

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = self._models.score(deduplicate_stream(stream, READING_KEY))
        error = (col("prediction") - col("label")).alias("error")
        return scored.select("model_id", *READING_KEY, predicted_year(), error)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.predictions.holds(batch_id):
            drain(batch)
        self.predictions.append(batch, batch_id)
        batch_predictions = self.predictions.last_appended()
        daily_totals = batch_predictions.groupBy("model_id", measured_day()).agg(
            count("*").alias("n_scored"),
            F.sum("predicted_year").alias("sum_years"),
            count("error").alias("n_labelled"),
            F.sum(col("error") * col("error")).alias("sum_squared_errors"),
        )
        self.days.merge(daily_totals, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().select(
            "model_id",
            "measured_day",
            "n_scored",
            (col("sum_years") / col("n_scored")).alias("mean_year"),
            "n_labelled",
            sqrt(try_divide("sum_squared_errors", "n_labelled")).alias("rmse"),
        )


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    totals = sum_columns("n_scored", "sum_years", "n_labelled", "sum_squared_errors")
    return days.groupBy("model_id", "measured_day").agg(*totals)
