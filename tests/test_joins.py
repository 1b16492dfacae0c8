from pyspark.sql.functions import col

from tallyfit.operators import joins
from tallyfit.operators.joins import prefilter_by_keys


def test_prefilter_preserves_matching_rows_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 64)
    df = spark.range(20_000).select("id", (col("id") % 10_000).alias("key"))
    matching_df = df.filter("key % 40 = 0")
    filtered_rows = prefilter_by_keys(df, matching_df, "key").collect()
    assert set(filtered_rows) >= set(matching_df.collect())
    assert len(set(filtered_rows)) == len(filtered_rows) < 1200
