"""Suggest redirects for missing URIs by fuzzy matching them against served URIs."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    max_by,
    monotonically_increasing_id,
    struct,
    translate,
)

from tallyfit.operators.close_strings import edit_distance_join
from tallyfit.sources.scratch import materialize
from tallyfit.weblog.records import (
    FIELD_DEFAULTS,
    HTTP_NOT_FOUND,
    OK,
    is_not_found,
    count_not_found,
    filter_by_status,
)


def suggestions(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return each missing URI, its 404 count and the nearest served URI within ``max_edits``, if any.

    A URI's latest 404 or 200 response determines whether it is missing or served. Edit distance
    ignores ASCII case. Ties are broken by highest 200 count, then by URI in ascending order.
    """
    uris = (
        filter_by_status(records, col("status").isin(OK, HTTP_NOT_FOUND))
        .groupBy(col("request_uri").alias("uri"))
        .agg(
            count_not_found(),
            count_if(~is_not_found()).alias("n_served"),
            max_by(is_not_found(), "line_id").alias("is_missing"),
        )
    )
    lowercase_uri = translate("uri", string.ascii_uppercase, string.ascii_lowercase)
    uris = uris.withColumns(
        {"id": monotonically_increasing_id(), "text": lowercase_uri}
    )
    uris = materialize(uris, "uris").filter(col("uri") != FIELD_DEFAULTS["request_uri"])
    missing = uris.filter("is_missing")
    served = uris.filter("NOT is_missing")

    best_matches = (
        edit_distance_join(missing, served, max_edits)
        .join(served.withColumnRenamed("id", "right_id"), "right_id")
        .groupBy(col("left_id").alias("id"))
        .agg(F.min(struct("distance", -col("n_served"), "uri")).alias("nearest"))
    )
    return missing.join(best_matches, "id", "left").select(
        col("uri").alias("missing_uri"),
        "n_not_found",
        col("nearest.uri").alias("suggested_uri"),
        "nearest.distance",
    )
