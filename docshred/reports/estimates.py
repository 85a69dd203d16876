"""Approximate aggregations using fixed-size sketches, so shuffle size does not grow with the number of values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    octet_length,
    percentile_approx,
    posexplode_outer,
    sequence,
    xxhash64,
)

from docshred.functions.arrays import flat_map
from docshred.functions.dates import utc_day, utc_month
from docshred.functions.elements import cells_by_path
from docshred.functions.requests import extract_tagged_texts
from docshred.functions.text import trim_to_null
from docshred.sources.feeds import message_elements

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 10_000
# The count error of a frequent-items sketch with n counters is at most this factor * total count / n.
FREQUENT_ITEMS_ERROR = 3.5
IDENTIFIER_TAGS = (
    "RequId",
    "AgencyId",
    "InsurerId",
    "ContractNumber",
    "ProducerSubCode",
    "TaxId",
)


def path_cardinality(messages: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of non-blank values per XML path."""
    sketch = hll_sketch_agg(xxhash64("value"), HLL_PRECISION)
    return (
        message_elements(messages)
        .select(inline(flat_map("elements", cells_by_path)))
        .select(col("name").alias("path"), trim_to_null("value").alias("value"))
        .filter(col("value").isNotNull())
        .groupBy("path")
        .agg(
            count("*").alias("value_count"),
            least(hll_sketch_estimate(sketch), count("*")).alias("distinct_estimate"),
        )
    )


def active_agencies(requests: DataFrame, window_days: int = 30) -> DataFrame:
    """Count requests and estimate distinct agencies over a rolling window of ``window_days`` days.

    Returns one row per day on which requests were received. Each day is pre-aggregated into one HLL
    sketch, so the windows merge sketches instead of processing raw rows.
    """
    agency_codes = col("doc.Producer.ItemIdInfo.AgencyId._VALUE")
    daily_sketches = (
        requests.select(
            utc_day("received_at").alias("day"),
            posexplode_outer(agency_codes).alias("pos", "code"),
        )
        .groupBy("day")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("requests"),
            hll_sketch_agg(trim_to_null("code"), HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", col("age")).alias("received_day"))
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("agencies_estimate"),
            F.min("age").alias("least_age"),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )


def message_sizes(messages: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum payload size in bytes per month."""
    quantiles = percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    payload_bytes = octet_length("payload").cast("bigint")
    return (
        messages.filter(col("payload").isNotNull())
        .select(
            "message_id",
            utc_month("received_at").alias("month_start"),
            payload_bytes.alias("bytes"),
        )
        .distinct()
        .groupBy("month_start")
        .agg(
            count("*").alias("messages"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def frequent_values(requests: DataFrame, min_support: float = 0.003) -> DataFrame:
    """Return values with an estimated relative frequency of at least ``min_support`` in each identifier field.

    Counts are estimated in a single pass with one frequent-items sketch per field. The sketch is sized
    to keep the count error within ``min_support / 10`` of the field's total.
    """
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (min_support / 10))
    top_k = call_function(
        "approx_top_k",
        col("value"),
        lit(math.ceil(2 / min_support)),
        lit(max_items_tracked),
    )
    return (
        requests.select(inline(extract_tagged_texts(col("doc"), IDENTIFIER_TAGS)))
        .groupBy("field")
        .agg(top_k.alias("commonest"), count("*").alias("field_total"))
        .select(
            "field", inline("commonest").alias("value", "count_estimate"), "field_total"
        )
        .filter(col("count_estimate") >= min_support * col("field_total"))
    )
