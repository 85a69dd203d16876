"""Agency-level reports. Each takes the ``parsed_requests`` DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    datediff,
    explode,
    explode_outer,
    get,
    lag,
    lead,
    lit,
    percentile,
    regexp_replace,
    size,
    transform,
    when,
)

from docshred.functions.arrays import flat_map
from docshred.functions.dates import month_label
from docshred.functions.requests import (
    agency_code,
    commercial_name,
    insurer_code,
    name_list,
    extract_texts,
)
from docshred.functions.text import (
    WHITE_SPACE,
    ascii_lower,
    role_prefix,
    strip_role_prefix,
)
from docshred.operators.components import connected_components
from docshred.operators.near_match import find_similar_pairs
from docshred.operators.relate import max_row_per_key, lookup_join
from docshred.operators.shred import with_document_key
from docshred.operators.unnest import explode_names, explode_producers
from docshred.plans.policy import POLICY
from docshred.workspace import stage

_ROLLUP_LEVELS = ("insurer_code", "agency_code", "request_month")


def agency_name_history(requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of names per agency and role, based on request date.

    When a date has several names, the latest received is kept. An aggregation deduplicates them first,
    so each window partition has one row per date even when requests are heavily skewed to one agency.
    """
    raw_name = commercial_name(col("name"))
    name_records = explode_names(explode_producers(requests)).select(
        agency_code(col("producer")).alias("agency_code"),
        role_prefix(raw_name).alias("name_role"),
        col("doc.TransactionRequestDt._VALUE").alias("day"),
        "received_at",
        "request_no",
        "producer_pos",
        "name_pos",
        strip_role_prefix(raw_name).alias("name"),
    )
    partition_cols = ["agency_code", "name_role"]
    day_window = Window.partitionBy(*partition_cols).orderBy("day")
    return (
        max_row_per_key(
            name_records.dropna(subset=[*partition_cols, "day", "name"]),
            [*partition_cols, "day"],
        )
        .withColumn("renamed", ~lag("name").over(day_window).eqNullSafe(col("name")))
        .withColumn(
            "valid_from", F.max(when(col("renamed"), col("day"))).over(day_window)
        )
        .groupBy(*partition_cols, "valid_from", "name")
        .agg(count("*").alias("days_seen"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*partition_cols).orderBy("valid_from")
            ),
        )
        .select(*partition_cols, "valid_from", "valid_to", "name", "days_seen")
    )


def request_volume_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate request counts, backdating and median lead time by insurer, agency and month, with subtotals.

    A request is counted once in each group that any of its Producers belongs to. The exact median is computed
    from lead time frequencies, so even the grand total holds only one count per distinct lead time.
    """
    request_dt = col("doc.TransactionRequestDt._VALUE")
    effective_dt = col("doc.TransactionEffectiveDt._VALUE")

    def build_group_key(producer: Column) -> Column:
        codes = [
            coalesce(get_code(producer), lit("unknown"))
            for get_code in (insurer_code, agency_code)
        ]
        return array(*codes, month_label(request_dt))

    def expand_rollup_keys(group_key: Column) -> Column:
        return array(
            *(F.slice(group_key, 1, depth) for depth in range(len(_ROLLUP_LEVELS) + 1))
        )

    producers = F.filter("doc.Producer", lambda producer: producer.isNotNull())
    return (
        with_document_key(requests, POLICY)
        .select(
            "doc_key",
            datediff(effective_dt, request_dt).alias("lead"),
            transform(producers, build_group_key).alias("groups"),
        )
        .distinct()
        .select(
            "lead",
            explode(array_distinct(flat_map("groups", expand_rollup_keys))).alias(
                "group"
            ),
        )
        .groupBy("group", "lead")
        .count()
        .groupBy("group")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(when(col("lead") < 0, col("count")).otherwise(0)).alias("backdated"),
            percentile("lead", 0.5, col("count")).alias("median_lead_days"),
        )
        .select(
            size("group").alias("detail"),
            *(
                coalesce(get("group", level), lit("all")).alias(name)
                for level, name in enumerate(_ROLLUP_LEVELS)
            ),
            "requests",
            "backdated",
            "median_lead_days",
        )
    )


def agency_groups(requests: DataFrame) -> DataFrame:
    """Assign each agency to a connected component of agencies linked by shared tax numbers.

    Tax numbers are normalized to digits, and all-zero placeholders are ignored. Agencies sharing a number are
    linked to the minimum agency code rather than pairwise, so a widely shared number adds one edge per agency.
    """
    tax_numbers = name_list(col("producer"))["TaxIdentity"]["TaxId"]["_VALUE"]
    digits = regexp_replace("written", "[^0-9]", "")
    agency_tax_ids = stage(
        explode_producers(requests)
        .select(
            agency_code(col("producer")).alias("agency_code"),
            explode_outer(tax_numbers).alias("written"),
        )
        .filter(col("agency_code").isNotNull())
        .select(
            "agency_code", when(col("written").rlike("[1-9]"), digits).alias("number")
        )
        .distinct(),
        "holdings",
    )
    valid_ids = agency_tax_ids.filter(col("number").isNotNull())
    edges = lookup_join(
        valid_ids,
        valid_ids.groupBy("number").agg(F.min("agency_code").alias("least_holder")),
        "number",
    )
    non_root_members = connected_components(edges, "agency_code", "least_holder").toDF(
        "agency_code", "group_code"
    )

    agencies = (
        agency_tax_ids.groupBy("agency_code")
        .agg(count("number").alias("tax_numbers"))
        .join(non_root_members, "agency_code", "left")
        .withColumn("group_code", coalesce("group_code", "agency_code"))
    )
    return lookup_join(
        agencies, non_root_members.groupBy("group_code").count(), "group_code", "left"
    ).select(
        "agency_code",
        "group_code",
        (coalesce("count", lit(0)) + 1).alias("group_size"),
        "tax_numbers",
    )


def similar_agency_names(requests: DataFrame) -> DataFrame:
    """Find all commercial name pairs within edit distance 2, ignoring role, ASCII case and extra whitespace."""
    normalized_name = regexp_replace(
        ascii_lower(strip_role_prefix(col("written"))), f"[{WHITE_SPACE}]+", " "
    )
    name_counts = (
        requests.select(
            explode(extract_texts(col("doc"), "CommercialName")).alias("written")
        )
        .filter(strip_role_prefix(col("written")).isNotNull())
        .groupBy(normalized_name.alias("name"))
        .agg(count("*").alias("uses"))
    )
    return find_similar_pairs(name_counts, "name").select(
        "name_a", "name_b", "distance", "uses_a", "uses_b"
    )
