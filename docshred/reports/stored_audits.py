"""Key integrity and data profiling audits for the stored tables. Each takes the eight DataFrames keyed by table name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from docshred.functions.keys import compact_json
from docshred.functions.text import trim_whitespace
from docshred.operators.relate import lookup_join, union_all
from docshred.plans import stored
from docshred.plans.stored import STORED_TABLES, StoredTable
from docshred.workspace import stage


def _pad_groups(df: DataFrame, groups: Sequence[Mapping[str, str]]) -> DataFrame:
    """Add a null-filled placeholder row per group so that aggregations also report empty groups."""
    group_keys = [
        struct(*(lit(value).alias(name) for name, value in group.items()))
        for group in groups
    ]
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(inline(array(*group_keys)))
    return df.unionByName(placeholders, allowMissingColumns=True)


def _key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` per table and key, and flag conflicting rows. Shuffles row hashes instead of full rows."""

    def hash_rows(table: StoredTable) -> DataFrame:
        digest = xxhash64(compact_json(struct(table.columns))).alias("digest")
        return tables[table.name].select(
            lit(table.name).alias("table_name"), col(table.key).alias("key"), digest
        )

    by_key = union_all(map(hash_rows, STORED_TABLES)).groupBy("table_name", "key")
    return by_key.agg(
        count("*").alias("rows"),
        (F.min("digest") != F.max("digest")).alias("conflicting"),
    )


def _descendant_key_counts(
    tables: Mapping[str, DataFrame], keys: DataFrame, table: StoredTable
) -> DataFrame:
    """Count a table's descendant rows by ancestor keys and by whether any foreign key checked so far is unmatched.

    All descendants are checked against the table's keys in a single join, and only counts propagate to the next level.
    """
    defaults = {
        "orphan": lit(None).cast("boolean"),
        "dangling": lit(False),
        "carriers": lit(1).cast("bigint"),
    }
    references = [
        tables[child.name]
        .select(lit(child.name).alias("table_name"), *child.ancestor_keys)
        .withColumns(defaults)
        for child in table.children
    ]
    references += [
        _descendant_key_counts(tables, keys, child)
        for child in table.children
        if child.children
    ]
    table_keys = (
        keys.filter(col("table_name") == table.name)
        .select("key", lit(True))
        .toDF(table.key, "found")
    )
    is_missing = isnull("found")
    flags = coalesce("orphan", is_missing).alias("orphan"), (
        col("dangling") | is_missing
    ).alias("dangling")
    grouped = lookup_join(union_all(references), table_keys, table.key, "left").groupBy(
        "table_name", *table.ancestor_keys, *flags
    )
    return grouped.agg(F.sum("carriers").alias("carriers"))


def key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys, keys with conflicting rows, and rows with a missing parent or ancestor, per table."""
    keys = stage(_key_counts(tables), "keys", partition_by="table_name")
    counts = keys.unionByName(
        _descendant_key_counts(tables, keys, stored.REQUESTS), allowMissingColumns=True
    )
    return (
        _pad_groups(counts, [{"table_name": table.name} for table in STORED_TABLES])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count("rows").alias("distinct_keys"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if("conflicting").alias("conflicting_keys"),
            F.sum(when(col("orphan"), col("carriers"))).alias("orphan_rows"),
            F.sum(when(col("dangling"), col("carriers"))).alias("dangling_rows"),
        )
        .fillna(0)
    )


def rederive_ancestor_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Derive the request and producer keys of each descendant of the producers table by following direct parent keys.

    The status is ``broken`` if an ancestor is missing, ``corrected`` if the stored keys differ, else ``ok``.
    """
    resolved_keys = col("reached")

    def select_keys(table: StoredTable) -> DataFrame:
        name = lit(table.name).alias("table_name")
        key = col(table.key).alias("row_key")
        indirect_keys = (
            array(*table.ancestor_keys[:-1]).cast("array<string>").alias("higher")
        )
        return tables[table.name].select(
            name, key, col(table.parent.key).alias("parent"), indirect_keys
        )

    def join_ancestors(df: DataFrame, parent: StoredTable) -> DataFrame:
        """Add the parent's resolved ancestor keys as ``reached``; null if any ancestor is missing."""
        if parent is stored.REQUESTS:
            parents = (
                tables[parent.name]
                .select(parent.key, array().cast("array<string>"))
                .distinct()
            )
        else:
            parents = resolve_non_leaf(parent).select(
                "row_key", array_append(resolved_keys, col("parent"))
            )
        return lookup_join(df, parents.toDF("parent", "reached"), "parent", "left")

    def resolve_non_leaf(table: StoredTable) -> DataFrame:
        return join_ancestors(select_keys(table).distinct(), table.parent)

    def resolve_leaves(parent: StoredTable) -> DataFrame:
        return join_ancestors(
            union_all(
                select_keys(child) for child in parent.children if not child.children
            ),
            parent,
        )

    def build_report(df: DataFrame) -> DataFrame:
        ancestor_keys = array_append(resolved_keys, col("parent"))
        status = (
            when(resolved_keys.isNull(), "broken")
            .when(resolved_keys == col("higher"), "ok")
            .otherwise("corrected")
        )
        columns = (
            ancestor_keys[0].alias("request_key"),
            ancestor_keys[1].alias("producer_key"),
            status.alias("status"),
        )
        return df.select("table_name", "row_key", *columns)

    # Parents must be deduplicated before the join. Sibling leaf tables share one join and are deduplicated once, afterwards.
    non_leaf_report = build_report(
        union_all(map(resolve_non_leaf, (stored.PARTIES, stored.NAMES)))
    )
    return non_leaf_report.unionByName(
        build_report(
            union_all(map(resolve_leaves, (stored.PRODUCERS, stored.NAMES)))
        ).distinct()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and max length per value column, over deduplicated rows."""

    def unpivot_values(table: StoredTable) -> DataFrame:
        df = (
            tables[table.name]
            .distinct()
            .select(*(col(name).cast("string") for name in table.values))
        )
        return df.unpivot([], list(table.values), "column_name", "value").withColumn(
            "table_name", lit(table.name)
        )

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    value = col("value")
    value_counts = (
        union_all(unpivot_values(table) for table in STORED_TABLES)
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    columns = [
        {"table_name": table.name, "column_name": name}
        for table in STORED_TABLES
        for name in table.values
    ]
    return (
        _pad_groups(value_counts, columns)
        .groupBy("table_name", "column_name")
        .agg(
            count_rows(lit(True)).alias("row_count"),
            count_rows(value.isNull()).alias("null_count"),
            count_rows(trim_whitespace(value) == "").alias("blank_count"),
            count_rows(
                (trim_whitespace(value) != "") & (trim_whitespace(value) != value)
            ).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
