"""Report queries that run the corpus operators on a data directory. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from docshred.llm.decontamination import find_leaks
from docshred.llm.language import identify_language, learn_profiles
from docshred.llm.licenses import find_licenses, strictest_family
from docshred.llm.line_dedup import remove_repeated_chunks
from docshred.llm.mixing import plan_mix, build_cyclic_weights
from docshred.llm.neighbours import nearest_neighbours
from docshred.llm.pii import find_pii, fit_pii_model
from docshred.llm.pii_labelers import BASE_KINDS
from docshred.llm.secret_scan import BASE_RULES, find_secrets
from docshred.llm.simhash import near_duplicate_groups
from docshred.llm.spans import format_spans
from docshred.llm.tables import read_benchmark, read_documents, read_embeddings

SOURCE_WEIGHTS = (1, 2, 3)


def is_held_out(doc_id: Column) -> Column:
    """Return true for the third of the documents held out from language profile training."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def _span_report(
    docs: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    """Report each document's base span counts by kind, base span hash, full span list and non-base span count."""
    base_spans = F.filter(spans_col, lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(spans_col, lambda span: span.base & (span.kind == kind)))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return docs.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
        (size(spans_col) - size(base_spans)).cast("long").alias("n_added"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50, excluding self-matches."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their strictest family, and the findings with their wording differences."""
    with_findings = find_licenses(
        read_documents(spark, data_dir), output_col="findings"
    )
    return with_findings.select(
        "doc_id",
        size("findings").cast("long").alias("n_findings"),
        array_join(sort_array(array_distinct("findings.license")), ",").alias(
            "licenses"
        ),
        strictest_family(col("findings")).alias("family"),
        "findings",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, using a model trained on the same documents."""
    docs = read_documents(spark, data_dir)
    return _span_report(find_pii(docs, fit_pii_model(docs)), "pii", BASE_KINDS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and return each document's text and removal counts."""
    removed_counts = (
        col("removed")[unit].cast("long").alias(f"removed_{unit}")
        for unit in ("runs", "lines", "bytes")
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "text", *removed_counts)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets detected in each document."""
    return _span_report(
        find_secrets(read_documents(spark, data_dir)), "secrets", BASE_RULES
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training profiles on two thirds and holding out the rest for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    predictions = identify_language(
        docs, learn_profiles(docs.filter(~held_out))
    ).withColumn("held_out", held_out)
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the distinct item count and match locations."""
    with_leaks = find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    num_items = size(array_distinct("leaks.item_id")).cast("long")
    return with_leaks.select(
        "doc_id",
        (num_items > 0).alias("contaminated"),
        num_items.alias("n_items"),
        "leaks",
    )
