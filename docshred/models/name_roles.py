"""Predict the role of commercial names that lack a prefix such as ``Postal:``.

The model is a decision list (Yarowsky, 1994). For every context seen in training, such as "last word
``ltd`` at position 1", it stores the most frequent role and a confidence score. A name gets the role
of its highest-confidence context. Fitting is an aggregation and prediction is a join, so both are
distributed and deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    lower,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from docshred.functions.requests import agency_code, commercial_name, name_list
from docshred.functions.text import role_prefix, strip_role_prefix
from docshred.operators.balance import ensure_min_partitions
from docshred.operators.relate import lookup_join
from docshred.operators.unnest import explode_names, explode_producers
from docshred.session import small_tasks
from docshred.sinks.parquet import write_table
from docshred.storage import join
from docshred.workspace import stage

MODEL = "name_role_model"
NAME_KEY = ("request_no", "producer_pos", "name_pos")
HELD_OUT_EVERY = 5

# The empty context matches every name, so there is always a fallback prediction.
CONTEXTS = (
    (),
    ("name_pos", "list_size", "has_tax_identity"),
    ("last_word",),
    ("last_word", "name_pos", "has_tax_identity"),
    ("word_before_last",),
    ("text", "name_pos"),
    ("agency_code", "name_pos", "list_size"),
)


def name_examples(requests: DataFrame) -> DataFrame:
    """Build one example per non-blank commercial name: ``known_role``, ``split`` and features that exclude the role.

    Labeled names go to the ``train`` split, except those from every fifth request, which are held out as ``test``.
    """
    raw_name = commercial_name(col("name"))
    words = split("text", r"\s+")
    is_held_out = col("request_no") % HELD_OUT_EVERY == 0
    return (
        explode_names(explode_producers(ensure_min_partitions(requests)))
        .filter(raw_name.isNotNull())
        .select(
            *NAME_KEY,
            role_prefix(raw_name).alias("known_role"),
            lower(strip_role_prefix(raw_name)).alias("text"),
            size(name_list(col("producer"))).alias("list_size"),
            col("name.TaxIdentity").isNotNull().alias("has_tax_identity"),
            agency_code(col("producer")).alias("agency_code"),
        )
        .withColumns(
            {
                "split": when(isnull("known_role"), "unlabelled")
                .when(is_held_out, "test")
                .otherwise("train"),
                "last_word": try_element_at(words, lit(-1)),
                "word_before_last": try_element_at(words, lit(-2)),
            }
        )
    )


def _explode_contexts() -> Column:
    hashes = [xxhash64(lit("+".join(features)), *features) for features in CONTEXTS]
    return explode(array(*hashes)).alias("context")


def fit(examples: DataFrame, output_dir: str) -> None:
    """Fit on the ``train`` split and save the model as a table of context, role and confidence."""
    counts = (
        examples.filter(col("split") == "train")
        .select(col("known_role").alias("role"), _explode_contexts())
        .groupBy("context", "role")
        .count()
    )
    # Smooth with a pseudocount of one so that a context seen once does not outrank a well-supported one.
    confidence = F.max("count") / (F.sum("count") + 1)
    top_role = F.max(struct("count", "role"))["role"]
    model = counts.groupBy("context").agg(
        top_role.alias("role"), confidence.alias("confidence")
    )
    with small_tasks(examples.sparkSession):
        write_table(model, output_dir, MODEL)


def load(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema("context bigint, role string, confidence double").parquet(
        join(model_dir, MODEL)
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each example's key, ``split``, ``known_role`` and ``predicted_role`` (null if the model is empty).

    The join sorts one row per name and context, and these rows compress so well that Spark's default sizing makes tasks
    too large. Predictions are therefore computed eagerly under ``small_tasks`` and staged in the shared directory.
    """
    group_cols = [*NAME_KEY, "split", "known_role"]
    predictions = (
        lookup_join(
            examples.select(*group_cols, _explode_contexts()), model, "context", "left"
        )
        .groupBy(*group_cols)
        .agg(F.max(struct("confidence", "role"))["role"].alias("predicted_role"))
    )
    with small_tasks(examples.sparkSession):
        return stage(predictions, "roles")
