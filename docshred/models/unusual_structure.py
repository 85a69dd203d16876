"""Compute structural anomaly scores for requests.

Each path is modeled as an independent Bernoulli variable: if n of N training messages contain it, its
probability is (n + 1) / (N + 2). A message's score is the negative log-likelihood of its set of paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, ln, struct, when

from docshred.operators.relate import lookup_join
from docshred.sinks.parquet import write_table
from docshred.sources.feeds import request_shapes
from docshred.storage import join

MODEL = "path_counts"


def fit(messages: DataFrame, output_dir: str) -> None:
    """Count the distinct parseable messages that contain each path, and save the counts as the model."""
    requests, paths = request_shapes(messages)
    by_path = (
        requests.groupBy("shape_key").count().join(paths, "shape_key").groupBy("path")
    )
    write_table(by_path.agg(F.sum("count").alias("holders")), output_dir, MODEL)


def load(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema("path string, holders bigint").parquet(
        join(model_dir, MODEL)
    )


def score(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``score``, ``unseen_paths`` count and ``rarest_path`` of each parseable message.

    The baseline cost, with every known path absent, is the same for all messages. It is adjusted for each path that is
    present, so the work scales with message size rather than model size. Each distinct shape is scored once.
    """
    # Every message contains the root path, so the maximum count is the number of training messages.
    train_count = model.agg(F.max("holders")).first()[0] or 0
    doc_freq = coalesce("holders", lit(0))
    present_cost = -ln((doc_freq + 1) / (train_count + 2))
    absent_cost = -ln((train_count + 1 - doc_freq) / (train_count + 2))
    baseline_cost = model.agg(F.sum(absent_cost)).first()[0] or 0.0
    requests, paths = request_shapes(messages)
    shape_scores = (
        lookup_join(paths, model, "path", "left")
        .groupBy("shape_key")
        .agg(
            (
                baseline_cost
                + F.sum(present_cost - when(doc_freq > 0, absent_cost).otherwise(0.0))
            ).alias("score"),
            count_if(doc_freq == 0).cast("int").alias("unseen_paths"),
            F.min(struct(doc_freq, "path"))["path"].alias("rarest_path"),
        )
    )
    return lookup_join(requests, shape_scores, "shape_key").drop(
        "shape_key", "received_at"
    )
