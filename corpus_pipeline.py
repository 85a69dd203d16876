"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``. Each stage takes ``(spark, docs, sf_dir)``, processes
the previous stage's full output, and is materialized as Parquet in the shared directory, so losing an executor only
recomputes its part of one stage. Every stage preserves its input columns, whatever their names, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from docshred.llm.decontamination import drop_contaminated
from docshred.llm.language import keep_known_languages, learn_profiles
from docshred.llm.line_dedup import remove_repeated_chunks
from docshred.llm.mixing import apply_mix, plan_mix, build_cyclic_weights
from docshred.llm.queries import SOURCE_WEIGHTS, is_held_out
from docshred.llm.rows import unused_column_name
from docshred.llm.simhash import drop_near_duplicates
from docshred.llm.tables import read_benchmark, read_documents
from docshred.session import build_session
from docshred.workspace import stage, staged


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    A document's own label is neither used to classify it nor modified. Duplicate rows are kept or dropped together.
    """
    return keep_known_languages(
        docs, learn_profiles(docs.filter(~is_held_out(col("doc_id"))))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that become blank.

    Documents with nothing removed pass through unchanged, even if null or empty. Duplicate rows get the same result.
    """
    removed_col = unused_column_name(docs, "removed")
    cleaned_df = remove_repeated_chunks(docs, output_col=removed_col)
    is_modified = col(removed_col).runs > 0
    df = cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
    return df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    ).drop(removed_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3; ``copy`` numbers each document's copies.

    The total word count is preserved. Null counts as a separate source, and duplicate rows count as one document.
    """
    return apply_mix(docs, plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's files are deleted once the next stage is materialized. The result is kept until the application ends.
    """
    docs = read_documents(spark, sf_dir)
    cleanup_stack = ExitStack()
    for name, transform in STAGES[:-1]:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                staged(transform(spark, docs, sf_dir), name)
            )
    name, transform = STAGES[-1]
    with cleanup_stack:
        return stage(transform(spark, docs, sf_dir), name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output)
