"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import pytest

import corpus_pipeline
from docshred.llm.tables import read_documents
from docshred.session import settings
from docshred.workspace import create_small_dataframe
from tests.brute_force import group_by_key
from tests.compare import final_plan, table
from tests.llm.corpus import make_documents, lines, generate_text


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    passage = "\n".join(lines("passage", 40))
    long_text = generate_text("long", 2000)
    clean = [passage, long_text, *(generate_text(seed, 40) for seed in range(400))]
    injected = [
        f"{generate_text('own', 30)}\n{passage}",
        "Это выдуманный текст",
        f"{long_text} more",
        f"{generate_text('before', 20)} {benchmark_text.replace(' ', ' extra ', 2)}",
    ]
    sources = ["b", "b", *["a"] * 340, *["b"] * 64]
    docs = make_documents(
        spark,
        clean + injected,
        ["north"] * len(clean) + [None] * len(injected),
        sources,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_dataframe(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    mix = group_by_key(
        (row.source, row) for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    upsampled = {row.doc_id: row for row in mix["b"]}
    assert sorted(upsampled) == [0, 1, *range(342, 403)]
    assert all(
        row.text == clean[row.doc_id]
        for row in mix["a"] + mix["b"]
        if row.doc_id < len(clean)
    )
    assert upsampled[402].n_chars == len(upsampled[402].text) < len(passage) / 2
    word_counts = {
        source: sum(len(row.text.split()) for row in rows)
        for source, rows in mix.items()
    }
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.1)


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.near_dedup, corpus_pipeline.mix_sources]
)
def test_join_based_stage_shuffles_text_once(spark, sample_dir, apply):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(apply(spark, read_documents(spark, sample_dir), sample_dir))
    assert plan.partition("FileScan parquet [doc_id")[0].count("- Exchange") == 1


def test_sample_corpus_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, sample_dir).filter("copy = 1").collect()
    ]
    assert len(set(texts)) == len(texts) > len(table(sample_dir, "documents")) / 2
    assert not any(
        item["text"] in text
        for item in table(sample_dir, "benchmark")
        for text in texts
    )
