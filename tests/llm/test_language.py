"""Tests for language identification with rank-order n-gram profiles."""

import random

import pytest
from pyspark.sql.functions import avg, col, when

from docshred.llm import language, queries
from docshred.llm.language import (
    MIN_SCORE,
    PROFILE_LENGTH,
    Classifier,
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from docshred.llm.tables import read_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import SYLLABLES, make_documents, collect_by_doc_id, generate_text

TRAINING_TEXTS = {
    lang: [generate_text(seed, 30_000 if seed == 0 else 80, lang) for seed in range(20)]
    for lang in SYLLABLES
}


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        *TRAINING_TEXTS["north"],
        *TRAINING_TEXTS["south"],
        "unlabelled",
        None,
        "123",
    ]
    langs = ["north"] * 20 + ["south"] * 20 + [None, "south", "digits"]
    return learn_profiles(
        make_documents(spark, texts, langs).repartition(3), length=150
    )


def test_profiles_match_brute_force(profiles):
    assert profiles == {
        lang: plain.rank_profile(texts, 150) for lang, texts in TRAINING_TEXTS.items()
    }


@pytest.mark.parametrize(
    "text",
    [
        "Skvi",
        "LA, mo-re 42 ppa!",
        generate_text(50, 40) + generate_text(51, 30, "south"),
        "x",
        "ж",
    ],
)
def test_prediction_minimizes_out_of_place_distance(profiles, text):
    doc_profile = plain.rank_profile([text], 100)
    distance, nearest_lang = min(
        (plain.out_of_place_distance(doc_profile, profiles[lang], PROFILE_LENGTH), lang)
        for lang in profiles
    )
    assert Classifier(profiles, 100)(text) == (
        nearest_lang,
        pytest.approx(1 - distance / (PROFILE_LENGTH * len(doc_profile))),
    )


def test_classifies_full_text_and_marks_text_without_letters_undetermined(
    spark, profiles
):
    texts = [
        f"{generate_text(1, 25_000)} {generate_text(2, 200_000, 'south')}",
        None,
        "",
        "12 + ½ = ?",
        "\N{COMBINING ACUTE ACCENT}",
    ]
    predictions = collect_by_doc_id(
        identify_language(make_documents(spark, texts), profiles), "language"
    )
    assert [prediction["lang"] for prediction in predictions] == [
        "south",
        "und",
        "und",
        "und",
        "und",
    ]


def test_filters_out_unknown_languages(spark):
    profiles = {
        lang: plain.rank_profile(texts[1:], 1000)
        for lang, texts in TRAINING_TEXTS.items()
    }
    docs_df = make_documents(
        spark,
        [
            generate_text(60, 5),
            generate_text(61, 500, "south"),
            "Это выдуманный текст",
            "1234",
            None,
        ],
    )
    assert_same_rows(
        keep_known_languages(docs_df, profiles).select("doc_id"), [(0,), (1,)]
    )
    assert_same_rows(
        keep_known_languages(docs_df, {}).select("doc_id"), [(0,), (1,), (2,)]
    )


def test_keeps_short_texts_in_large_alphabet_despite_low_scores(spark):
    def generate_ideographs(seed: int, count: int) -> str:
        ranks = range(1, 3000)
        sampled_ranks = random.Random(seed).choices(
            ranks, [1 / rank for rank in ranks], k=count
        )
        return "".join(chr(0x4E00 + rank) for rank in sampled_ranks)

    profiles = {
        "east": plain.rank_profile([generate_ideographs(0, 50_000)], PROFILE_LENGTH)
    }
    docs_df = make_documents(
        spark,
        [
            *(generate_ideographs(seed, 40) for seed in range(1, 20)),
            generate_text(1, 40),
        ],
    )
    assert (
        max(
            prediction["score"]
            for prediction in collect_by_doc_id(
                identify_language(docs_df, profiles), "language"
            )
        )
        < MIN_SCORE
    )
    assert collect_by_doc_id(keep_known_languages(docs_df, profiles), "doc_id") == list(
        range(19)
    )


def test_learn_profiles_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(make_documents(spark, ["a", "b", "c"], ["x", "y", "z"]))


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df = read_documents(spark, sample_dir)
    predictions_df = queries.predicted_languages(spark, sample_dir)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )

    masked_lang = when(queries.is_held_out(col("doc_id")), "hidden").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.predicted_languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )
