"""Tests for fuzzy matching with pigeonhole filtering, checked against the full edit distance matrix."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from docshred.llm import queries
from docshred.llm.decontamination import (
    Leak,
    LeakFinder,
    drop_contaminated,
    edit_distances,
    find_leaks,
)
from docshred.llm.queries_sql import VERBATIM_CONTAMINATION
from docshred.llm.text import WordNormalizer
from docshred.workspace import create_small_dataframe
from tests.compare import assert_same_rows, final_plan, run_sql
from tests.llm import plain
from tests.llm.corpus import make_documents, collect_by_doc_id, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.text("abc", min_size=1, max_size=150), st.text("abcd", max_size=150))
def test_bit_parallel_distances_match_reference(pattern, text):
    assert edit_distances(pattern, text) == plain.substring_edit_distances(
        pattern, text
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices("abcde", k=rng.randrange(2))
    return words


def test_finds_exactly_the_items_within_edit_budget():
    rng, seen_distances = random.Random(1), set()
    items = [rng.choices("abcde", k=rng.randint(3, 30)) for _ in range(25)]
    finder = LeakFinder(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    for _ in range(150):
        padding = [rng.choices("abcde", k=rng.randrange(15)) for _ in range(2)]
        words = [
            *padding[0],
            *apply_random_edits(rng.choice(items), rng.randrange(9), rng),
            *padding[1],
            "end",
        ]
        min_distances = {
            item_id: min(plain.substring_edit_distances(item, words))
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: distance
            for item_id, distance in min_distances.items()
            if distance <= len(items[item_id]) // 5
        }
        leaks = sorted(finder(" ".join(words)), key=lambda leak: -leak.distance)
        assert {leak.item_id: leak.distance for leak in leaks} == expected
        seen_distances.update(expected.values())
    assert seen_distances >= {0, 1, 2, 3, 4}


def test_finds_item_at_end_of_long_text_ignoring_case_punctuation_and_whitespace(spark):
    item = generate_text("item", 20)
    prefix = f"𠮷 {generate_text('filler', 60_000)} “"
    reformatted = item.upper().replace(" ", ",\n  ")
    docs_df = make_documents(
        spark,
        [
            f"{prefix}{reformatted}”",
            generate_text("clean", 500),
            " ".join(item.split()[:15]),
        ],
    )
    leaks = collect_by_doc_id(
        find_leaks(docs_df, create_small_dataframe(spark, [(7, item)], ITEM_SCHEMA)),
        "leaks",
    )
    assert leaks == [
        [Leak(len(prefix), len(prefix + reformatted), 7, 0, True)._asdict()],
        [],
        [],
    ]


def test_single_item_line_is_a_leak_only_if_long_enough():
    question = generate_text("question", 12)
    answer = generate_text("answer", 4)
    padding = generate_text("padding", 30)
    finder = LeakFinder([(7, f"{padding}\n{question}\n{answer}")])
    assert finder(f"{question} and so on") == [Leak(0, len(question), 7, 0, False)]
    assert finder(answer) == []
    assert [leak.whole for leak in finder(f"{padding} {question} {answer}")] == [True]


def test_one_or_two_word_item_must_match_entire_text():
    finder = LeakFinder([(1, "Yes."), (2, "of the")])
    assert finder("Yes, one of the two.") == []
    assert finder(" yes!") == [Leak(1, 4, 1, 0, True)]


def test_finds_exact_and_fuzzy_substring_matches_in_unspaced_scripts():
    # The sentences are synthetic.
    chinese = "小明有12个苹果又买了三个现在有几个"
    thai = "แมวสามตัวนั่งอยู่บนหลังคา"
    finder = LeakFinder([(1, chinese), (2, thai), (3, "いいえ")])
    reworded = chinese.replace("苹果", "橘子")
    assert finder(f"请问{chinese}呢") == [Leak(2, 2 + len(chinese), 1, 0, True)]
    assert finder(f"Quiz𠮷{reworded}ok") == [Leak(5, 5 + len(reworded), 1, 2, True)]
    assert finder(f"วันนี้{thai}บ้าน") == [Leak(6, 6 + len(thai), 2, 0, True)]
    assert finder("小明今天没有买苹果，いいえ") == []
    assert finder("いいえ。") == [Leak(0, 3, 3, 0, True)]


@settings(database=None, deadline=None, derandomize=True)
@given(st.text("aB1 ,\n中𠮷のก。"))
def test_word_spans_align_with_normalized_words(text):
    normalizer = WordNormalizer(split_unspaced=True)
    span_words = [text[start:end].lower() for start, end in normalizer.word_spans(text)]
    assert (
        span_words
        == normalizer.fold(text).split()
        == re.findall("[ab1]+|[中𠮷のก]", text.lower())
    )


def test_leaks_are_independent_of_benchmark_block_size(spark):
    texts = [generate_text(seed, 12) for seed in range(6)]
    items_df = create_small_dataframe(
        spark,
        [*enumerate(texts), (0, texts[0]), (None, texts[1]), (8, None), (9, "?!")],
        ITEM_SCHEMA,
    )
    docs_df = make_documents(
        spark, [" ".join(texts), texts[5], texts[5], "clean", None, ""]
    )
    single_block_leaks = collect_by_doc_id(find_leaks(docs_df, items_df), "leaks")
    assert list(map(len, single_block_leaks)) == [7, 1, 1, 0, 0, 0]
    assert (
        collect_by_doc_id(find_leaks(docs_df, items_df, block_characters=200), "leaks")
        == single_block_leaks
    )


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    docs_df = make_documents(spark, ["one two three four", "four three two one"])
    clean_df = drop_contaminated(
        docs_df,
        create_small_dataframe(
            spark, [("q", "Two three four")], "item_id string, text string"
        ),
    )
    plan = final_plan(clean_df)
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)
    assert collect_by_doc_id(clean_df, "doc_id") == [1]
    assert (
        drop_contaminated(
            docs_df, create_small_dataframe(spark, [], ITEM_SCHEMA)
        ).count()
        == 2
    )


def test_sample_contamination_report_matches_sql(spark, sample_dir):
    report_df = queries.contamination_report(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert not report_df.filter("contaminated").isEmpty()
    assert_same_rows(report_df, run_sql(sample_dir, VERBATIM_CONTAMINATION))
