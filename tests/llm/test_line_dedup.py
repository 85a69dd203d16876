"""Tests for line deduplication with content-defined chunking."""

import random
from itertools import accumulate, batched, pairwise

import pytest

from docshred.llm import queries
from docshred.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from docshred.llm.tables import read_documents
from docshred.session import settings
from tests.compare import final_plan, table
from tests.llm.corpus import make_documents, collect_by_doc_id, lines, generate_text


def dedup_lines_sequentially(
    texts: list[str], chunking: ChunkingConfig = ChunkingConfig()
) -> list[str]:
    """Remove duplicate chunks in one pass, plus adjacent lines that match the context of the first occurrence."""
    context_by_chunk, deduped_texts = {}, []
    for data in map(str.encode, texts):
        doc_lines, removed_indices = data.split(b"\n"), set()
        for _, start, end in sorted(chunking.chunks(data), key=lambda chunk: chunk[1:]):
            first_line = data.count(b"\n", 0, start)
            last_line = data.count(b"\n", 0, end)
            context_ranges = range(first_line - 1, -1, -1), range(
                last_line + 1, len(doc_lines)
            )
            if data[start:end] not in context_by_chunk:
                context_by_chunk[data[start:end]] = [
                    [doc_lines[i] for i in indices] for indices in context_ranges
                ]
                continue
            removed_indices.update(range(first_line, last_line + 1))
            for indices, context in zip(
                context_ranges, context_by_chunk[data[start:end]]
            ):
                for i, line, cumulative_bytes in zip(
                    indices, context, accumulate(len(line) + 1 for line in context)
                ):
                    if doc_lines[i] != line or cumulative_bytes > chunking.margin_bytes:
                        break
                    removed_indices.add(i)
        deduped_texts.append(
            b"\n".join(
                line for i, line in enumerate(doc_lines) if i not in removed_indices
            ).decode()
        )
    return deduped_texts


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=4)]
)
def test_boundaries_are_shift_resistant_and_chunk_lengths_match_config(chunking):
    passage = [line.encode() for line in lines(1, 2000)]
    boundaries = chunking.boundaries(passage)
    shifted = {
        boundary - 3 for boundary in chunking.boundaries([b"x", b"y", b"z", *passage])
    }
    assert {boundary for boundary in boundaries if boundary > 8} == {
        boundary for boundary in shifted if boundary > 8
    }
    assert min(end - start for start, end in pairwise(boundaries)) == chunking.min_lines
    assert len(passage) / len(boundaries) == pytest.approx(
        2 * chunking.min_lines - 1, rel=0.1
    )


def test_removes_duplicate_passage_from_later_documents_at_any_offset(spark):
    passage = lines("shared", 60)
    unique_lines = [(lines(f"head {i}", i), lines(f"tail {i}", 3)) for i in range(12)]
    texts = ["\n".join([*head, *passage, *tail]) for head, tail in unique_lines]
    first, *rest = collect_by_doc_id(
        remove_repeated_chunks(make_documents(spark, texts)), "text"
    )
    assert first == texts[0]
    assert rest == ["\n".join(head + tail) for head, tail in unique_lines[1:]]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=4)]
)
def test_removes_duplicate_51_word_passage_at_any_line_width(spark, chunking):
    texts, expected = [], []
    for width in range(1, 52):
        passage = [
            " ".join(line)
            for line in batched(generate_text(f"passage {width}", 51).split(), width)
        ]
        for copy in range(3):
            head = lines(f"head {width} {copy}", copy + width % 3)
            tail = lines(f"tail {width} {copy}", width % 4)
            texts.append("\n".join([*head, *passage, *tail]))
            expected.append("\n".join(head + tail) if copy else texts[-1])
    assert (
        collect_by_doc_id(
            remove_repeated_chunks(make_documents(spark, texts), chunking), "text"
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [lines(3, 3000), generate_text(3, 3000).split(), ["a"] * 3000],
    ids=["prose", "words", "same"],
)
def test_adjacent_passages_share_anchors(text):
    assert (
        len(list(ChunkingConfig().anchors([line.encode() for line in text])))
        < len(text) / 3
    )


def test_removes_single_duplicate_line_only_if_paragraph_length(spark):
    notice = generate_text("notice", 20)
    paragraph = generate_text("paragraph", 51)
    texts = [
        "\n".join(
            [
                generate_text(seed, 9),
                notice,
                generate_text(-seed, 8),
                paragraph,
                generate_text(seed, 7),
            ]
        )
        for seed in (1, 2)
    ]
    deduped_df = remove_repeated_chunks(make_documents(spark, texts))
    assert collect_by_doc_id(deduped_df, "text") == [
        texts[0],
        texts[1].replace(f"{paragraph}\n", ""),
    ]
    assert collect_by_doc_id(deduped_df, "removed")[1] == {
        "runs": 1,
        "lines": 1,
        "bytes": len(paragraph.encode()) + 1,
    }


def test_random_documents_match_sequential_dedup(spark):
    rng = random.Random(2)
    blocks = [
        *("\n".join(lines(seed, rng.randint(1, 9))) for seed in range(12)),
        "",
        " ",
        "}\n}",
        "same line\r\n" * 90,
    ]
    texts = ["\n".join(rng.choices(blocks, k=rng.randrange(8))) for _ in range(150)] + [
        blocks[3]
    ] * 80
    assert collect_by_doc_id(
        remove_repeated_chunks(make_documents(spark, texts)), "text"
    ) == dedup_lines_sequentially(texts)


def test_edited_and_reordered_long_documents_match_sequential_dedup(spark):
    rng = random.Random(4)
    original = lines("long", 600)
    copies = [
        [line if rng.random() < 0.9 else line.upper() for line in original[offset:]]
        for offset in (0, 7, 250)
    ]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (original, *copies, original[300:] + original[:300])
    ]
    assert collect_by_doc_id(
        remove_repeated_chunks(make_documents(spark, texts)), "text"
    ) == dedup_lines_sequentially(texts)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    texts = ["\n".join(lines(seed, 2)) for seed in (1, 2, 1)]
    deduped_df = remove_repeated_chunks(
        make_documents(spark, texts), ChunkingConfig(digest=lambda chunk: 7)
    )
    assert collect_by_doc_id(deduped_df, "text") == [*texts[:2], ""]


def test_documents_are_shuffled_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(remove_repeated_chunks(read_documents(spark, sample_dir)))
    assert plan.count("FileScan parquet [doc_id") == 1


def test_sample_corpus_matches_sequential_dedup_and_preserves_distinct_lines(
    spark, sample_dir
):
    texts = [
        row["text"]
        for row in sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    deduped_texts = collect_by_doc_id(
        queries.deduplicated_lines(spark, sample_dir), "text"
    )
    assert texts != deduped_texts == dedup_lines_sequentially(texts)
    assert set("\n".join(texts).split("\n")) <= set(
        "\n".join(deduped_texts).split("\n")
    )
