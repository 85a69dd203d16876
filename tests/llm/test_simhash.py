"""Test SimHash fingerprints and Hamming ball hashing against brute-force implementations."""

import random

import pytest

from docshred.llm import queries
from docshred.llm.hamming_balls import CELL_ROWS, find_hamming_edges
from docshred.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from docshred.workspace import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows, table
from tests.llm import plain
from tests.llm.corpus import make_documents, generate_text


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c",
        "a b c a b c a",
        "É é x\x1cy\x0bz\x85w",
        generate_text(1, 60_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode()) % 2**64 == plain.simhash(text)


def generate_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain, and isolated pairs at Hamming distances 0 through 8."""
    rng = random.Random(2)

    def flip_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints = [
        0,
        7,
        2**64 - 1,
        2**63,
        *(flip_bits(centre, rng.randrange(7), variable_bits) for _ in range(250)),
    ]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    for distance in list(range(9)) * 15:
        fingerprints += [base := rng.getrandbits(64), flip_bits(base, distance)]
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "cell_rows"),
    [(0, CELL_ROWS), (1, 3), (3, CELL_ROWS), (3, 70), (4, CELL_ROWS)],
)
def test_connected_components_match_brute_force(spark, distance, cell_rows):
    values = generate_fingerprints()
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "fingerprint long"
    )
    actual = plain.connected_components(
        set(values), collect_rows(find_hamming_edges(df, distance, cell_rows))
    )
    assert actual == plain.hamming_components(
        {value: value for value in values}, distance
    )


def test_full_hamming_ball_stays_connected_when_split_into_single_variants(spark):
    values = [0, *(1 << bit for bit in range(63)), -(2**63)]
    edges = find_hamming_edges(
        create_small_dataframe(
            spark, [(value,) for value in values], "fingerprint long"
        ),
        2,
        cell_rows=8,
    )
    assert set(plain.connected_components(values, collect_rows(edges)).values()) == {
        -(2**63)
    }


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(3, 4000)
    texts = [
        generate_text(4, 50),
        *[text] * 300,
        text.upper().replace("Ø", "ø"),
        text + " more",
        generate_text(5, 50),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, texts)).select("doc_id"),
        [(0,), (1,), (303,)],
    )


def test_rejects_excessive_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(make_documents(spark, ["a"]), max_distance=7)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain.simhash(row["text"])
        for row in table(sample_dir, "documents")
    }
    component_ids = plain.hamming_components(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
