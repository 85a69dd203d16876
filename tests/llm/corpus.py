"""Helpers for building small synthetic test corpora."""

import random

from docshred.workspace import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "sk kj vi rn ot ald ung fj øy hv".split(),
    "south": "la mo re cia no ta zio be lu ppa".split(),
}


def generate_text(seed, num_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def lines(seed, num_lines: int) -> list[str]:
    return [generate_text(f"{seed} {i}", 8) for i in range(num_lines)]


def make_documents(spark, texts, langs=None, sources=None):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    nulls = [None] * len(texts)
    records = zip(texts, langs or nulls, sources or nulls)
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, (text, lang, source) in enumerate(records)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def collect_by_doc_id(df, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    ]
