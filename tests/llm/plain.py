"""Naive reference implementations of the corpus operators, without Spark."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def source_targets(sizes, weights, share=1.0, cap=3):
    """Allocate target sizes by weight, capping sources and redistributing the excess until all are within the cap."""
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = share * sum(sizes.values()) - sum(
            cap * sizes[source] for source in capped
        )
        targets = {
            source: remaining
            * weights[source]
            / (sum(weights[other] for other in uncapped) or 1)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > cap * sizes[source]
        }
        if not over_cap:
            return targets | {source: cap * sizes[source] for source in capped}
        capped |= over_cap


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 3] for start in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def nearest(vectors, query_id, k):
    """Return the top ``k`` ``(id, cosine)`` pairs by cosine similarity, excluding the query itself."""
    query = np.array(vectors[query_id], float)
    cosines = {
        vec_id: float(
            np.dot(vector, query) / (np.linalg.norm(vector) * np.linalg.norm(query))
        )
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(cosines.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def substring_edit_distances(pattern, text):
    """Return the last row of the edit distance matrix, allowing a match to start anywhere in ``text``."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        row = [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[1:]


def rank_profile(texts, length):
    counts = Counter()
    for word in (
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ):
        counts.update(
            word[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(word) - size + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :length
    ]


def out_of_place_distance(doc_profile, lang_profile, penalty):
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else penalty
        for rank, ngram in enumerate(doc_profile)
    )


def _is_card_number(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def find_base_pii(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_base_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
