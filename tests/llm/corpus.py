"""Small test corpora and brute-force helpers. All texts and vectors are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du an el is on".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(seed: int, num_words: int) -> str:
    """Generate random text in sentences of up to nine words."""
    words = random_words(seed, num_words)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, num_words, 9)
    )


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n", None),
        (4, "Ünïcode 漢字 🙂 İstanbul é x\x00 <|endoftext|>", "é"),
        (5, random_prose(5, 150_000), "a"),
        (6, "x" * 20_000, "b"),
        *[(7, random_prose(7, 40), "b")] * 3,
        (8, random_prose(8, 40), "b"),
        (8, random_prose(80, 50), None),
        (None, random_prose(9, 30), "a"),
        (None, random_prose(8, 40), "B"),
        (None, None, None),
        *((doc_id, random_prose(10, 30), "c") for doc_id in range(10, 14)),
    ]


def brute_force_components(
    items: Sequence, are_adjacent: Callable
) -> list[tuple[int, int]]:
    """Return (lowest index in its connected component, degree) for each item."""
    components, degrees = list(range(len(items))), [0] * len(items)
    for i, j in combinations(range(len(items)), 2):
        if are_adjacent(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            root, merged_root = sorted((components[i], components[j]))
            if root != merged_root:
                components = [
                    root if component == merged_root else component
                    for component in components
                ]
    return list(zip(components, degrees, strict=True))
