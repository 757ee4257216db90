"""Small made-up corpora for the tests, and words as the operators see them."""

from __future__ import annotations

import random
import re

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(_LOWER))


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgäß") for _ in range(rng.randint(2, 6))) for _ in range(n))


def corpus(seed: int, size: int = 120) -> list[tuple[int, str | None]]:
    """Distinct texts, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    passage = sentence(rng, 30)
    originals = [sentence(rng, rng.choice([3, 8, 25, 60, 200])) for _ in range(size // 4)]
    rows: list[tuple[int, str | None]] = []
    for i in range(size):
        text = rng.choice(originals).split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = sentence(rng, 1)
        if rng.random() < 0.3:
            text.insert(rng.randrange(len(text)), passage)
        rows.append((i * 3, " ".join(text)))
    odd = [None, "", " \n\t ", "one", "ONE", "a b c d", "a  b\nC d", "ß" * 300, "x " * 2000, "x " * 2000]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]
