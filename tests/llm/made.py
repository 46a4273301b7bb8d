"""Random texts for tests: invented words, with copies, edits and odd rows."""

import random

ODD = [None, "", "   ", "word", "two words", "\n\n", "\u3000 a\u00a0b", "é" * 300, "x" * 5000, "A\tb\x0bC\x0cd\re f g"]


def words(r: random.Random, n: int, stock: int = 2000) -> list[str]:
    return [f"{r.choice('abcdefgh')}{r.randrange(stock)}" for _ in range(n)]


def edited(r: random.Random, text: list[str], share: float) -> list[str]:
    return [w if r.random() > share else f"new{r.randrange(10**6)}" for w in text]


def texts(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    """(doc_id, text): fresh texts, exact and edited copies, shared passages and ODD."""
    r = random.Random(seed)
    fresh = [words(r, r.randrange(3, 160)) for _ in range(n)]
    passage = words(r, 40)
    rows = [" ".join(t) for t in fresh]
    rows += [" ".join(edited(r, r.choice(fresh), r.choice([0, 0.01, 0.03, 0.1]))) for _ in range(n)]
    rows += [" ".join(words(r, 30) + passage + words(r, 10) + passage[:25]) for _ in range(6)]
    rows += ODD
    r.shuffle(rows)
    return list(enumerate(rows))
