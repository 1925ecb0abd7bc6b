"""Documents made up for the tests, with odd rows: nulls, blanks, copies and near copies."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string"


def frame(spark, rows, schema: str = SCHEMA):
    return spark.createDataFrame(rows, schema)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(n)]


def edited(rng: random.Random, text: list[str], share: float) -> list[str]:
    return [w if rng.random() > share else "zz" + w for w in text]


def corpus(seed: int = 1, families: int = 12) -> list[tuple[int, str | None]]:
    """Families of a text, its exact copies and edits of it, beside odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "ONE two", "a b c d", "a b c d e",
                               " ", "a b", "x" * 3000, None]
    for _ in range(families):
        base = words(rng, rng.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 9)):
            texts.append(" ".join(edited(rng, base, rng.choice([0, 0.01, 0.03, 0.06]))))
        texts.append("\n".join(base).upper())
    rng.shuffle(texts)
    return [(i * 3 % 10007, t) for i, t in enumerate(texts)]
