"""Small made-up corpora with odd rows, for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, shard string, size string, n_words string"


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up words; a small vocabulary repeats them often."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def texts(seed: int = 1) -> list[str | None]:
    """Plain, copied, nearly copied, shared, empty, null, very long and repetitive texts."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    plain = [sentence(rng, rng.randrange(5, 200)) for _ in range(30)]
    edited = plain[3].split(" ")
    edited[len(edited) // 2] = "changed"
    return [*plain, plain[0], plain[0], " ".join(edited), *(f"{sentence(rng, 30)}\n{passage} {sentence(rng, 9)}" for _ in range(6)),
            None, "", " \t\n", "one", "tie " * 90, "a b " * 70, sentence(rng, 30_000), "é ü # $ \\ <p> 12", "x" * 5000]


def documents(spark, rows: list[str | None] | None = None, copies: int = 1):
    """Documents with columns whose names operators use for their own results."""
    rows = texts() if rows is None else rows
    data = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", None, "y") for i, t in enumerate(rows)]
    return spark.createDataFrame(data * copies, SCHEMA).repartition(3)
