"""Small corpora with odd rows, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random

WORDS = "the of and to in stone river light winter paper garden silver morning copper harbor meadow lantern thunder velvet marble".split()
ODD = [None, "", " \n\t ", "one", "a b", "\n", "x" * 5000, "É é K k ſ S", "tail \n"]


def sentences(seed: int, n: int, words: int = 40) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(r.randrange(1, 2 * words))) for _ in range(n)]


def edited(text: str, seed: int, every: int) -> str:
    """The text with about one word in ``every`` replaced."""
    r = random.Random(seed)
    return " ".join(w if r.randrange(every) else f"new{r.randrange(1000)}" for w in text.split(" "))


def table(spark, texts: list[str | None], parts: int = 5):
    """Documents over several partitions, with columns whose names operators use themselves."""
    rows = [(n * 3 + 1, t, f"src{n % 3}", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, at long").repartition(parts)


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
