import random

from labelwatch.llm import periodic
from labelwatch.llm.periodic import collapse_runs, find_runs
from tests.llm.corpus import ODD, table


def brute_runs(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """Compare the text with itself at every distance."""
    out = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start : end + period - p] == words[start + p : end + period] for p in range(1, period))
            if end > start and length >= max(shortest, repeats * period) and not smaller:
                out.append((start, length, period))
            start = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def texts(seed: int, n: int) -> list[list[str]]:
    r = random.Random(seed)
    out = []
    for _ in range(n):
        letters, words = "abcdef"[: r.randrange(1, 7)], []
        for _ in range(r.randrange(6)):
            piece = r.choices(letters, k=r.randrange(1, 9))
            words += [piece[i % len(piece)] for i in range(r.randrange(60))] if r.random() < 0.5 else piece
        out.append(words)
    return out


def test_finds_the_runs_that_brute_force_finds(monkeypatch):
    for words in texts(1, 1500):
        for repeats, shortest in ((4, 6), (3, 1), (5, 2)):
            assert find_runs(words, repeats, shortest) == brute_runs(words, repeats, shortest)
    monkeypatch.setattr(periodic, "MOST_ROUNDS", 1)
    for words in texts(2, 500):
        assert find_runs(words) == brute_runs(words, 4, 6)


def test_collapses_runs(spark):
    corpus = ODD + [" ".join(words) + "\n" for words in texts(3, 60)] + ["go \tgo go\ngo go go  now", "é ß " * 9]
    docs = table(spark, corpus).withColumnRenamed("key", "runs")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "at", "runs"]
    rows = {row.at: row for row in got.collect()}
    for n, text in enumerate(corpus):
        words = (text or "").encode().split()
        runs = brute_runs(words, 4, 6)
        assert [tuple(run) for run in rows[n].runs] == runs
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = [word for at, word in enumerate(words) if at not in gone]
        assert (rows[n].text or "").encode().split() == kept
        assert gone or rows[n].text == text
    assert rows[len(corpus) - 2].text == "go  now"


def test_empty_table_and_lone_column(spark):
    docs = spark.createDataFrame([("x " * 6,), (None,)], "text string")
    assert [(row.text, len(row.runs)) for row in collapse_runs(docs).orderBy("text").collect()] == [(None, 0), ("x ", 1)]
    assert collapse_runs(docs.limit(0)).collect() == []
