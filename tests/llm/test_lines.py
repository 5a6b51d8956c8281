import pytest

from labelwatch.llm.lines import drop_repeated_lines
from tests.llm.corpus import ODD, lower, sentences, table

SPACE = " \t\n\x0b\x0c\r"


def expected(docs: dict[int, str | None], characters: int, documents: int) -> dict[int, str | None]:
    key = lambda line: lower(line.strip(SPACE))
    held: dict[str, set[int]] = {}
    for n, text in docs.items():
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(n)
    stays = lambda n, line: len(k := key(line)) < characters or len(held[k]) < documents or max(held[k]) == n
    return {n: t and "\n".join(line for line in t.split("\n") if stays(n, line)) for n, t in docs.items()}


@pytest.mark.parametrize("batches", [1, 7])
def test_matches_brute_force(spark, batches):
    lines = sentences(2, 30, 6)
    exactly = ["é" * 20, "é" * 19]
    texts = ODD + ["\n".join((lines + exactly)[k % (n % 9 + 2)] for k in range(n % 12)) for n in range(60)]
    texts += [f"  {lines[0].upper()}\t", lines[0] + "\n" + lines[0], "\n" + lines[1] + "\n\n"]
    docs = table(spark, texts)
    got = drop_repeated_lines(docs, batches=batches)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = {r.doc_id: r for r in got.collect()}
    want = expected({n * 3 + 1: t for n, t in enumerate(texts)}, 20, 3)
    assert {k: r.text for k, r in rows.items()} == want
    for n, t in enumerate(texts):
        assert rows[n * 3 + 1].n_lines == (t or "").count("\n") + 1


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    line = "a line that everybody repeats"
    rows = drop_repeated_lines(spark.createDataFrame([(None, line), (1, line), (2, line), (2, line)], schema)).collect()
    assert [r.text for r in rows] == [line] * 4


def test_equal_keys_with_different_texts_and_clashing_names(spark):
    line, other = "a line that everybody repeats", "a line that nobody else has"
    rows = [(1, f"{line}\n{other}", 7), (1, f"{other} either\n{line}", 8), (2, line, 9), (3, line, 0)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _dropped long"))
    assert sorted((r._dropped, r.text, r.n_dropped) for r in got.collect()) == [
        (0, line, 0), (7, other, 1), (8, f"{other} either", 1), (9, "", 1),
    ]
