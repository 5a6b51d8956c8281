import pytest

from labelwatch.llm.substrings import COVER, PERIOD, remove_repeated_passages
from tests.llm.corpus import ODD, sentences, table, words


def expected(docs: dict[int, str | None], length: int) -> dict[int, tuple[str, int, int]]:
    seen, out = set(), {}
    for key in sorted(docs):
        found = words(docs[key])
        gone = [False] * len(found)
        for at in range(len(found) - length + 1):
            window = tuple(found[at : at + length])
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        out[key] = b" ".join(w for w, g in zip(found, gone) if not g).decode(), len(found), sum(gone)
    return out


def test_cover_meets_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("parts", [1, 9])
def test_matches_brute_force(spark, parts):
    base = sentences(1, 40)
    long = " ".join(base[:10])
    texts = base + ODD + [
        base[3] + " " + base[5], "start " + long + " end", long, long, base[7] + "\n" + base[7], ("again and " * 30).strip(),
        " ".join(base[2].split()[:19]), " ".join(base[12].split()[1:]),
    ]
    docs = table(spark, texts, parts)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == expected({n * 3 + 1: t for n, t in enumerate(texts)}, 20)


def test_empty_tables_null_keys_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = remove_repeated_passages(spark.createDataFrame([(None, text), (4, text), (4, text)], schema)).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 0]
