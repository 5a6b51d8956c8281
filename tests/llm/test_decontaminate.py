import random

from labelwatch.llm.decontaminate import common_words, find_benchmark_items
from tests.llm.corpus import ODD, edited, sentences, table

import numpy as np


def test_common_words_matches_dynamic_programming():
    r = random.Random(3)
    for _ in range(50):
        a, b = ([r.randrange(6) for _ in range(r.randrange(1, 40))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(np.array(a), np.array(b)) == best[-1][-1]


def test_finds_verbatim_and_changed_items_only(spark):
    items = [t for t in sentences(11, 60, 30) if len(t.split()) > 12][:30]
    texts = ODD + sentences(12, 100, 200)
    planted = {}
    for n, item in enumerate(items):
        place = len(ODD) + 3 * n
        parts = texts[place].split(" ")
        cut = len(parts) * n // 30
        texts[place] = " ".join([*parts[:cut], edited(item, n, 8) if n % 2 else item.upper(), *parts[cut:]])
        planted[place * 3 + 1] = n
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    rows = find_benchmark_items(table(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_id for r in rows} == planted and len(rows) == len(planted)


def test_finds_long_items_word_for_word(spark):
    long = [" ".join(sentences(seed, 40, 40)).split()[:size] for seed, size in ((21, 33), (22, 130), (23, 300), (24, 1000))]
    texts = sentences(25, 20, 200)
    for n, item in enumerate(long):
        texts[4 * n] = " ".join([texts[4 * n], *item, texts[4 * n + 1]])
    # Half of an item is too little.
    texts[19] = " ".join(long[2][:150])
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(long)], "item_id long, text string")
    rows = find_benchmark_items(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in rows) == [(12 * n + 1, n, 1.0) for n in range(4)]


def test_finds_items_that_repeat_a_rare_word(spark):
    item = sentences(31, 20, 60)[0].split()[:22]
    for n in range(8):
        item.insert(3 * n, "zymurgy")
    texts = sentences(32, 10, 200)
    texts[5] = " ".join([texts[5], *item, texts[6]])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.overlap) for r in find_benchmark_items(table(spark, texts), benchmark).collect()] == [(16, 1.0)]


def test_answers_must_be_there(spark):
    item = " ".join(f"question{n}" for n in range(20))
    docs = table(spark, [f"{item} the answer is forty two", f"{item} the answer is unknown"])
    benchmark = spark.createDataFrame([(1, item, "Forty two")], "item_id long, text string, answer string")
    assert [r.doc_id for r in find_benchmark_items(docs, benchmark, answer="answer").collect()] == [1]


def test_empty_tables(spark):
    docs, none = table(spark, ["some text"]), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).count() == 0
    some = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_benchmark_items(docs.limit(0), some).count() == 0


def test_scattered_words_are_no_item(spark):
    item = "who was the first king of france"
    filler = " while travellers from distant valleys carried lanterns "
    docs = table(spark, [filler.join(item.split()), f"he asked who was really the first king of france then{filler}"])
    found = find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.overlap) for r in found] == [(4, 1.0)]
