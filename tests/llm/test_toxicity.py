import random

from labelwatch.llm.toxicity import Lexicon, Matcher, fold, learn_lexicon, score_documents
from tests.llm.corpus import ODD, sentences, table


def test_disguises_are_folded():
    assert fold("1D10T, ìdіоt").split() == ["idiot", "idiot"]


def test_exception_phrases_and_longest_entries():
    matcher = Matcher(Lexicon({" trash": 2.0, " trashy": 5.0}, 1.0))
    assert matcher.weight(fold("the trash can")) == 0
    assert matcher.weight(fold("trash talk, retrash")) == 2
    assert matcher.weight(fold("trashy")) == 5
    assert matcher.weight(fold("trash trash can trash " * 50_000)) == 200_000  # in linear time


def test_learned_lexicon_finds_held_out_documents(spark):
    r = random.Random(1)
    texts = sentences(10, 600, 40)
    toxic = [n % 4 == 0 for n in range(600)]
    insult = lambda: r.choice(["grumblehead", "wobblefish"]) + r.choice(["", "s", "ed"])  # made up for the test
    texts = [f"{t} {insult()} {insult()} end" if bad else t for t, bad in zip(texts, toxic)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(n * 3 + 1, int(b)) for n, b in enumerate(toxic) if n < 400] + [(None, 1), (4, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels)
    rows = score_documents(docs, lexicon).collect()
    right = [(row.score >= 0.5) == toxic[(row.doc_id - 1) // 3] for row in rows if row.doc_id > 1200]
    assert sum(right) / len(right) > 0.98


def test_odd_texts_and_one_sided_labels(spark):
    docs = table(spark, ODD)
    empty = learn_lexicon(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert empty.weights == {}
    assert {r.score for r in score_documents(docs, empty).collect()} == {0.0}
