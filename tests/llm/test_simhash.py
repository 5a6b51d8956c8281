import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from labelwatch.llm import ordering
from labelwatch.llm.simhash import EDITED, count_near, fingerprint_documents, fingerprints, likeness
from tests.llm.corpus import ODD, edited, sentences, table


def test_edits_stay_near_and_other_texts_far():
    texts = sentences(5, 40, 300)
    own = fingerprints(pa.array(texts))
    near = likeness(own, fingerprints(pa.array([edited(t, 1, 12) for t in texts]))).to_numpy()
    far = likeness(own, np.roll(own, 1, axis=0)).to_numpy()
    assert np.median(near) > 0.75 and np.median(far) < 0.6


def test_one_text_at_a_time_gives_the_same(spark):
    texts = ODD + sentences(6, 20, 400)
    single = [fingerprints(pa.array([t], pa.string()))[0].tobytes().hex() for t in texts]
    got = {r.doc_id: r.fingerprint for r in fingerprint_documents(table(spark, texts)).collect()}
    assert got == {n * 3 + 1: f for n, f in enumerate(single)}


def test_search_matches_brute_force(spark):
    r = np.random.default_rng(2)
    base = r.integers(0, 256, (30, 16), dtype=np.uint8)
    rows = [b.copy() for b in base for _ in range(6)]
    for row in rows:
        for bit in r.integers(0, 128, r.integers(0, 5)):
            row[bit // 8] ^= 1 << (bit % 8)
    rows += [rows[0], rows[0]]
    prints = spark.createDataFrame([(n, x.tobytes().hex()) for n, x in enumerate(rows)] + [(999, None)], "doc_id long, fingerprint string")
    got = {x.doc_id: x.n_near for x in count_near(prints, F.col("doc_id") % 2 == 0).collect()}
    apart = lambda a, b: int(np.unpackbits(a ^ b).sum())
    assert got == {n: sum(apart(a, b) <= 3 for b in rows) - 1 for n, a in enumerate(rows) if n % 2 == 0}


def test_search_finds_edited_texts(spark):
    texts = [" ".join(" ".join(sentences(seed, 40)).split()[:300]) for seed in range(40, 70)]
    copies = [" ".join([*t.split()[:150], "changed", *t.split()[151:]]) for t in texts]
    rows = fingerprints(pa.array(texts + copies))
    prints = spark.createDataFrame([(n, x.tobytes().hex()) for n, x in enumerate(rows)], "doc_id long, fingerprint string")
    got = {x.doc_id: x.n_near for x in count_near(prints, F.col("doc_id") < 30, radius=EDITED).collect()}
    apart = lambda a, b: int(np.unpackbits(a ^ b).sum())
    assert got == {n: sum(apart(rows[n], b) <= EDITED for b in rows) - 1 for n in range(30)}
    assert sum(got.values()) >= 27


def test_next_text_in_key_order(spark):
    docs = table(spark, ODD + sentences(7, 30)).select(F.col("doc_id").alias("key"), "text")
    for ranges in (1, 6):
        parts = ordering.in_ranges(docs, "key", ranges).rdd.glom().collect()
        pairs = []
        for part in parts:
            batch = pa.RecordBatch.from_pylist([r.asDict() for r in part], pa.schema([("key", pa.int64()), ("text", pa.string()), ("guest", pa.bool_())]))
            pairs += ordering.with_next([batch])
        texts = {r.key: r.text or "" for r in docs.collect()}
        order = sorted(texts, reverse=True)
        assert sorted(pairs) == sorted((a, texts[a], texts[b]) for a, b in zip(order, order[1:] + order[:1]))
