from labelwatch.llm.sharding import shuffle_into_shards
from tests.llm.corpus import ODD, sentences, table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_record_has_a_gapless_place(spark):
    docs = table(spark, ODD + sentences(8, 400)).withColumnRenamed("at", "slot")
    placed = shuffle_into_shards(docs, shards=4, bucket_bytes=2000)
    rows = placed.collect()
    assert _rows(placed.select("doc_id", "text", "key")) == _rows(docs.select("doc_id", "text", "key"))
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert 60 < len(own) < 150
    assert all(r.grown_shard in (r.shard, 4) for r in rows)


def test_same_seed_same_order_and_growth(spark):
    docs = table(spark, sentences(9, 200))
    place = lambda df, **k: {r.doc_id: (r.shard, r.slot) for r in shuffle_into_shards(df, **k).collect()}
    first = place(docs, shards=3, seed=1)
    assert first == place(docs.repartition(2), shards=3, seed=1) != place(docs, shards=3, seed=2)
    grown = {r.doc_id: r.grown_shard for r in shuffle_into_shards(docs, shards=3, seed=1).collect()}
    assert grown == {k: shard for k, (shard, _) in place(docs, shards=4, seed=1).items()}


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert shuffle_into_shards(spark.createDataFrame([], schema)).count() == 0
    rows = shuffle_into_shards(spark.createDataFrame([(None, "a"), (None, None), (1, "a"), (1, "a")], schema)).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
