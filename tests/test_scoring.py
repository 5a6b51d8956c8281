"""Scoring with a shipped model: payload decoding, error isolation, per-record equals per-partition."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from labelwatch.operators.models import ModelSpec, linear_softmax_model, stand_in_model, stand_in_weights
from labelwatch.operators.scoring import CALL_BYTES, decode_vectors, partition_inference, record_scorer, score_top1, ship_model

rng = np.random.default_rng(7)


def vec_bytes(v):
    return np.asarray(v, dtype="<f4").tobytes()


def payloads():
    good = [vec_bytes(rng.normal(size=64)) for _ in range(20)]
    nan = rng.normal(size=64).astype("<f4")
    nan[5] = np.nan
    inf = rng.normal(size=64).astype("<f4")
    inf[63] = np.inf
    odd = [b"", b"\x00\x01\x02", bytes(512), nan.tobytes(), inf.tobytes(), rng.bytes(700), None]
    return good + odd


def brute_force(content):
    if content is None or len(content) != 256:
        return "tf_error", 0.0
    x = np.frombuffer(content, dtype="<f4").astype(np.float64)
    if not np.isfinite(x).all():
        return "tf_error", 0.0
    z = stand_in_weights() @ x
    p = np.exp(z) / np.exp(z).sum()
    best = max(range(10), key=lambda c: (p[c], c))
    return str(best), 100 * p[best]


def test_decode_vectors_matches_numpy():
    data = payloads()
    ok, x = decode_vectors(pa.array(data, pa.binary()), 64)
    expected = [d is not None and len(d) == 256 and np.isfinite(np.frombuffer(d, "<f4")).all() for d in data]
    assert ok.tolist() == expected
    want = np.array([np.frombuffer(d, "<f4") for d, e in zip(data, expected) if e])
    assert np.array_equal(x, want)


def test_sliced_arrow_arrays_decode():
    data = payloads()
    arr = pa.array(data, pa.binary()).slice(3, 10)
    ok, x = decode_vectors(arr, 64)
    assert ok.sum() == x.shape[0] == 10


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f"/img/{i:03d}.bin", d) for i, d in enumerate(payloads())]
    return spark.createDataFrame(rows, "path string, content binary")


def test_scores_match_brute_force(spark, files):
    model = ship_model(spark, stand_in_model())
    got = {r.path: (r.prediction, r.score) for r in score_top1(files, model).collect()}
    for path, content in files.collect():
        pred, score = brute_force(content)
        assert got[path][0] == pred
        assert got[path][1] == pytest.approx(score, rel=1e-12, abs=1e-12)
    assert model.loads.value >= 1


def test_record_scorer_agrees_with_partition_scoring(spark, files):
    model = ship_model(spark, stand_in_model())
    probs = partition_inference(files, model)
    assert probs.count() == files.count()
    per_record = files.select("path", record_scorer(model)("content").alias("r")).select("path", "r.*")
    per_batch = score_top1(files, model).select("path", "prediction", "score")
    assert sorted(per_record.collect()) == sorted(per_batch.collect())


def test_one_bad_record_fails_alone(spark):
    weights = stand_in_weights()

    def fragile_loader(payload):
        def predict(x):
            if (x[:, 0] > 1.5).any():
                raise ValueError("model rejects this input")
            z = x.astype(np.float64) @ weights.T
            e = np.exp(z - z.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)

        return predict

    vecs = [np.full(64, 0.1), np.full(64, 2.0), np.full(64, -0.3)]
    df = spark.createDataFrame([(i, vec_bytes(v)) for i, v in enumerate(vecs)], "k int, content binary")
    model = ship_model(spark, ModelSpec(b"fragile", fragile_loader))
    rows = {r.k: r.prediction for r in score_top1(df, model).collect()}
    assert rows[1] == "tf_error" and rows[0] != "tf_error" and rows[2] != "tf_error"


def test_unloadable_model_fails_the_job(spark):
    with pytest.raises(Exception):
        ship_model(spark, ModelSpec(b"not a model", "linear_softmax"))


def test_linear_model_with_bias(spark):
    w = rng.normal(size=(3, 64))
    b = np.array([0.0, 5.0, -5.0])
    model = ship_model(spark, linear_softmax_model(w, b))
    v = rng.normal(size=64).astype("<f4")
    df = spark.createDataFrame([(1, v.tobytes())], "k int, content binary")
    got = score_top1(df, model).first()
    z = w @ v.astype(np.float64) + b
    p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
    assert got.prediction == str(int(np.argmax(p))) and got.score == pytest.approx(100 * p.max())


def test_onnx_loader_scores_like_the_linear_model(spark):
    from tests.onnx_graph import matmul_softmax_model

    weights = stand_in_weights()
    onnx_model = ship_model(spark, ModelSpec(matmul_softmax_model(weights), "onnx"))
    linear_model = ship_model(spark, stand_in_model())
    vecs = [rng.normal(size=64).astype("<f4") for _ in range(50)] + [np.zeros(64, "<f4")]
    df = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vecs)], "k int, content binary")
    onnx_rows = {r.k: (r.prediction, r.score) for r in score_top1(df, onnx_model).collect()}
    linear_rows = {r.k: (r.prediction, r.score) for r in score_top1(df, linear_model).collect()}
    for k, (pred, score) in linear_rows.items():
        if k == 50:  # all classes tie; float32 rounding may pick another top class
            continue
        assert onnx_rows[k][0] == pred
        assert onnx_rows[k][1] == pytest.approx(score, rel=1e-4)


def test_model_calls_are_sized_by_bytes(spark):
    """2,000 payloads of 200 KB never reach the model in calls of more than the budget."""
    budget = CALL_BYTES

    def loader(payload):
        def predict(contents):
            assert sum(map(len, contents)) <= budget
            return np.stack([np.eye(2)[int(len(c) > 1)] for c in contents])
        return predict

    sizes = F.when(F.col("id") % 500 == 0, 1).otherwise(200_000)
    images = spark.range(2000).select("id", sizes.alias("n")).select("id", F.expr("cast(repeat('x', cast(n as int)) as binary)").alias("content"))
    scored = score_top1(images, ship_model(spark, ModelSpec(b"by bytes", loader, input_dim=None)))
    assert {r.prediction: r["count"] for r in scored.groupBy("prediction").count().collect()} == {"0": 4, "1": 1996}
