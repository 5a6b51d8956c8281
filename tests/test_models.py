"""Models that decode their own input, and loaders told apart."""

import numpy as np

from labelwatch.operators.models import ModelSpec, register_loader
from labelwatch.operators.scoring import score_top1, ship_model


def _one_class(n: int, classes: int = 3):
    def loader(payload):
        def predict(x):
            return np.tile(np.eye(classes)[n], (len(x), 1))

        return predict

    return loader


def _rows(spark, contents):
    return spark.createDataFrame(list(enumerate(contents)), "k int, content binary")


def _predictions(df, model):
    return {r.k: r.prediction for r in score_top1(df, model).collect()}


def test_model_gets_undecoded_bytes_of_any_length(spark):
    def loader(payload):
        def predict(contents):
            if any(c.startswith(b"bad") for c in contents):
                raise ValueError("not an image")
            return np.stack([np.eye(5)[len(c) % 5] for c in contents])

        return predict

    contents = [b"", b"abc", b"bad", bytes(1000), None, b"abcdefg"]
    got = _predictions(_rows(spark, contents), ship_model(spark, ModelSpec(b"own", loader, input_dim=None)))
    assert got == {0: "0", 1: "3", 2: "tf_error", 3: "0", 4: "tf_error", 5: "2"}


def test_loaders_of_one_name_are_different_models(spark):
    df = _rows(spark, [np.zeros(64, "<f4").tobytes()])
    first, second = (ship_model(spark, ModelSpec(b"same", _one_class(n))) for n in (0, 2))
    assert _predictions(df, first) == {0: "0"} and _predictions(df, second) == {0: "2"}


def test_registered_loader_works_on_workers(spark):
    register_loader("always-one", _one_class(1))
    model = ship_model(spark, ModelSpec(b"x", "always-one"))
    assert _predictions(_rows(spark, [np.zeros(64, "<f4").tobytes()]), model) == {0: "1"}


def test_narrower_output_is_a_failure(spark):
    def loader(payload):
        def predict(x):
            if len(x) > 1:
                raise ValueError("one at a time")
            return np.eye(2 if x[0, 0] > 0 else 4)[:1]

        return predict

    contents = [np.full(64, v, "<f4").tobytes() for v in (-1, 1)]
    assert _predictions(_rows(spark, contents).coalesce(1), ship_model(spark, ModelSpec(b"w", loader))) == {0: "0", 1: "tf_error"}
