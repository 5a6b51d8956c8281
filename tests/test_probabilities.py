"""Ranking inside probability vectors: ties, invalid vectors, k beyond the width."""

import math

import pytest

from labelwatch.functions import probabilities as P

SCHEMA = "request_id bigint, batch_id bigint, probs array<double>, error string"


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (1, 0, [0.25, 0.75], None),
        (2, 0, [0.4, 0.2, 0.4], None),
        (3, 0, [0.9, float("nan")], None),
        (4, 0, [], None),
        (5, 0, None, "tf_error"),
        (6, 0, [0.5, 0.5], "boom"),
        (7, 1, [1.0], None),
        (7, 1, [1.0], None),  # a repeated output row
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_top1_and_score(outputs):
    rows = {r.request_id: r for r in P.error_buckets(outputs).collect()}
    assert (rows[1].prediction, rows[1].score, rows[1].error) == ("1", 75.0, None)
    assert rows[2].prediction == "2"
    for rid in (3, 4, 5, 6):
        assert (rows[rid].prediction, rows[rid].score, rows[rid].error) == ("tf_error", 0.0, "tf_error")
    assert P.error_buckets(outputs).count() == 8


def test_top_k_ties_to_higher_id(outputs):
    rows = P.top_k_classes(outputs.where("request_id = 2"), 2).collect()
    assert [(r.rank, r.class_id) for r in rows] == [(1, 2), (2, 0)]


def test_k_above_width_gives_every_class(outputs):
    rows = P.top_k_classes(outputs.where("request_id = 1"), 5).collect()
    assert sorted((r.rank, r.class_id) for r in rows) == [(1, 1), (2, 0)]


def test_invalid_rows_have_null_top1(outputs):
    rows = {r.request_id: r for r in P.top1_prediction(outputs).collect()}
    assert rows[3].class_id is None and rows[3].probability is None
    assert rows[1].class_id == 1


def test_margin_and_entropy(outputs):
    margin = {r.request_id: r for r in P.prediction_margin(outputs).collect()}
    assert margin[2].top1_prob == margin[2].top2_prob and margin[2].margin == 0.0
    assert 7 not in margin
    ent = {r.request_id: r.entropy for r in P.prediction_entropy(outputs).collect()}
    assert ent[1] == pytest.approx(-(0.25 * math.log(0.25) + 0.75 * math.log(0.75)))
    assert ent[7] == 0.0


def test_vector_reasons(spark):
    rows = [(1, 0, [0.5, 0.5], None), (2, 0, [1.0, -0.5, 0.5], None), (3, 0, [0.5, 0.6], None),
            (4, 0, [1.0], None), (5, 0, None, None), (6, 0, [float("inf"), 0.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    reasons = {r.request_id: r.reason for r in P.probability_vector_check(df, width=2).collect()}
    assert reasons == {2: "negative", 3: "bad_sum", 4: "bad_width", 5: "null", 6: "non_finite"}
