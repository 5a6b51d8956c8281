"""Probability vectors: one ``ARRAY<DOUBLE>`` per model output, position = class id.

All ranking happens inside one row's array, so none of these needs a shuffle.
Ties between equal probabilities go to the higher class id; vectors that are
null, empty or hold a non-finite element are invalid and never ranked (NaN would
otherwise win every comparison).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error bucket for a failed or unusable model output.
TF_ERROR = "tf_error"


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))


def valid_vector(probs: Column, error: Column | None = None) -> Column:
    """True when the model call succeeded and the vector can be ranked."""
    ok = probs.isNotNull() & (F.size(probs) > 0) & F.forall(probs, is_finite)
    if error is not None:
        ok = error.isNull() & ok
    return F.coalesce(ok, F.lit(False))


def _ranked(probs: Column) -> Column:
    """Array of ``struct(p, class_id)`` sorted best first (ties: higher id first)."""
    pairs = F.transform(probs, lambda p, i: F.struct(p.alias("p"), i.alias("class_id")))
    return F.sort_array(pairs, asc=False)


def top1(probs: Column) -> Column:
    """``struct(p, class_id)`` of the most probable class, ties to the higher id."""
    return F.array_max(F.transform(probs, lambda p, i: F.struct(p.alias("p"), i.alias("class_id"))))


def top1_prediction(outputs: DataFrame) -> DataFrame:
    """Best class of each output; null class and probability for invalid rows."""
    ok = valid_vector(F.col("probs"), F.col("error"))
    best = top1(F.col("probs"))
    return outputs.select(
        "request_id", "batch_id",
        F.when(ok, best["class_id"]).alias("class_id"),
        F.when(ok, best["p"]).alias("probability"),
    )


def top_k_classes(outputs: DataFrame, k: int) -> DataFrame:
    """The k most probable classes of each valid output, one row per rank, best first."""
    ok = valid_vector(F.col("probs"), F.col("error"))
    top = F.slice(_ranked(F.col("probs")), 1, k)
    return (outputs.where(ok)
            .select("request_id", "batch_id", F.posexplode(top).alias("pos", "c"))
            .select("request_id", "batch_id",
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("c.class_id").cast("int").alias("class_id"),
                    (F.col("c.p") * 100.0).alias("score")))


def score_percent(outputs: DataFrame) -> DataFrame:
    """Top probability of each valid output and the same value as a percentage."""
    ok = valid_vector(F.col("probs"), F.col("error"))
    return (outputs.where(ok)
            .select("request_id", "batch_id", F.array_max("probs").alias("probability"))
            .withColumn("score", F.col("probability") * 100.0))


def prediction_columns(probs: Column, error: Column | None = None) -> tuple[Column, Column, Column]:
    """``(prediction, score, error)`` for a vector: the class id as text and 100 x p,
    or the ``tf_error`` bucket with score 0."""
    ok = valid_vector(probs, error)
    best = top1(probs)
    prediction = F.when(ok, best["class_id"].cast("string")).otherwise(F.lit(TF_ERROR))
    score = F.when(ok, best["p"] * 100.0).otherwise(F.lit(0.0))
    err = F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(TF_ERROR))
    return prediction, score, err


def error_buckets(outputs: DataFrame) -> DataFrame:
    """Turn each raw output into a prediction row; failures become ``tf_error``, score 0."""
    prediction, score, err = prediction_columns(F.col("probs"), F.col("error"))
    return outputs.select("request_id", "batch_id", prediction.alias("prediction"),
                          score.alias("score"), err.alias("error"))


def prediction_margin(outputs: DataFrame) -> DataFrame:
    """Gap between the two largest probabilities of each valid output of width >= 2."""
    ok = valid_vector(F.col("probs"), F.col("error")) & (F.size("probs") >= 2)
    top2 = F.slice(_ranked(F.col("probs")), 1, 2)
    return (outputs.where(ok)
            .select("request_id", "batch_id", top2.alias("t"))
            .select("request_id", "batch_id",
                    F.col("t")[0]["class_id"].cast("int").alias("top1_class"),
                    F.col("t")[0]["p"].alias("top1_prob"),
                    F.col("t")[1]["p"].alias("top2_prob"))
            .withColumn("margin", F.col("top1_prob") - F.col("top2_prob")))


def entropy(probs: Column) -> Column:
    """Shannon entropy in nats; 0 ln 0 counts as 0 and negative elements are left out."""
    return F.aggregate(probs, F.lit(0.0),
                       lambda acc, p: acc + F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0)))


def prediction_entropy(outputs: DataFrame) -> DataFrame:
    ok = valid_vector(F.col("probs"), F.col("error"))
    return (outputs.where(ok)
            .select("request_id", "batch_id",
                    top1(F.col("probs"))["class_id"].cast("int").alias("top1_class"),
                    entropy(F.col("probs")).alias("entropy")))


# Quarantine reasons for model outputs, in the order they are tested.
VECTOR_REASONS = ("model_error", "null", "empty", "non_finite", "negative", "bad_width", "bad_sum")


def vector_reason(probs: Column, error: Column, width: int, tolerance: float = 1e-6) -> Column:
    """First reason a model output is unusable, or null when it passes every check."""
    total = F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + p)
    return (F.when(error.isNotNull(), F.lit("model_error"))
            .when(probs.isNull(), F.lit("null"))
            .when(F.size(probs) == 0, F.lit("empty"))
            .when(~F.forall(probs, is_finite), F.lit("non_finite"))
            .when(F.exists(probs, lambda p: p < 0), F.lit("negative"))
            .when(F.size(probs) != width, F.lit("bad_width"))
            .when(F.abs(total - 1.0) > tolerance, F.lit("bad_sum")))


def probability_vector_check(outputs: DataFrame, width: int = 1000) -> DataFrame:
    """Rows whose vector fails a check, with the reason; these are kept out of scoring."""
    return (outputs.select("request_id", "batch_id",
                           vector_reason(F.col("probs"), F.col("error"), width).alias("reason"))
            .where(F.col("reason").isNotNull()))
