"""Jobs that run and compare the trained models kept in the ``model_files`` table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.messages import usable_requests
from labelwatch.operators.models import ModelSpec
from labelwatch.operators.scoring import decode_vectors, score_top1, ship_model
from labelwatch.plans import load
from labelwatch.session import ship_package

FEATURES = 64


def stored_model(spark: SparkSession, tables_dir: str, name: str) -> ModelSpec:
    """An ONNX model of ``model_files`` by name; its bytes are read once, on the driver."""
    row = load(spark, tables_dir, "model_files").where(F.col("model_name") == name).select("content").first()
    if row is None:
        raise LookupError(f"no model {name!r} in model_files")
    return ModelSpec(bytes(row[0]), "onnx", FEATURES)


def onnx_model_scoring(spark: SparkSession, tables_dir: str, name: str = "classifier_current") -> DataFrame:
    """Score the whole image corpus with a trained ONNX model."""
    model = ship_model(spark, stored_model(spark, tables_dir, name))
    files = load(spark, tables_dir, "image_files").select("path", "content")
    return score_top1(files, model).select("path", "prediction", "score")


def candidate_model_comparison(spark: SparkSession, tables_dir: str, current: str = "classifier_current",
                               candidate: str = "classifier_candidate") -> DataFrame:
    """Replay all requests through two models and show, per label of the current one, how
    many requests the candidate labels differently.

    Each requested image is scored once by each model and counts as often as it was requested.
    """
    requests = usable_requests(load(spark, tables_dir, "request_messages"), keep=()).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"))
    images = load(spark, tables_dir, "image_files").select("path", "content").join(requests, "path", "left_semi")

    def scored(name: str, prefix: str) -> DataFrame:
        rows = score_top1(images, ship_model(spark, stored_model(spark, tables_dir, name))).where(F.col("error").isNull())
        return rows.select("path", F.col("prediction").alias(f"{prefix}_label"), F.col("score").alias(f"{prefix}_score"))

    mean = lambda score: F.sum(F.col(score) * F.col("requests")) / F.sum("requests")
    return requests.join(scored(current, "current"), "path").join(scored(candidate, "candidate"), "path").groupBy(
        F.col("current_label").alias("prediction")).agg(
        F.sum("requests").alias("n_requests"),
        F.sum(F.when(F.col("current_label") != F.col("candidate_label"), F.col("requests")).otherwise(0)).alias("n_changed"),
        mean("current_score").alias("current_confidence"), mean("candidate_score").alias("candidate_confidence"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ok, x = decode_vectors(batch.column("content"), FEATURES)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * FEATURES
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.float64).reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column("path").filter(pa.array(ok)), values], ["path", "features"])


def input_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how far the mean of each input feature of the requested images lies from
    that of the corpus, in standard deviations."""
    ship_package(spark)
    images = load(spark, tables_dir, "image_files").select("path", "content").mapInArrow(
        _features, "path string, features array<double>")
    corpus = images.select(F.posexplode("features").alias("feature", "value")).groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    requests = usable_requests(load(spark, tables_dir, "request_messages"), keep=("msg_ts",)).groupBy(
        F.to_date("msg_ts").alias("day"), "path").agg(F.count(F.lit(1)).alias("n"))
    sent = requests.join(images, "path").select("day", "n", F.posexplode("features").alias("feature", "value")).groupBy(
        "day", "feature").agg(F.sum("n").alias("n_requests"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean_value"))
    shift = F.when(F.col("deviation") != 0, (F.col("mean_value") - F.col("mean")) / F.col("deviation"))
    return sent.join(corpus, "feature").select("day", "feature", "n_requests", "mean_value", shift.alias("shift"))
