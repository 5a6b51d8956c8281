"""Jobs over raw model outputs (probability vectors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwatch.functions import probabilities as P
from labelwatch.plans import load

# Number of classes the monitored model outputs.
MODEL_WIDTH = 1000


def _outputs(spark, tables_dir):
    return load(spark, tables_dir, "model_outputs")


def top_k_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_k_classes(_outputs(spark, tables_dir), 5)


def top1_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top1_prediction(_outputs(spark, tables_dir))


def score_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.score_percent(_outputs(spark, tables_dir))


def error_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.error_buckets(_outputs(spark, tables_dir))


def prediction_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prediction_margin(_outputs(spark, tables_dir))


def prediction_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prediction_entropy(_outputs(spark, tables_dir))


def probability_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.probability_vector_check(_outputs(spark, tables_dir), MODEL_WIDTH)
