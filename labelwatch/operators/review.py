"""Reports that lead from a label or a shift to the images behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.functions.probabilities import TF_ERROR
from labelwatch.operators.stats import distinct_log, is_class_label, retrain_candidates
from labelwatch.sources.files import READ_ERROR


def label_review_queue(log: DataFrame, min_share: float = 0.01, max_confidence: float = 43.0, k: int = 100) -> DataFrame:
    """For each label that needs retraining, the ``k`` images that the model was least sure of.

    An image counts once per label, with the lowest score it got under it. The log is
    reduced to one row per label and image before labels are judged and images ranked.
    """
    images = distinct_log(log).where(is_class_label(F.col("prediction"))).groupBy("prediction", "path").agg(
        F.count(F.lit(1)).alias("count"), F.sum("score").alias("acc_score"), F.min("score").alias("score"))
    totals = images.groupBy("prediction").agg(F.sum("count").alias("count"), F.sum("acc_score").alias("acc_score"))
    weak = retrain_candidates(totals, min_share, max_confidence).select("prediction")
    order = Window.partitionBy("prediction").orderBy("score", "path")
    return (images.where(F.col("path").isNotNull()).join(weak, "prediction", "left_semi")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("prediction", "rank", "path", "score"))


def image_folder_health(log: DataFrame) -> DataFrame:
    """Predictions, errors and mean confidence per week of request time and image folder, at every depth.

    Rows are summed per innermost folder first, so only one row per week and folder is
    spread over the folders above it.
    """
    failed = F.col("prediction").isin(READ_ERROR, TF_ERROR, "bad_request")
    inner = (distinct_log(log).where(F.col("path").contains("/"))
             .groupBy(F.date_trunc("week", "request_ts").cast("date").alias("week_start"),
                      F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("inner"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == READ_ERROR).alias("n_read"),
                  F.count_if(F.col("prediction") == TF_ERROR).alias("n_tf"), F.count_if(~failed).alias("n_scored"),
                  F.sum(F.when(~failed, F.col("score"))).alias("acc_score")))
    # The beginnings of the innermost folder's path before each of its slashes, and the whole of it.
    depth = F.length("inner") - F.length(F.replace(F.col("inner"), F.lit("/"))) + 1
    above = inner.withColumn("depth", F.explode(F.sequence(F.lit(1), depth)))
    return (above.withColumn("folder", F.expr("substring_index(inner, '/', depth)")).where(F.col("folder") != "")
            .groupBy("week_start", "folder")
            .agg(F.sum("n").alias("n_predictions"), F.sum("n_read").alias("n_read_error"), F.sum("n_tf").alias("n_tf_error"),
                 F.try_divide(F.sum("acc_score"), F.sum("n_scored")).alias("avg_confidence")))
