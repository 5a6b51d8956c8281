"""Per-label statistics: count and score sum, the pipeline's only state.

Totals are sums of sums, so they are computed with partial (map-side) aggregation
and do not depend on how rows are batched or partitioned. Mean confidence is always
total score over total count, never a mean of batch means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_COLUMNS = ("prediction", "count", "acc_score")


def is_class_label(prediction: Column) -> Column:
    """True for class ids (decimal integers); false for the error buckets."""
    return F.coalesce(prediction.rlike(r"^[0-9]+$"), F.lit(False))


def distinct_log(log: DataFrame) -> DataFrame:
    """The prediction log with rows identical in every column counted once.

    A micro-batch written twice repeats its rows exactly; re-scored requests differ in
    batch id and are kept. The shuffle hashes every column, so no batch or label
    concentrates in one task.
    """
    return log.dropDuplicates()


def label_totals(predictions: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """``prediction, count, acc_score`` per label (and per extra ``group`` columns)."""
    keys = [*group, "prediction"]
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("score").alias("acc_score"),
    )


def with_confidence(stats: DataFrame) -> DataFrame:
    """Add ``avg_confidence = acc_score / count``; null when the count is 0."""
    return stats.withColumn("avg_confidence", F.try_divide(F.col("acc_score"), F.col("count")))


def label_batch_stats(log: DataFrame) -> DataFrame:
    """Count and score sum per (batch_id, prediction), duplicates of a replayed batch once."""
    return label_totals(distinct_log(log), group=("batch_id",)).select(
        "batch_id", "prediction", "count", "acc_score")


def stats_row_cast(batch_stats: DataFrame) -> DataFrame:
    """Typed store rows: label text, 64-bit count, double score sum (fraction kept)."""
    return batch_stats.select(
        F.col("batch_id").cast("bigint"),
        F.col("prediction").cast("string"),
        F.col("count").cast("bigint"),
        F.col("acc_score").cast("double"),
    )


def label_frequency(stats: DataFrame) -> DataFrame:
    return stats.select("prediction", "count")


def label_confidence(stats: DataFrame) -> DataFrame:
    return with_confidence(stats).select("prediction", "avg_confidence")


def accumulated_scores(stats: DataFrame) -> DataFrame:
    """Score sums with the console form: fraction dropped, right-aligned in 10 characters."""
    return stats.select(
        "prediction", "acc_score",
        F.format_string("%10d", F.col("acc_score").cast("bigint")).alias("text"),
    )


def retrain_candidates(stats: DataFrame, min_share: float = 0.01, max_confidence: float = 43.0) -> DataFrame:
    """Labels predicted often (share >= min_share) with low mean confidence.

    Error buckets are left out, both from the candidates and from the share's total.
    The total is a scalar subquery, so no row is paired with any other.
    """
    labels = stats.where(is_class_label(F.col("prediction")))
    total = labels.select(F.sum("count")).scalar()
    return (with_confidence(labels)
            .withColumn("share", F.try_divide(F.col("count"), total))
            .where((F.col("share") >= min_share) & (F.col("avg_confidence") < max_confidence))
            .select("prediction", "count", "share", "avg_confidence"))


def add_stats(left: DataFrame, right: DataFrame) -> DataFrame:
    """Label-wise sum of two statistics tables; a side without the label counts 0."""
    both = left.select(*STATS_COLUMNS).unionByName(right.select(*STATS_COLUMNS))
    return both.groupBy("prediction").agg(F.sum("count").alias("count"), F.sum("acc_score").alias("acc_score"))


def stats_reconcile(store: DataFrame, log: DataFrame) -> DataFrame:
    """Store totals beside totals recomputed from the log, label by label."""
    recomputed = label_totals(distinct_log(log))
    s = store.select("prediction", F.col("count").alias("store_count"), F.col("acc_score").alias("store_acc_score"))
    r = recomputed.select("prediction", F.col("count").alias("log_count"), F.col("acc_score").alias("log_acc_score"))
    joined = s.join(r, "prediction", "full_outer")
    return joined.select(
        "prediction", "store_count", "store_acc_score", "log_count", "log_acc_score",
        (F.coalesce("store_count", F.lit(0)) - F.coalesce("log_count", F.lit(0))).alias("count_diff"),
    )
