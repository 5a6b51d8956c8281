"""Reports over the prediction log, the statistics store and stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwatch.operators import audits, capacity, monitoring, review, stats
from labelwatch.plans import load
from labelwatch.session import new_work_dir
from labelwatch.sinks.prediction_log import KeyedLog
from labelwatch.sources.labelmap import label_enrich as enrich, parse_label_map

# Reporting periods of the monitored service (UTC): the first week is the
# confidence baseline; the last two full weeks are compared for share movers.
BASELINE_WEEK = ("2026-03-02", "2026-03-08")
WEEK_BEFORE = ("2026-03-16", "2026-03-23")
WEEK_AFTER = ("2026-03-23", "2026-03-30")


def _log(spark, tables_dir):
    return load(spark, tables_dir, "prediction_history")


def _store(spark, tables_dir):
    return load(spark, tables_dir, "label_stats")


def _progress(spark, tables_dir):
    return load(spark, tables_dir, "stream_progress")


def _label_map(spark, tables_dir):
    return parse_label_map(load(spark, tables_dir, "label_map_text"))


# Statistics store ---------------------------------------------------------------

def stats_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole statistics store: all-time count and score sum of every label."""
    return _store(spark, tables_dir).select("prediction", "count", "acc_score")


def label_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.label_frequency(_store(spark, tables_dir))


def label_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.label_confidence(_store(spark, tables_dir))


def accumulated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.accumulated_scores(_store(spark, tables_dir))


def retrain_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.retrain_candidates(_store(spark, tables_dir), 0.01, 43.0)


def label_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored label's frequency and mean confidence with its synset name."""
    report = stats.with_confidence(_store(spark, tables_dir))
    named = enrich(report, _label_map(spark, tables_dir))
    return named.select("prediction", "label_name", "count", "avg_confidence")


def stats_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_reconcile(_store(spark, tables_dir), _log(spark, tables_dir))


# Prediction log -------------------------------------------------------------------

def label_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.label_batch_stats(_log(spark, tables_dir))


def stats_row_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_row_cast(stats.label_batch_stats(_log(spark, tables_dir)))


def retrain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named labels predicted often with low mean confidence, from the log."""
    log = _log(spark, tables_dir)
    totals = stats.label_totals(stats.distinct_log(log))
    candidates = stats.retrain_candidates(totals, 0.01, 43.0)
    named = enrich(candidates, _label_map(spark, tables_dir))
    return named.select("prediction", "label_name", "count", "share", "avg_confidence")


def label_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).select("request_id", "batch_id", "prediction", "score")
    return enrich(log, _label_map(spark, tables_dir))


def hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.hourly_error_rate(_log(spark, tables_dir))


def confidence_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.confidence_band_counts(_log(spark, tables_dir))


def label_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_first_seen(_log(spark, tables_dir))


def unseen_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unseen_labels(_label_map(spark, tables_dir), _log(spark, tables_dir))


def delay_goal_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.delay_goal_compliance(_log(spark, tables_dir))


def scoring_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.scoring_delay_quantiles(_log(spark, tables_dir))


def label_confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_confidence_quantiles(_log(spark, tables_dir))


def approx_distinct_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_images(_log(spark, tables_dir))


def approx_top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.top_labels(_log(spark, tables_dir), 20)


def late_predictions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_predictions(_log(spark, tables_dir))


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_drift(_log(spark, tables_dir))


def label_distribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_distribution_shift(_log(spark, tables_dir))


def label_share_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.label_share_movers(_log(spark, tables_dir), WEEK_BEFORE, WEEK_AFTER, 10)


def retrain_candidates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.retrain_candidates_by_day(_log(spark, tables_dir), 0.01, 43.0)


def confidence_cusum_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.confidence_cusum_alarm(_log(spark, tables_dir), BASELINE_WEEK, 2.0, 10.0)


def request_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.request_rate_anomalies(_log(spark, tables_dir))


def prediction_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prediction log keyed by request id and return what it holds."""
    keyed = KeyedLog(spark, new_work_dir(spark, "keyed-log"))
    keyed.merge(0, _log(spark, tables_dir))
    return keyed.read()


def pending_requests_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests waiting to be scored at each minute, and the wait of the oldest."""
    return monitoring.pending_requests_by_minute(_log(spark, tables_dir))


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.batch_preview(_log(spark, tables_dir), 10)


def replayed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.replayed_batch_audit(_log(spark, tables_dir))


# Stream progress ------------------------------------------------------------------

def throughput_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.throughput_report(_progress(spark, tables_dir))


def throughput_goal_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.throughput_goal_compliance(_progress(spark, tables_dir))


def batch_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.batch_duration_quantiles(_progress(spark, tables_dir))


def restart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.restart_audit(_progress(spark, tables_dir))


# From a label or a shift to its images ---------------------------------------------

def label_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred least certain images of each label that needs retraining."""
    return review.label_review_queue(_log(spark, tables_dir), min_share=0.01, max_confidence=43.0, k=100)


def image_folder_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and confidence per week and image folder, at every depth."""
    return review.image_folder_health(_log(spark, tables_dir))


def required_scoring_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest steady scoring rate that keeps every request of a day within a minute."""
    return capacity.required_scoring_rate(load(spark, tables_dir, "request_messages"))
