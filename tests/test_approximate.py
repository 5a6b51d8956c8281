"""Approximate reports stay within their stated error bounds (checked against exact values)."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labelwatch.operators.stats import distinct_log, is_class_label
from labelwatch.plans import load, reports


def _rank_ok(values, q, returned, tolerance=0.01):
    """``returned`` is one of ``values`` and its rank is within tolerance x n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    if returned not in values:
        return False
    first = values.index(returned) + 1
    last = n - values[::-1].index(returned)
    target = math.ceil(q * n)
    return any(abs(r - target) <= tolerance * n for r in (first, last)) or first <= target <= last


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_distinct_images_within_five_percent(spark, tables):
    est = {r.day: r for r in reports.approx_distinct_images(spark, tables).collect()}
    log = load(spark, tables, "prediction_history")
    exact = log.groupBy(F.to_date("scored_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("path").alias("d")).collect()
    for r in exact:
        assert est[r.day].n_rows == r.n
        assert abs(est[r.day].approx_distinct_paths - r.d) <= 0.05 * r.d


def test_confidence_quantiles_within_rank_tolerance(spark, tables):
    rows = distinct_log(load(spark, tables, "prediction_history")).where(is_class_label(F.col("prediction")))
    scores = defaultdict(list)
    for r in rows.select("prediction", "score").collect():
        scores[r.prediction].append(r.score)
    for r in reports.label_confidence_quantiles(spark, tables).collect():
        assert r.n == len(scores[r.prediction])
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(scores[r.prediction], q, v)


def test_delay_quantiles_within_rank_tolerance(spark, tables):
    log = distinct_log(load(spark, tables, "prediction_history"))
    delays = defaultdict(list)
    for r in log.select(F.date_trunc("hour", "scored_ts").alias("h"),
                        ((F.unix_micros("scored_ts") - F.unix_micros("request_ts")) / 1e6).alias("d")).collect():
        delays[r.h].append(r.d)
    for r in reports.scoring_delay_quantiles(spark, tables).collect():
        assert r.n == len(delays[r.hour])
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert _rank_ok(delays[r.hour], q, v)


def test_batch_duration_quantiles_within_rank_tolerance(spark, tables):
    progress = load(spark, tables, "stream_progress").dropDuplicates(["query_id", "run_id", "batch_id"])
    durations = defaultdict(list)
    for r in progress.where("duration_ms IS NOT NULL").collect():
        durations[r.query_id].append(float(r.duration_ms))
    for r in reports.batch_duration_quantiles(spark, tables).collect():
        assert r.n_batches == len(durations[r.query_id])
        assert _rank_ok(durations[r.query_id], 0.5, r.p50_ms) and _rank_ok(durations[r.query_id], 0.95, r.p95_ms)


def test_top_labels_bounds(spark, tables):
    rows = distinct_log(load(spark, tables, "prediction_history")).select("prediction").collect()
    counts = Counter(r.prediction for r in rows)
    n = sum(counts.values())
    top = reports.approx_top_labels(spark, tables).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.approx_count - counts[r.prediction]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {p for p, c in counts.items() if c > twentieth + 0.002 * n}
    assert must <= {r.prediction for r in top}
