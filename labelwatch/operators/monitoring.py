"""Monitoring reports over the prediction log and the stream's progress records.

Reports that count predictions first drop exact duplicate rows (a batch written
twice); re-scored requests are separate predictions and count again. Hours and
days are UTC. Per-day and per-hour comparisons join a day's aggregate with the
previous day's, so no window spans the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.functions.messages import BAD_REQUEST
from labelwatch.functions.probabilities import TF_ERROR
from labelwatch.operators.stats import distinct_log, is_class_label
from labelwatch.sources.files import READ_ERROR

# Goals the service is held to.
DELAY_GOAL_S = 60.0
TRIGGER_MS = 15000
THROUGHPUT_GOAL = 1000.0


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with the microsecond fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def class_predictions(log: DataFrame) -> DataFrame:
    """Deduplicated log rows of real classes (error buckets dropped)."""
    return distinct_log(log).where(is_class_label(F.col("prediction")))


def hourly_error_rate(log: DataFrame) -> DataFrame:
    rows = distinct_log(log).select(hour_of(F.col("scored_ts")).alias("hour"), "prediction")
    p = F.col("prediction")
    out = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p == TF_ERROR).alias("n_tf_error"),
        F.count_if(p == READ_ERROR).alias("n_read_error"),
        F.count_if(p == BAD_REQUEST).alias("n_bad_request"),
    )
    return out.withColumn(
        "error_share",
        (F.col("n_tf_error") + F.col("n_read_error") + F.col("n_bad_request")) / F.col("n_rows"))


def confidence_band_counts(log: DataFrame) -> DataFrame:
    """Predictions per label and ten-point confidence band (score 100 falls in band 9)."""
    band = F.least(F.floor(F.col("score") / 10), F.lit(9)).cast("int")
    return (class_predictions(log).select("prediction", band.alias("band"))
            .groupBy("prediction", "band").agg(F.count(F.lit(1)).alias("count")))


def label_first_seen(log: DataFrame) -> DataFrame:
    return log.groupBy("prediction").agg(
        F.min("scored_ts").alias("first_seen"),
        F.max("scored_ts").alias("last_seen"),
        F.count_distinct(day_of(F.col("scored_ts"))).alias("n_days"),
    )


def unseen_labels(label_map: DataFrame, log: DataFrame) -> DataFrame:
    """Classes of the map never predicted in the log."""
    seen = log.select(F.col("prediction").alias("_seen")).distinct()
    return (label_map.join(seen, F.col("class_id").cast("string") == F.col("_seen"), "left_anti")
            .select("class_id", "label_name"))


def delay_goal_compliance(log: DataFrame, goal_s: float = DELAY_GOAL_S) -> DataFrame:
    rows = distinct_log(log).select(
        hour_of(F.col("scored_ts")).alias("hour"),
        seconds_between(F.col("request_ts"), F.col("scored_ts")).alias("delay"))
    out = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") <= goal_s).alias("n_within_goal"),
        F.max("delay").alias("max_delay_s"),
    )
    return out.select("hour", "n_rows", "n_within_goal",
                      (F.col("n_within_goal") / F.col("n_rows")).alias("share_within"), "max_delay_s")


def scoring_delay_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per hour (Greenwald-Khanna sketches, merged per hour)."""
    rows = distinct_log(log).select(
        hour_of(F.col("scored_ts")).alias("hour"),
        seconds_between(F.col("request_ts"), F.col("scored_ts")).alias("delay"))
    out = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return out.select("hour", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                      F.col("q")[2].alias("p99_s"))


def label_confidence_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    out = class_predictions(log).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return out.select("prediction", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_distinct_images(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct image paths per scoring day."""
    return log.groupBy(day_of(F.col("scored_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("path", rsd).alias("approx_distinct_paths"),
    )


def top_labels(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most predicted labels with their counts, error buckets included.

    Counting is exact: labels are bounded by the model's classes, so each task's
    partial-aggregation map holds at most one entry per label. The ranking is a
    top-n, not a sort of the whole table.
    """
    counts = distinct_log(log).groupBy("prediction").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("prediction").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("approx_count").desc(), F.col("prediction").asc()))
    return top.select(rank.cast("int").alias("rank"), "prediction", "approx_count")


def late_predictions(log: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    delay = seconds_between(F.col("request_ts"), F.col("scored_ts"))
    return (distinct_log(log).where(delay > threshold_s)
            .select("request_id", "batch_id", "request_ts", "scored_ts", delay.alias("delay_s"), "prediction"))


def _daily_label_stats(log: DataFrame, classes_only: bool) -> DataFrame:
    """One small row per day and label, from a single pass over the log; the day's
    total comes from a window over these rows."""
    rows = class_predictions(log) if classes_only else distinct_log(log)
    per_label = rows.groupBy(day_of(F.col("request_ts")).alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_confidence"))
    return _with_shares(per_label)


def _with_shares(per_label: DataFrame) -> DataFrame:
    day_rows = F.sum("count").over(Window.partitionBy("day"))
    return per_label.withColumn("day_rows", day_rows).withColumn("share", F.col("count") / F.col("day_rows"))


def _with_day_before(daily: DataFrame) -> DataFrame:
    """Each day's labels and those of the day before side by side: ``now`` and ``before``
    (structs, null where the label is absent) and ``rows_before`` (null if that day had none).

    Every row also appears one day later as the past, and both meet in one grouping.
    """
    row = F.struct("count", "share", "avg_confidence", "day_rows")
    both = daily.select("prediction", F.explode(F.array(
        F.struct(F.col("day"), row.alias("now"), F.lit(None).cast(_row_type(daily)).alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast(_row_type(daily)).alias("now"), row.alias("before")),
    )).alias("r")).select("prediction", "r.*")
    paired = both.groupBy("day", "prediction").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    of_day = Window.partitionBy("day")
    return paired.withColumn("rows_before", F.max("before.day_rows").over(of_day)).withColumn(
        "rows_now", F.max("now.day_rows").over(of_day))


def _row_type(daily: DataFrame) -> str:
    names = ("count", "share", "avg_confidence", "day_rows")
    return f"struct<{','.join(f'{n}:{daily.schema[n].dataType.simpleString()}' for n in names)}>"


def label_drift(log: DataFrame) -> DataFrame:
    """Per day and label: count, share, mean confidence, and their change from the day before.

    A label absent the day before had share 0 and no mean; if the day before had no
    rows at all, both changes are null.
    """
    return _drift(_daily_label_stats(log, classes_only=False))


def drift_of_totals(totals: DataFrame) -> DataFrame:
    """:func:`label_drift` from totals per ``day`` and ``prediction`` (``count``, ``acc_score``)."""
    averages = totals.select("day", "prediction", "count", (F.col("acc_score") / F.col("count")).alias("avg_confidence"))
    return _drift(_with_shares(averages))


def _drift(daily: DataFrame) -> DataFrame:
    had = F.col("rows_before").isNotNull()
    return _with_day_before(daily).where(F.col("now").isNotNull()).select(
        F.col("day").cast("timestamp").alias("window_start"), "prediction",
        "now.count", "now.share", "now.avg_confidence",
        F.when(had, F.col("now.share") - F.coalesce("before.share", F.lit(0.0))).alias("share_delta"),
        F.when(had, F.col("now.avg_confidence") - F.col("before.avg_confidence")).alias("confidence_delta"),
    )


def label_distribution_shift(log: DataFrame) -> DataFrame:
    """Total variation distance between each day's label distribution and the day before's."""
    change = F.abs(F.coalesce("now.share", F.lit(0.0)) - F.coalesce("before.share", F.lit(0.0)))
    days = _with_day_before(_daily_label_stats(log, classes_only=False)).groupBy("day").agg(
        F.max("rows_now").cast("bigint").alias("n_rows"), F.max("rows_before").alias("rows_before"), (F.sum(change) / 2).alias("tvd"))
    return days.where(F.col("n_rows").isNotNull()).select(
        "day", "n_rows", F.when(F.col("rows_before").isNotNull(), F.col("tvd")).alias("tvd"))


def label_share_movers(log: DataFrame, before: tuple[str, str], after: tuple[str, str], n: int = 10) -> DataFrame:
    """The ``n`` labels whose share changed most between two periods ``[start, end)``."""

    def within(period: tuple[str, str]) -> Column:
        start, end = (F.lit(v).cast("timestamp") for v in period)
        return (F.col("request_ts") >= start) & (F.col("request_ts") < end)

    counts = class_predictions(log).where(within(before) | within(after)).groupBy("prediction").agg(
        F.count_if(within(before)).alias("n_before"), F.count_if(within(after)).alias("n_after"))
    # One row per label is left, so the totals are a window over the model's classes.
    every = Window.partitionBy(F.lit(0))
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.sum(c).over(every)), F.lit(0.0))
    both = counts.select("prediction", share("n_before").alias("share_before"), share("n_after").alias("share_after"))
    both = both.withColumn("share_change", F.col("share_after") - F.col("share_before"))
    order = [F.abs(F.col("share_change")).desc(), F.col("prediction").asc()]
    top = both.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "prediction", "share_before", "share_after", "share_change")


def retrain_candidates_by_day(log: DataFrame, min_share: float = 0.01, max_confidence: float = 43.0) -> DataFrame:
    daily = _daily_label_stats(log, classes_only=True)
    return (daily.where((F.col("share") >= min_share) & (F.col("avg_confidence") < max_confidence))
            .select("day", "prediction", "count", "share", "avg_confidence"))


def confidence_cusum_alarm(log: DataFrame, baseline: tuple[str, str], slack: float = 2.0,
                           threshold: float = 10.0) -> DataFrame:
    """One-sided CUSUM of each label's daily mean confidence below its baseline mean.

    ``S_d = max(0, S_{d-1} + mu - m_d - slack)`` equals ``C_d - min(0, min_{k<=d} C_k)``
    with ``C`` the running sum of ``mu - m_d - slack``, so it is two running windows
    per label (one row per label and day) instead of a sequential loop.
    ``baseline`` is the inclusive ``(first_day, last_day)`` of the baseline period.
    """
    rows = class_predictions(log).select("prediction", day_of(F.col("request_ts")).alias("day"), "score")
    lo, hi = (F.lit(v).cast("date") for v in baseline)
    mu = (rows.where((F.col("day") >= lo) & (F.col("day") <= hi))
          .groupBy("prediction").agg(F.avg("score").alias("baseline")))
    daily = rows.groupBy("prediction", "day").agg(F.avg("score").alias("m"))
    steps = daily.join(mu, "prediction").withColumn("x", F.col("baseline") - F.col("m") - slack)
    running = Window.partitionBy("prediction").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("c", F.sum("x").over(running))
    steps = steps.withColumn("s", F.col("c") - F.least(F.lit(0.0), F.min("c").over(running)))
    return steps.groupBy("prediction").agg(
        F.first("baseline").alias("baseline"),
        F.min(F.when(F.col("s") > threshold, F.col("day"))).alias("alarm_day"),
        F.max("s").alias("max_cusum"),
    )


def request_rate_anomalies(log: DataFrame, lookback: int = 60, k_sd: float = 3.0) -> DataFrame:
    """Minutes whose prediction count departs from the mean of the preceding ``lookback``
    minutes by more than ``k_sd`` population standard deviations.

    Minutes without rows count as 0. The lookback window is computed per block of
    ``lookback`` minutes, each block also holding a copy of the block before it, so
    the work spreads over many tasks and each minute still sees its full history.
    """
    minute = F.date_trunc("minute", F.col("scored_ts"))
    counts = distinct_log(log).groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    every = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    series = every.join(counts, "minute", "left").select("minute", F.coalesce("n", F.lit(0)).alias("n"))
    lo = bounds.select("lo").scalar()
    idx = ((F.unix_seconds(F.col("minute")) - F.unix_seconds(lo)) / 60).cast("bigint")
    series = series.withColumn("idx", idx).withColumn("blk", F.floor(F.col("idx") / lookback))
    own = series.withColumn("own", F.lit(True))
    spill = series.withColumn("blk", F.col("blk") + 1).withColumn("own", F.lit(False))
    staged = own.unionByName(spill)
    w = Window.partitionBy("blk").orderBy("idx").rowsBetween(-lookback, -1)
    stats = staged.select(
        "minute", "idx", "own", "n",
        F.sum("n").over(w).alias("s"),
        F.sum(F.col("n") * F.col("n")).over(w).alias("q"),
    ).where(F.col("own") & (F.col("idx") >= lookback))
    # |n - mean| > k sd, decided exactly on integers: with s and q the sums of the
    # counts and of their squares over the lookback, it is
    # (L n - s)^2 > k^2 (L q - s^2); when the spread is 0 it reduces to n != mean.
    dev = F.col("n") * lookback - F.col("s")
    spread = F.col("q") * lookback - F.col("s") * F.col("s")
    flagged = (dev * dev) > F.lit(k_sd * k_sd) * spread
    mean = F.col("s") / lookback
    sd = F.sqrt(F.greatest(F.lit(0.0), F.col("q") / lookback - mean * mean))
    return stats.where(flagged).select(
        "minute", F.col("n").cast("bigint").alias("n_rows"), mean.alias("baseline_mean"), sd.alias("baseline_sd"),
        F.when(dev > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"))


def prediction_log_latest(log: DataFrame) -> DataFrame:
    """One row per request id: the row of its latest batch; among those the greatest path.

    ``max`` over a struct compares batch id, then path (byte order, null lowest), then
    the remaining fields, so the choice never depends on row order. Partial
    aggregation keeps one candidate per id and task before the shuffle.
    """
    best = F.max(F.struct("batch_id", "path", "prediction", "score")).alias("best")
    return (log.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(best)
            .select("request_id", "best.batch_id", "best.prediction", "best.score", "best.path"))


def batch_preview(log: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` predictions of every batch in request-id order.

    A ranking filter over a window lets Spark keep only the top ``n`` rows per batch
    in each task before the shuffle, so a huge catch-up batch costs no more than a
    small one downstream.
    """
    rows = distinct_log(log.where(F.col("request_id").isNotNull()))
    order = Window.partitionBy("batch_id").orderBy("request_id", "score", "path", "prediction")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("batch_id", F.col("rank").cast("int"), "request_id", "prediction", "score")


def pending_requests_by_minute(log: DataFrame) -> DataFrame:
    """For every full minute from the first request to the last scoring: requests made but
    not yet scored, and how long the oldest had waited.

    A request counts once, from its earliest request time to its earliest scoring. Requests
    that wait through the same minutes are summed before they are spread over these minutes,
    so the rows depend on the time covered and not on the number of requests.
    """
    known = log.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("request_ts").alias("made"), F.min("scored_ts").alias("scored")).select("made", "scored")
    nameless = distinct_log(log.where(F.col("request_id").isNull())).select(
        F.col("request_ts").alias("made"), F.col("scored_ts").alias("scored"))
    minute = 60_000_000
    us = lambda c: F.unix_micros(c)
    up = lambda c: F.ceil(us(c) / minute).cast("bigint")
    requests = known.unionByName(nameless).groupBy(up("made").alias("first"), (up("scored") - 1).alias("last")).agg(
        F.count(F.lit(1)).alias("n"), F.min(us("made")).alias("made"), F.max(us("scored")).alias("scored"))
    waiting = requests.where("first <= last").select("n", "made", F.explode(F.sequence("first", "last")).alias("m")).groupBy("m").agg(
        F.sum("n").alias("n"), F.min("made").alias("made"))
    span = requests.agg(F.min("first").alias("low"), F.floor(F.max("scored") / minute).alias("high")).where("low <= high")
    every = span.select(F.explode(F.sequence("low", "high")).alias("m"))
    return every.join(waiting, "m", "left").select(
        F.timestamp_micros(F.col("m") * minute).alias("minute"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pending"),
        ((F.col("m") * minute - F.col("made")) / 1e6).alias("oldest_wait_s"))


# Stream progress -------------------------------------------------------------------


def distinct_progress(progress: DataFrame) -> DataFrame:
    """Progress records, one per (query_id, run_id, batch_id); repeats are copies."""
    return progress.dropDuplicates(["query_id", "run_id", "batch_id"])


def throughput_report(progress: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    d = F.col("duration_ms")
    return distinct_progress(progress).select(
        "query_id", "run_id", "batch_id",
        F.col("num_input_rows").alias("n_rows"),
        d.alias("duration_ms"),
        F.when(d > 0, F.col("num_input_rows") / (d / 1000.0)).alias("rows_per_s"),
        (d <= trigger_ms).alias("keeping_up"),
    )


def throughput_goal_compliance(progress: DataFrame, goal: float = THROUGHPUT_GOAL,
                               trigger_ms: int = TRIGGER_MS) -> DataFrame:
    rows = distinct_progress(progress).where(F.col("duration_ms").isNotNull())
    out = rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("num_input_rows").alias("total_rows"),
        (F.sum("duration_ms") / 1000.0).alias("total_s"),
        F.count_if(F.col("duration_ms") <= trigger_ms).alias("n_keeping_up"),
    )
    rate = F.when(F.col("total_s") != 0, F.col("total_rows") / F.col("total_s"))
    return out.select("query_id", "n_batches", "total_rows", "total_s", rate.alias("rows_per_s"),
                      "n_keeping_up", (rate >= goal).alias("goal_met"))


def batch_duration_quantiles(progress: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = distinct_progress(progress).where(F.col("duration_ms").isNotNull())
    out = rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.percentile_approx(F.col("duration_ms").cast("double"), [0.5, 0.95], accuracy).alias("q"))
    return out.select("query_id", "n_batches", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


def restart_audit(progress: DataFrame) -> DataFrame:
    """One row per run of each query, and whether it re-ran a batch of the run before it."""
    runs = distinct_progress(progress).groupBy("query_id", "run_id").agg(
        F.min("trigger_ts").alias("first_trigger_ts"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("num_input_rows").alias("n_input_rows"),
    )
    # One row per run: small, and partitioned by query.
    prev_last = F.lag("last_batch_id").over(Window.partitionBy("query_id").orderBy("first_trigger_ts", "run_id"))
    return runs.withColumn("repeats_previous", F.col("first_batch_id") <= prev_last)
