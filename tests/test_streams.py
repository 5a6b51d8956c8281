"""Streams: rate limit laws, batch counts, restart recovery, independence from batch sizes."""

import os

import pytest
from pyspark.sql import functions as F

from labelwatch.operators.models import stand_in_model
from labelwatch.operators.stats import distinct_log, label_totals
from labelwatch.plans import load, streams
from labelwatch.sinks import prediction_log
from labelwatch.sinks.batches import committed_folders, read_committed
from labelwatch.sinks.topic import publish_messages, stream_messages
from labelwatch.streaming import ingest, monitor, run_query


def _sorted(df):
    return sorted((r.prediction, r["count"], round(r.acc_score, 6)) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rate_limit_laws(spark, data_dir, work_dir, scale):
    tables = f"{data_dir}/{scale}"
    messages = load(spark, tables, "request_messages")
    limit = 100 if scale == "sf0.001" else 900
    ingest.run_batch_ledger(stream_messages(spark, f"{tables}/request_messages.parquet", limit), f"{work_dir}/ledger", f"{work_dir}/ckpt")
    offsets = ingest.batch_offsets(spark, f"{work_dir}/ledger").collect()
    counts = ingest.batch_counts(spark, f"{work_dir}/ledger").collect()
    assert sorted(r.msg_offset for r in offsets) == sorted(r.msg_offset for r in messages.collect())
    assert all(1 <= c.n_requests <= limit for c in counts)
    assert sum(c.n_requests for c in counts) == messages.count()
    by_offset = sorted((r.msg_offset, r.batch_id) for r in offsets)
    assert all(a[1] <= b[1] for a, b in zip(by_offset, by_offset[1:]))


def test_running_totals_survive_a_restart(spark, data_dir, work_dir):
    """The state of the first half is there when the second half arrives."""
    log = distinct_log(load(spark, f"{data_dir}/odd", "prediction_history")).persist()
    middle = log.selectExpr("percentile(batch_id, 0.5)").first()[0]
    for n, half in enumerate((log.where(F.col("batch_id") <= middle), log.where(F.col("batch_id") > middle))):
        prediction_log.write_in_batch_order(half, f"{work_dir}/log/part-{n}")
        monitor.run_running_totals(prediction_log.stream_log(spark, f"{work_dir}/log"), f"{work_dir}/totals", f"{work_dir}/ckpt")
    assert _sorted(monitor.running_totals(spark, f"{work_dir}/totals")) == _sorted(label_totals(log))


def test_running_totals_are_updated_by_many_tasks(spark, work_dir):
    """Each part of the state has a task of its own; a single one would need the memory of all parts."""
    log = spark.range(100).selectExpr("id AS request_id", "id AS batch_id", "now() AS request_ts", "now() AS scored_ts",
                                      "concat('p', id % 20) AS prediction", "0.5D AS score", "'/x' AS path")
    prediction_log.write_in_batch_order(log, f"{work_dir}/log", files=1)
    query = monitor.run_running_totals(prediction_log.stream_log(spark, f"{work_dir}/log"), f"{work_dir}/totals", f"{work_dir}/ckpt")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert monitor.running_totals(spark, f"{work_dir}/totals").count() == 20


def test_watermark_windows_do_not_depend_on_batch_sizes(spark, data_dir, work_dir):
    tables = f"{data_dir}/sf0.001"
    log = load(spark, tables, "prediction_history")
    prediction_log.write_in_batch_order(log, f"{work_dir}/log", files=8)
    results = []
    for per_trigger in (1, 500):
        out = f"{work_dir}/out-{per_trigger}"
        log_stream = prediction_log.stream_log(spark, f"{work_dir}/log", per_trigger)
        monitor.run_watermarked_windows(spark, log_stream, out, f"{work_dir}/ckpt-{per_trigger}")
        results.append(sorted((r.window_start, r.prediction, r["count"], round(r.acc_score, 6))
                              for r in monitor.closed_windows(spark, out).collect()))
    assert results[0] == results[1] and results[0]


def test_keyed_log_holds_one_row_per_id_and_ignores_replays(spark, work_dir, monkeypatch):
    monkeypatch.setattr(prediction_log.KeyedLog, "FAN_OUT", 3)
    log = prediction_log.KeyedLog(spark, f"{work_dir}/keyed")
    assert log.read().count() == 0
    part = lambda b: spark.createDataFrame(
        [(i, b, f"p{b}", float(b), "/x") for i in range(b, b + 5)] + [(None, b, "bad_request", 0.0, None)], prediction_log.KEYED)
    rows = lambda: sorted((r.request_id, r.batch_id) for r in log.read().collect())
    for batch in range(10):
        log.merge(batch, part(batch))
        once = rows()
        assert once == [(i, min(i, batch)) for i in range(batch + 5)]
        log.merge(batch, part(batch))
        assert rows() == once
    log.merge(2, part(2))
    assert rows() == once
    assert [(run.level, run.first, run.last) for run in log.runs()] == [(2, 0, 8), (0, 9, 9)]


def test_keyed_log_rewrites_each_row_a_few_times_at_most(spark, work_dir, monkeypatch):
    log = prediction_log.KeyedLog(spark, f"{work_dir}/keyed")
    written, write = [], log._write
    monkeypatch.setattr(log, "FAN_OUT", 4)
    monkeypatch.setattr(log, "_write", lambda rows, level, first, last: (written.append(last - first + 1), write(rows, level, first, last)))
    for batch in range(22):
        log.merge(batch, spark.range(batch, batch + 1).selectExpr("id as request_id", f"{batch}L as batch_id", "'1' as prediction", "1.0D as score", "'/x' as path"))
    assert log.read().count() == 22
    # Once for each of the levels 0 to 2.
    assert sum(written) == 22 + 20 + 16
    assert [(run.first, run.last) for run in log.runs()] == [(0, 15), (16, 19), (20, 20), (21, 21)]
    lookup = log.read().where("request_id in (3, 21)")
    assert sorted(r.request_id for r in lookup.collect()) == [3, 21]
    assert "In(request_id, [" in lookup._jdf.queryExecution().toString().split("PushedFilters")[1]


def test_stream_over_a_growing_message_table(spark, work_dir):
    """Each publishing adds messages, which a restarted query reads from where it was."""
    requests = lambda first, n: spark.range(first, first + n).selectExpr("id as request_id", "concat('[', id, ', \"/x\"]') as value")
    table, batches = f"{work_dir}/topic", []

    def note(batch_df, batch_id):
        if rows := sorted((r.msg_offset, bytes(r.value)) for r in batch_df.collect()):
            batches.append(rows)

    def run():
        run_query(stream_messages(spark, table, 40).writeStream.foreachBatch(note).option("checkpointLocation", f"{work_dir}/ckpt"), drain=True)

    spark.range(0).write.parquet(f"{table}/unfinished")
    os.remove(f"{table}/unfinished/_SUCCESS")
    run()
    assert batches == []
    publish_messages(requests(1, 100), table, "t")
    run()
    publish_messages(requests(1, 30), table, "t")
    publish_messages(requests(1, 0), table, "t")
    run()
    assert [len(rows) for rows in batches] == [40, 40, 20, 30]
    ids = [*range(1, 101), *range(1, 31)]
    assert [row for rows in batches for row in rows] == [(n, f'[{i}, "/x"]'.encode()) for n, i in enumerate(ids)]


def test_progress_recorder_feeds_the_throughput_report(spark, data_dir, work_dir):
    from labelwatch.operators.monitoring import throughput_report
    from labelwatch.streaming.progress import ProgressRecorder

    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        messages = stream_messages(spark, f"{data_dir}/sf0.001/request_messages.parquet", 150)
        query = ingest.run_batch_ledger(messages, f"{work_dir}/ledger", f"{work_dir}/ckpt")
        assert recorder.wait_for(len(query.recentProgress))
    finally:
        spark.streams.removeListener(recorder)
    progress = recorder.to_dataframe(spark)
    report = throughput_report(progress).collect()
    counts = {r.batch_id: r.n_requests for r in ingest.batch_counts(spark, f"{work_dir}/ledger").collect()}
    data_batches = {r.batch_id: r.n_rows for r in report if r.n_rows}
    assert data_batches == counts
    assert all(r.duration_ms is not None and r.duration_ms >= 0 for r in report)


def test_native_watermark_windows_match_batch_totals_without_late_rows(spark, work_dir):
    import datetime

    from labelwatch.streaming.monitor import run_daily_windows_stream

    # Made-up log: request times only move forward, and batch 7 is written twice.
    start = datetime.datetime(2026, 3, 2)
    rows = []
    for b in range(40):
        for k in range(5):
            ts = start + datetime.timedelta(hours=2 * b, minutes=k)
            rows.append((b * 10 + k, b, ts, ts + datetime.timedelta(seconds=9), str(k % 3), 40.0 + k, f"/i/{k}"))
    rows += [r for r in rows if r[1] == 7]
    log = spark.createDataFrame(rows, "request_id bigint, batch_id bigint, request_ts timestamp, "
                                      "scored_ts timestamp, prediction string, score double, path string")
    prediction_log.write_in_batch_order(log, f"{work_dir}/log", files=8)
    run_daily_windows_stream(prediction_log.stream_log(spark, f"{work_dir}/log", 30), f"{work_dir}/windows", f"{work_dir}/ckpt")
    got = sorted((r.window_start, r.prediction, r["count"], r.acc_score)
                 for r in spark.read.parquet(f"{work_dir}/windows").collect())
    final_watermark = max(r[2] for r in rows) - datetime.timedelta(hours=1)
    expected = {}
    for r in set(rows):
        day = datetime.datetime(r[2].year, r[2].month, r[2].day)
        if day + datetime.timedelta(days=1) <= final_watermark:
            c, s = expected.get((day, r[4]), (0, 0.0))
            expected[(day, r[4])] = (c + 1, s + r[5])
    assert got == sorted((d, p, c, s) for (d, p), (c, s) in expected.items())


def test_shifts_are_reported_when_a_day_closes(spark, data_dir, work_dir):
    from labelwatch.operators.monitoring import label_drift

    log = load(spark, f"{data_dir}/odd", "prediction_history")
    prediction_log.write_in_batch_order(log, f"{work_dir}/log", files=6)
    monitor.run_drift_stream(spark, prediction_log.stream_log(spark, f"{work_dir}/log", 1000), f"{work_dir}/out", f"{work_dir}/ckpt")
    drift = read_committed(spark, f"{work_dir}/out/drift")
    last = drift.agg(F.max("window_start")).first()[0]
    rows = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.fillna(-9.0).collect())
    assert rows(drift) == rows(label_drift(log).where(F.col("window_start") <= F.lit(last)))
    assert len({r.window_start for r in drift.collect()}) > 20 and len(committed_folders(spark, f"{work_dir}/out/days")) > 2


def test_a_whole_log_is_merged_by_many_tasks(spark, work_dir, unmerged_partitions):
    log = prediction_log.KeyedLog(spark, f"{work_dir}/keyed")
    log.merge(0, spark.range(1000).selectExpr("id as request_id", "0L as batch_id", "'1' as prediction", "1.0D as score", "'/x' as path"))
    assert len(log.read().inputFiles()) > 1
    assert log.read().count() == 1000


def test_waiting_files_are_served_in_few_micro_batches(spark):
    batches = []
    requests = spark.range(1, 2501).selectExpr("id as request_id", "concat('/no/such/file/', id) as path")
    log, _ = streams.serve_files(spark, requests, stand_in_model(), preview=lambda batch, rows: batches.append(batch))
    assert log.count() == 2500
    assert len(batches) == 1
