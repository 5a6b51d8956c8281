"""Requests whose image comes later are scored when it is there."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwatch.operators.models import ModelSpec
from labelwatch.sources.ordered import stream_in_order
from labelwatch.sinks.topic import stream_messages
from labelwatch.streaming.late_images import requests_so_far, run_late_image_stream

MODEL = ModelSpec(b"length", lambda payload: lambda x: np.stack([np.eye(9)[len(c)] for c in x]), input_dim=None)


@pytest.mark.parametrize("messages_at_once,files_at_once", [(100, 1), (7, 1000)])
def test_matches_comparing_times(spark, work_dir, messages_at_once, files_at_once):
    """Made-up uploads over 20 days and requests for them, some before the upload and some for files that never come."""
    r = random.Random(5)
    start = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    files = {f"/i/{n}": (start + datetime.timedelta(hours=r.randrange(480)), bytes(n % 9)) for n in range(40)}
    requests = [(n, start + datetime.timedelta(hours=r.randrange(480), seconds=n), f"/i/{r.randrange(44)}") for n in range(60)]
    rows = [("t", 0, n, ts, f'[{n}, "{path}"]'.encode()) for n, ts, path in requests] + [("t", 0, 60, start, b"oops")]
    spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset long, msg_ts timestamp, value binary").write.parquet(f"{work_dir}/topic")
    table = spark.createDataFrame([(p, ts, c) for p, (ts, c) in files.items()], "path string, arrived_ts timestamp, content binary")
    arrived = table.select("path", "arrived_ts", F.unix_micros("arrived_ts").alias("us"))
    arrived.repartitionByRange(4, "us").sortWithinPartitions("us").write.parquet(f"{work_dir}/arrivals")

    for _ in range(2):  # the second run finds nothing new
        run_late_image_stream(spark, stream_messages(spark, f"{work_dir}/topic", messages_at_once),
                              stream_in_order(spark, f"{work_dir}/arrivals", "us", arrived.schema, rows=files_at_once),
                              table, MODEL, f"{work_dir}/out", f"{work_dir}/ckpt")
    want = {}
    for n, ts, path in requests:
        wait = max(0.0, (files[path][0] - ts).total_seconds()) if path in files else None
        found = wait is not None and wait <= 7 * 86400
        want[n] = (path, wait, str(len(files[path][1])), 100.0) if found else (path, None, "Cant read the image.", 0.0)
    got = requests_so_far(spark, f"{work_dir}/out").collect()
    assert len(got) == 60 and {row.msg_offset: (row.path, row.wait_s, row.prediction, row.score) for row in got} == want
    assert any(0 < (w or 0) for _, w, _, _ in want.values())
