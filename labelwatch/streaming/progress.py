"""Progress records of running streams, as the table the throughput reports read.

``ProgressRecorder`` is a ``StreamingQueryListener``: Spark calls it on the driver
after every micro-batch with that batch's progress (a few hundred bytes), and it
keeps one row per batch. ``to_dataframe`` returns them with the ``stream_progress``
schema, ready for ``operators.monitoring.throughput_report`` and its relatives; append
it to a table to keep the history.
"""

from __future__ import annotations

import datetime
import json
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from labelwatch.tables import STREAM_PROGRESS


def _offset_value(offset) -> int | None:
    """A single numeric position from a source offset (file log index or topic offset)."""
    if offset is None:
        return None
    if isinstance(offset, str):
        try:
            offset = json.loads(offset)
        except ValueError:
            return None
    if isinstance(offset, (int, float)):
        return int(offset)
    if isinstance(offset, dict):
        for value in offset.values():
            found = _offset_value(value)
            if found is not None:
                return found
    return None


class ProgressRecorder(StreamingQueryListener):
    def __init__(self):
        self._rows: list[tuple] = []
        self._lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        source = p.sources[0] if p.sources else None
        trigger = datetime.datetime.fromisoformat(p.timestamp.replace("Z", "+00:00")).replace(tzinfo=None)
        row = (str(p.id), str(p.runId), int(p.batchId), trigger, int(p.numInputRows),
               int(p.durationMs.get("triggerExecution", 0)) if p.durationMs else None,
               _offset_value(source.startOffset) if source else None,
               _offset_value(source.endOffset) if source else None)
        with self._lock:
            self._rows.append(row)

    def wait_for(self, n_batches: int, timeout_s: float = 30.0) -> bool:
        """Wait until ``n_batches`` records arrived; the listener bus is asynchronous,
        so the last batch's progress can land after the query has returned."""
        deadline = time.monotonic() + timeout_s
        while time.monotonic() < deadline:
            with self._lock:
                if len(self._rows) >= n_batches:
                    return True
            time.sleep(0.1)
        return False

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        with self._lock:
            rows = list(self._rows)
        return spark.createDataFrame(rows, STREAM_PROGRESS)
