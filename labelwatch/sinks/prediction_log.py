"""The prediction log: one row per scored request, written per micro-batch.

``write_batch`` replaces one batch's part (``batch_id=<n>/``), so a replayed batch
overwrites its rows. ``KeyedLog`` stores one row per request id, the latest batch
winning. ``write_in_batch_order`` and ``stream_log`` replay an existing log batch by batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labelwatch.operators.monitoring import prediction_log_latest
from labelwatch.sinks import fs
from labelwatch.sinks.batches import read_committed
from labelwatch.sources.ordered import stream_in_order
from labelwatch.tables import PREDICTION_HISTORY

#: Rows of a log that one micro-batch replays at least: several row groups, so that a cluster reads them at once.
ROWS_PER_TRIGGER = 8_000_000
KEYED = "request_id bigint, batch_id bigint, prediction string, score double, path string"


def write_batch(log_root: str, batch_key: int, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(f"{log_root.rstrip('/')}/batch_id={int(batch_key)}")


def read_log(spark: SparkSession, log_root: str, schema=None) -> DataFrame:
    """Every committed batch part of a log written with :func:`write_batch`."""
    rows = read_committed(spark, log_root, schema)
    return rows if rows is not None else spark.createDataFrame([], schema or PREDICTION_HISTORY)


class Run(NamedTuple):
    """The latest rows of the batches ``first`` to ``last``, merged ``level`` times."""

    first: int
    last: int
    level: int
    folder: str


class KeyedLog:
    """The prediction log keyed by request id, in sorted runs on levels.

    Merging a batch writes only its own rows, as a run of level 0, replaced whole if the batch comes again. As soon
    as ``FAN_OUT`` runs of a level stand next to each other, they are merged into one of the next level. So each row
    is written once per level, and there are few levels: four for 4,000 batches. A read takes the fewest runs
    that cover all batches, at most ``FAN_OUT`` on a level. Runs are sorted by request id, so a filter on
    request ids reads only the row groups that may hold them.

    Batches come in increasing order. Runs inside a committed larger one are never read again; they are left for
    the storage's retention rules to delete.
    """

    FAN_OUT = 8

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list[Run]:
        """The committed runs that no larger one contains, in batch order."""
        found = []
        for marker in fs.glob(self.spark, f"{self.root}/run-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            level, first, last = map(int, folder.rsplit("/run-", 1)[1].split("-"))
            found.append(Run(first, last, level, folder))
        widest: list[Run] = []
        for run in sorted(found, key=lambda run: (run.first, -run.last)):
            if not widest or run.last > widest[-1].last:
                widest.append(run)
        return widest

    def merge(self, batch: int, rows: DataFrame) -> None:
        """Insert new request ids and replace those scored again; merging a batch again
        changes nothing. Rows without a request id are not stored."""
        runs = self.runs()
        if any(run.first <= batch <= run.last and run.level for run in runs):
            return
        self._write(prediction_log_latest(rows), 0, batch, batch)
        self._merge_levels()

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        # A new batch stays in the tasks that found its latest rows: one if it is small, many if it is a whole log.
        dealt = rows.repartitionByRange("request_id") if level else rows
        dealt.sortWithinPartitions("request_id").write.mode("overwrite").parquet(f"{self.root}/run-{level}-{first}-{last}")

    def _merge_levels(self) -> None:
        level = 0
        while len(same := [run for run in self.runs() if run.level == level]) >= self.FAN_OUT:
            rows = self.spark.read.schema(KEYED).parquet(*[run.folder for run in same])
            self._write(prediction_log_latest(rows), level + 1, same[0].first, same[-1].last)
            level += 1

    def read(self) -> DataFrame:
        """One row per request id: ``request_id, batch_id, prediction, score, path``."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], KEYED)
        rows = self.spark.read.schema(KEYED).parquet(*[run.folder for run in runs])
        return rows if len(runs) == 1 else prediction_log_latest(rows)


def write_in_batch_order(log: DataFrame, folder: str, files: int | None = None) -> None:
    """Write a log so that each file holds whole, consecutive batches, for :func:`stream_log`. By default the
    number of files follows the log's size."""
    rows = log.select(*PREDICTION_HISTORY.fieldNames())
    rows.repartitionByRange(*([files] if files else []), "batch_id").sortWithinPartitions("batch_id").write.parquet(folder)


def stream_log(spark: SparkSession, folder: str, rows_per_trigger: int = ROWS_PER_TRIGGER) -> DataFrame:
    """Replay a log in batch order: each batch falls into one micro-batch, which ends with the first row group
    that reaches ``rows_per_trigger`` rows."""
    return stream_in_order(spark, folder, "batch_id", PREDICTION_HISTORY, rows=rows_per_trigger)
