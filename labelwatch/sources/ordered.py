"""Read a growing table as a stream, in the order of an integer column, with a limit per micro-batch.

The table is a folder of Parquet files (or one file) whose rows carry a position: the message offset
of a topic, the batch number of a log. A stream's offset is the next position to read, so it lies in the query's
checkpoint and a restarted query goes on from there. Each micro-batch takes the next range of positions. Two
limits bound it: at most ``maxPositionsPerTrigger`` positions, however the table is cut into files, and no further
row groups once they hold ``rowsPerTrigger`` rows.

New files may only add positions beyond those that a running query has read. Files in a folder count once the
folder's write is committed (has a ``_SUCCESS`` marker), so a stream never sees half of a write.

The driver looks at the Parquet footers of new files only; the rows are read by the executors, one task
for each row group that the range touches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from labelwatch.session import ship_package

# Spark plans micro-batches in a process beside the driver, which may not find this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Footers read at a time.
FOOTERS = 16


class RowGroup(NamedTuple):
    """Some rows of a file and the positions that they span."""

    file: str
    number: int
    rows: int
    first: int
    last: int


class Slice(InputPartition):
    """Rows of one row group from position ``start`` to before ``end``."""

    def __init__(self, group: RowGroup, start: int, end: int):
        self.group, self.start, self.end = group, start, end


def file_system(path: str):
    """The file system of a path or URI, and the path on it."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    return FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (LocalFileSystem(), path)


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str, position: str, positions: int, rows: int, schema: T.StructType):
        self.path, self.position, self.schema = path, position, schema
        self.positions, self.rows = positions, rows
        self.groups: dict[str, list[RowGroup]] = {}
        self.next: int | None = None

    def _look(self) -> list[RowGroup]:
        """All row groups of the table; only the footers of new files are read."""
        from pyarrow.fs import FileSelector, FileType

        system, path = file_system(self.path)
        found = system.get_file_info(path)
        if found.type == FileType.File:
            files = [found.path]
        else:
            listed = [f.path for f in system.get_file_info(FileSelector(path, recursive=True, allow_not_found=True)) if f.type == FileType.File]
            committed = {f.rpartition("/")[0] for f in listed if f.endswith("/_SUCCESS")}
            files = [f for f in listed if f.endswith(".parquet") and f.rpartition("/")[0] in committed]
        new = [f for f in files if f not in self.groups]

        def footer(file: str) -> list[RowGroup]:
            with system.open_input_file(file) as opened:
                meta = pq.read_metadata(opened)
            column = meta.schema.to_arrow_schema().get_field_index(self.position)
            groups = []
            for n in range(meta.num_row_groups):
                # A nested column before this one would shift its place among the stored columns.
                stored = next(c for c in map(meta.row_group(n).column, range(column, meta.num_columns)) if c.path_in_schema == self.position)
                # A group without a single position has no range.
                if stored.statistics.has_min_max:
                    groups.append(RowGroup(file, n, meta.row_group(n).num_rows, stored.statistics.min, stored.statistics.max))
            return groups

        with ThreadPoolExecutor(FOOTERS) as pool:
            self.groups.update(zip(new, pool.map(footer, new)))
        return [group for groups in self.groups.values() for group in groups]

    def initialOffset(self) -> dict:
        return {"next": min((group.first for group in self._look()), default=0)}

    def latestOffset(self) -> dict:
        if self.next is None:
            self.next = self.initialOffset()["next"]
        end, rows = self.next, 0
        for group in sorted(self._look(), key=lambda group: group.last):
            if group.last >= self.next and (not self.rows or rows < self.rows):
                end, rows = group.last + 1, rows + group.rows
        # The next call comes after this range has been planned.
        self.next = min(end, self.next + self.positions) if self.positions else end
        return {"next": self.next}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        # A restarted query plans its last batch first, which tells where to go on.
        self.next = max(self.next or 0, end["next"])
        low, high = start["next"], end["next"]
        return [Slice(group, low, high) for group in self._look() if group.first < high and group.last >= low]

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(self.schema)
        system, _ = file_system(self.path)
        with system.open_input_file(partition.group.file) as opened:
            file = pq.ParquetFile(opened)
            names = [name for name in wanted.names if name in file.schema_arrow.names]
            for batch in file.iter_batches(row_groups=[partition.group.number], columns=names):
                position = batch.column(self.position)
                batch = batch.filter(pc.and_(pc.greater_equal(position, partition.start), pc.less(position, partition.end)))
                columns = [batch.column(f.name).cast(f.type) if f.name in names else pa.nulls(len(batch), f.type) for f in wanted]
                if len(batch):
                    yield pa.RecordBatch.from_arrays(columns, schema=wanted)


class OrderedTable(DataSource):
    """The source ``ordered_table``. Options: ``path``, ``position`` (the column), ``maxPositionsPerTrigger`` and
    ``rowsPerTrigger`` (0 or left out: no limit)."""

    @classmethod
    def name(cls) -> str:
        return "ordered_table"

    def schema(self) -> T.StructType:
        raise ValueError("give the stream's schema with readStream.schema(...)")

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        limits = (int(self.options.get(name, 0)) for name in ("maxPositionsPerTrigger", "rowsPerTrigger"))
        return _Reader(self.options["path"], self.options["position"], *limits, schema)


def stream_in_order(spark: SparkSession, path: str, position: str, schema: T.StructType, positions: int = 0, rows: int = 0) -> DataFrame:
    """Stream the table at ``path`` in ascending ranges of its integer column ``position``; ``positions`` and ``rows``
    limit a micro-batch. Columns that a file lacks are null. Rows without a position are left out."""
    ship_package(spark)
    spark.dataSource.register(OrderedTable)
    options = {"path": path, "position": position, "maxPositionsPerTrigger": positions, "rowsPerTrigger": rows}
    return spark.readStream.format(OrderedTable.name()).schema(schema).options(**options).load()
