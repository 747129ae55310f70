"""A streaming source that reads a stored event log in its own order.

The log is a Parquet file or folder whose records have a ``log_partition`` and a
``log_offset``. Each micro-batch takes the next records of every partition by
offset, wherever they lie in the files, so a log in one file still arrives in
several batches. The first batch is small, and batches grow with the offsets
reached, so a long log takes few of them. The stream's offset is the next
``log_offset`` of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEY = ["log_partition", "log_offset"]
MAX_RECORDS = 1_000_000
FIRST_RECORDS = 500
# Row groups with a wider range of partition numbers are always looked into.
PARTITIONS = 1_000
# A task reads at least so many offsets of a partition, and a batch has at most so many tasks for one partition.
TASK_OFFSETS, TASKS = 50_000, 16


class OffsetRange(InputPartition):
    """The records of one log partition from one offset up to another."""

    def __init__(self, log_partition: int, start: int, end: int):
        self.log_partition, self.start, self.end = log_partition, start, end


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class OrderedLogReader(DataSourceStreamReader):
    """Plans batches on the driver from file statistics and the offsets that come next; tasks read the records."""

    def __init__(self, path: str, position: str, max_records: int, schema: StructType):
        self.path, self.position, self.max_records, self.schema = path, position, max_records, schema
        self.groups: dict[str, list[tuple[dict, ds.Fragment]]] = {}
        self.planned: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The offsets at which the next batch ends, one call further each time.

        After a restart the stored position may lie one batch behind the
        stream's, so the first batch then reaches as far as two.
        """
        batches = 1
        if self.planned is None:
            self.planned = self._stored_position()
            batches += bool(self.planned)
        for _ in range(batches):
            self.planned = self._next_offsets(self.planned)
        return self.planned

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        ranges = []
        for p, to in end.items():
            first = start.get(p, 0)
            step = max(TASK_OFFSETS, -(-(to - first) // TASKS))
            ranges += [OffsetRange(int(p), at, min(at + step, to)) for at in range(first, to, step)]
        return ranges

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        where = ((ds.field("log_partition") == partition.log_partition) & (ds.field("log_offset") >= partition.start)
                 & (ds.field("log_offset") < partition.end))
        system, path = _file_system(self.path)
        schema = to_arrow_schema(self.schema)
        table = ds.dataset(path, filesystem=system, format="parquet").to_table(columns=schema.names, filter=where)
        yield from table.sort_by("log_offset").cast(schema).to_batches(max_chunksize=10_000)

    def commit(self, end: dict) -> None:
        system, path = _file_system(self.position)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(path) as out:
            out.write(json.dumps(end).encode())

    def _stored_position(self) -> dict[str, int]:
        system, path = _file_system(self.position)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return {}
        with system.open_input_stream(path) as stored:
            return json.loads(stored.read() or b"{}")

    def _row_groups(self) -> list[tuple[dict, ds.Fragment]]:
        """(bounds of its columns, rows) of every row group; the statistics of a file are read once."""
        system, path = _file_system(self.path)
        for file in ds.dataset(path, filesystem=system, format="parquet").get_fragments():
            if file.path not in self.groups:
                self.groups[file.path] = [(part.row_groups[0].statistics or {}, part) for part in file.split_by_row_group()]
        return [group for groups in self.groups.values() for group in groups]

    def _next_offsets(self, position: dict[str, int]) -> dict[str, int]:
        """Where each partition stands after its share of the next batch. Gaps between offsets don't matter."""
        most = min(self.max_records, max(FIRST_RECORDS, sum(position.values())))
        following: dict[int, np.ndarray] = {}

        def bounds(group: tuple, column: str) -> tuple[float, float]:
            of = group[0].get(column, {"min": -np.inf, "max": np.inf})
            return of["min"], of["max"]

        def may_add(group: tuple) -> bool:
            """Whether the rows can hold one of the next records of any partition."""
            (low, high), (first, last) = bounds(group, "log_offset"), bounds(group, "log_partition")
            if last - first >= PARTITIONS:
                return True
            return any(high >= position.get(str(p), 0) and (len(following.get(p, [])) < most or low <= following[p][-1])
                       for p in range(first, last + 1))

        for group in sorted(self._row_groups(), key=lambda group: bounds(group, "log_offset")[0]):
            if not may_add(group):
                continue
            keys = group[1].to_table(columns=KEY)
            partitions, offsets = (keys[c].to_numpy() for c in KEY)
            for p in np.unique(partitions):
                own = offsets[(partitions == p) & (offsets >= position.get(str(p), 0))]
                found = np.union1d(following.get(int(p), np.empty(0, "i8")), own)
                following[int(p)] = found[:most]
        share = max(1, most // max(1, sum(len(found) > 0 for found in following.values())))
        return position | {str(p): int(found[:share][-1]) + 1 for p, found in following.items() if len(found)}


class OrderedLog(DataSource):
    """Options: ``path``, ``position`` (a file for the committed offsets), ``max_records`` of a batch."""

    @classmethod
    def name(cls) -> str:
        return "ordered_log"

    def streamReader(self, schema: StructType) -> OrderedLogReader:
        return OrderedLogReader(self.options["path"], self.options["position"],
                                int(self.options.get("max_records", MAX_RECORDS)), schema)


def read_ordered_log(spark: SparkSession, path: str, schema: StructType, checkpoint: str, max_records: int = MAX_RECORDS):
    """A stream over the log at ``path`` in offset order per partition.

    ``checkpoint`` is that of the query that reads it: the committed offsets are
    kept there, so each partition goes on where the query stopped. Run the query with a
    processing-time trigger; an available-now trigger stops after one batch.
    """
    spark.dataSource.register(OrderedLog)
    return (spark.readStream.format("ordered_log").schema(schema).option("path", path)
            .option("position", f"{checkpoint}/log_position.json").option("max_records", str(max_records)).load())
