"""A caller-defined source on Spark's Python Data Source API, readable in batch and as a stream.

``ParquetSlicesSource`` reads Parquet files in slices of row groups: each slice is one input
partition, so reading runs in parallel on the executors, and a stream advances slice by slice and
stops cleanly when its query is stopped. It serves as the pattern for sources of one's own: the
driver only plans slices (file metadata), and the rows never pass through it.

Register once per session with ``spark.dataSource.register(ParquetSlicesSource)`` and read with
``spark.read.format("parquet_slices").option("path", ...)`` or ``spark.readStream...``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.types import StructType

from keyflow.sources.files import open_folder


class Slice(InputPartition):
    def __init__(self, path: str, row_groups: list[int]):
        super().__init__((path, row_groups))
        self.path = path
        self.row_groups = row_groups


def _files(path: str) -> list[str]:
    """The files by age: a stream's offsets count slices, so new files have to come last."""
    from pyarrow.fs import FileSelector, FileType
    files, top = open_folder(path)
    if files.get_file_info(top).type != FileType.Directory:
        return [top]
    found = [info for info in files.get_file_info(FileSelector(top)) if info.base_name.endswith(".parquet")]
    return [info.path for info in sorted(found, key=lambda info: (info.mtime_ns, info.path))]


def _open(path: str, file: str):
    """A file on the file system of the source's ``path``."""
    import pyarrow.parquet as pq
    return pq.ParquetFile(file, filesystem=open_folder(path)[0])


def _plan(path: str, groups_per_slice: int) -> list[Slice]:
    slices = []
    for f in _files(path):
        n = _open(path, f).metadata.num_row_groups
        for start in range(0, n, groups_per_slice):
            slices.append(Slice(f, list(range(start, min(n, start + groups_per_slice)))))
    return slices


def _read(path: str, part: Slice, schema: StructType) -> Iterator:
    """The rows of a slice, in the types that the reader promised (files may hold others)."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    wanted = to_arrow_schema(schema)
    for batch in _open(path, part.path).iter_batches(row_groups=part.row_groups, columns=schema.fieldNames()):
        yield from pa.Table.from_batches([batch]).select(schema.fieldNames()).cast(wanted, safe=False).to_batches()


class _BatchReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.groups = int(options.get("rowGroupsPerSlice", "1"))

    def partitions(self):
        return _plan(self.path, self.groups)

    def read(self, partition: Slice):
        yield from _read(self.path, partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    """Offsets count slices; each micro-batch reads all new ones."""

    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.groups = int(options.get("rowGroupsPerSlice", "1"))
        self.stopped = False

    def initialOffset(self) -> dict:
        return {"slice": 0}

    def latestOffset(self) -> dict:
        return {"slice": len(_plan(self.path, self.groups))}

    def partitions(self, start: dict, end: dict):
        return _plan(self.path, self.groups)[start["slice"]:end["slice"]]

    def read(self, partition: Slice):
        yield from _read(self.path, partition, self.schema)

    def commit(self, end: dict) -> None:
        pass

    def stop(self) -> None:
        self.stopped = True


class ParquetSlicesSource(DataSource):
    """Parquet files read slice by slice (options: path, rowGroupsPerSlice)."""

    @classmethod
    def name(cls) -> str:
        return "parquet_slices"

    def schema(self):
        from pyspark.sql.pandas.types import from_arrow_schema
        path = self.options["path"]
        return from_arrow_schema(_open(path, _files(path)[0]).schema_arrow)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(schema, self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(schema, self.options)
