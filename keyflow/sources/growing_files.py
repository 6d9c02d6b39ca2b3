"""Lines of text files that grow, as a stream that takes in each line once.

Spark's own file source reads a file once and misses what is appended later. This source keeps the number of
bytes read of each file as the stream's offset, so a checkpointed query goes on where it ended. It reads up to
the last line feed of each file; an unfinished line waits for its end.

Register once per session with ``spark.dataSource.register(GrowingLinesSource)`` and read with
``spark.readStream.format("growing_lines").option("path", folder)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from keyflow.sources.files import open_folder

TASKS = 64  # for a batch of small files
_SCHEMA = pa.schema([("path", pa.string()), ("start_byte", pa.int64()), ("line", pa.string())])


class Block(NamedTuple):
    """The lines of a file that start from byte ``first`` on and before ``last``; ``end`` is the end of a line."""

    path: str
    first: int
    last: int
    end: int
    after_line: bool


class Blocks(InputPartition):
    """Blocks that a task reads one after the other."""

    def __init__(self, blocks: list[Block]):
        super().__init__(blocks)
        self.blocks = blocks


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.block = int(options.get("blockBytes", str(64 << 20)))
        self.chunk = int(options.get("chunkBytes", str(4 << 20)))
        self.seen: dict[str, tuple[int, int]] = {}  # size of each file, and where its last whole line ended

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Bytes of whole lines in each file by its path in the folder. A file that did not grow isn't opened."""
        from pyarrow.fs import FileSelector, FileType
        files, top = open_folder(self.folder)
        for info in files.get_file_info(FileSelector(top, recursive=True, allow_not_found=True)):
            path = info.path[len(top):].lstrip("/")
            hidden = any(part[:1] in "._" for part in path.split("/"))
            size, end = self.seen.get(path, (0, 0))
            if info.type == FileType.File and not hidden and info.size > size:
                self.seen[path] = (info.size, self._last_line_end(files, info.path, size, info.size, end))
        return {path: end for path, (_, end) in sorted(self.seen.items()) if end}

    def _last_line_end(self, files, path: str, known: int, size: int, end: int) -> int:
        with files.open_input_file(path) as file:
            while size > known:
                start = max(known, size - self.chunk)
                found = file.read_at(size - start, start).rfind(b"\n")
                if found >= 0:
                    return start + found + 1
                size = start
        return end

    def partitions(self, start: dict, end: dict) -> list[Blocks]:
        """Small files share tasks, as each task has a cost of its own, on Spark's driver too."""
        blocks = [Block(path, at, min(at + self.block, last), last, at == start.get(path, 0))
                  for path, last in end.items() for at in range(start.get(path, 0), last, self.block)]
        share = min(self.block, sum(block.last - block.first for block in blocks) // TASKS + 1)
        parts, room = [], 0
        for block in blocks:
            if room <= 0:
                parts.append([])
                room = share
            parts[-1].append(block)
            room -= block.last - block.first
        return [Blocks(part) for part in parts]

    def read(self, partition: Blocks) -> Iterator[pa.RecordBatch]:
        files, top = open_folder(self.folder)
        for block in partition.blocks:
            yield from self._lines(files, top, block)

    def _lines(self, files, top: str, block: Block) -> Iterator[pa.RecordBatch]:
        with files.open_input_file(f"{top}/{block.path}") as file:
            at, rest = block.first, b""
            if not block.after_line:  # the block before reads on to the end of its last line
                at -= 1
                while True:
                    data = file.read_at(min(self.chunk, block.end - at), at)
                    found = data.find(b"\n")
                    if found >= 0 or not data:
                        at += found + 1 if data else 0
                        break
                    at += len(data)
            start = at
            while at < block.end and start < block.last:
                data = file.read_at(min(self.chunk, block.end - at), at)
                at += len(data)
                *lines, rest = (rest + data).split(b"\n")
                starts = []
                for line in lines:
                    starts.append(start)
                    start += len(line) + 1
                own = sum(first < block.last for first in starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.path] * own, pa.string()), pa.array(starts[:own], pa.int64()),
                     pa.array([line.decode("utf-8", "replace") for line in lines[:own]], pa.string())], schema=_SCHEMA)

    def commit(self, end: dict) -> None:
        pass

    def stop(self) -> None:
        pass


class GrowingLinesSource(DataSource):
    """Lines ``path, start_byte, line`` of all text files below a folder (options: path, blockBytes, chunkBytes).

    Files only grow; those whose names, or whose folders' names, start with ``_`` or ``.`` are left out. Invalid
    UTF-8 becomes U+FFFD.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "path string, start_byte bigint, line string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Reader(self.options)
