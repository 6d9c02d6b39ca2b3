"""Files below a folder on any file system that executors share."""

from __future__ import annotations

from pyarrow.fs import FileSystem, LocalFileSystem


def open_folder(address: str) -> tuple[FileSystem, str]:
    """The file system of an address such as ``hdfs://host/logs``, ``file:/logs`` or ``/logs``, and the path on it."""
    if "://" in address:
        return FileSystem.from_uri(address)
    return LocalFileSystem(), address.removeprefix("file:")
