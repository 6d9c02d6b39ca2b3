"""Loading the job inputs, as batch tables or as streams.

A table named ``name`` is stored as Parquet at ``{root}/{name}.parquet`` (a file or a folder of
part files). Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, *,
                 max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """Streaming read of one table.

    The table's own path is streamed, whether it is one file or a folder of part files; pass
    ``folder`` to stream another folder of the same schema. With ``max_files_per_trigger`` the
    files arrive in several micro-batches, oldest first.
    """
    path = folder or table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream over the path of a single file can't stop at the end of its input; a pattern can.
    return reader.parquet(path if folder else f"{path}*")
