"""A target kept as a log of micro-batches in a shared folder, each of which appears at once and whole.

The rows of a batch are written to a folder of their own, which no reader looks at. An empty file in
``_committed``, whose name holds the batch's number and that folder's, then makes them visible: creating it
is a single step on every file system, object stores included. A batch that is run again after a
failure finds either its file, and is done, or none, and then writes a new folder; what readers
see is never taken away or rewritten.

The current state of a keyed target is the newest row per key across batches; readers compute it with one grouped
``max_by``, which Spark spreads over the cluster like any aggregate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """Append-only log of micro-batch outputs under ``folder``.

    ``schema`` (DDL text) is what an empty log reads as, when no batch has been written yet.
    """

    def __init__(self, folder: str, schema: str | None = None):
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _committed(self, spark: SparkSession):
        """Spark's file system for the log, and the folder of the files that make batches visible."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/_committed")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

    def batches(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each visible batch, by the batch's number."""
        files, path = self._committed(spark)
        names = sorted((status.getPath().getName() for status in files.listStatus(path)), reverse=True) if files.exists(path) else []
        found = (name.split(".") for name in names)
        return {int(number): f"{self.folder}/batch_id={int(number)}/attempt={attempt}" for number, attempt in found}

    def save(self, batch: DataFrame, folder: str) -> None:
        batch.write.parquet(folder)

    def load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch, unless an earlier run of it is visible already."""
        spark = batch.sparkSession
        if int(batch_id) in self.batches(spark):
            return
        attempt = f"a{uuid.uuid4().hex}"
        self.save(batch, f"{self.folder}/batch_id={int(batch_id)}/attempt={attempt}")
        files, path = self._committed(spark)
        files.create(spark._jvm.org.apache.hadoop.fs.Path(path, f"{int(batch_id):012d}.{attempt}")).close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read(self, spark: SparkSession, batch_ids: list[int] | None = None) -> DataFrame:
        """All visible rows with their ``batch_id``, or those of ``batch_ids``, which must all be there."""
        folders = self.batches(spark)
        wanted = sorted(folders) if batch_ids is None else batch_ids
        missing = [number for number in wanted if number not in folders]
        if missing:
            raise FileNotFoundError(f"{self.folder} has no batch {missing[0]}")
        if not wanted:
            if self.schema is None:
                raise ValueError(f"{self.folder} has no batches and no schema is given")
            return spark.createDataFrame([], f"{self.schema}, batch_id int")
        return self.load(spark.read.option("basePath", self.folder), [folders[number] for number in wanted]).drop("attempt")

    def latest(self, spark: SparkSession, key: list[str], order: str = "batch_id") -> DataFrame:
        """The newest row per key (by ``order``, then batch id)."""
        rows = self.read(spark)
        value_cols = [c for c in rows.columns if c not in key and c != "batch_id"]
        newest = F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                          F.struct(F.col(order), F.col("batch_id")))
        return (rows.groupBy(*key).agg(newest.alias("__v"))
                .select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]))
