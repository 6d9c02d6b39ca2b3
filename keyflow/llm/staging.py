"""Tables that a job writes to the shared folder between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import run_folder, ship_package


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    What was computed is then read, not computed again, also when executors are lost.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
