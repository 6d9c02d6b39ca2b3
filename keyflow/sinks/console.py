"""Printing rows with a label, the way the jobs report their input and results.

Printing is a driver-side action, so tables print a bounded number of rows; streams print the
first rows of each micro-batch through Spark's console sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.render import labelled


def print_table(df: DataFrame, label: str, value: Column, rows: int = 20) -> None:
    """Print the first ``rows`` rows as ``label> value``: a sample to look at."""
    df.select(labelled(label, value).alias("printed")).show(rows, truncate=False)


def print_stream(stream: DataFrame, label: str, value: Column, checkpoint: str,
                 trigger: dict | None = None, rows: int = 20) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch as ``label> value``: a sample to look at."""
    writer = (stream.select(labelled(label, value).alias("printed")).writeStream
              .format("console").option("truncate", "false").option("numRows", str(rows))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
