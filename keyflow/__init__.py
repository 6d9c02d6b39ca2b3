"""keyflow: keyed analytics on tables and streams, built on Spark SQL and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with ``DataFrame.transform``.
Order-dependent operators take the column(s) that give arrival order, because a DataFrame has none.
"""

__all__ = ["session", "functions", "operators", "sources", "sinks", "streaming", "plans"]
