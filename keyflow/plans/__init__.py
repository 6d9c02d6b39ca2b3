"""Jobs over the input tables: each takes ``(spark, root)`` and returns its result DataFrame.

``root`` is the folder holding the tables as ``{name}.parquet``. Jobs whose result only exists in
an external store or a stream sink run to completion and return what they wrote.
"""
