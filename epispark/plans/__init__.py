"""Jobs: each function takes ``(spark, tables_dir)`` plus keyword parameters.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``.
The jobs read only the tables they need and return a lazy DataFrame; jobs
whose purpose includes storing a result write it before returning a reader
over what they wrote.
"""
