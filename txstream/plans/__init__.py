"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the landed tables as ``<name>.parquet``.
"""
