"""Built-in queries over a directory of Parquet tables; see ``termfit.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL are paired with
a DuckDB reference query, and the tests compare their results.
"""
