"""Built-in analyses over a folder of Parquet tables, each a function of (spark, folder).

Where a result can be expressed in SQL, a DuckDB reference query is defined next to the function,
and the tests compare the two. Analyses that write files take an ``output`` folder; without one
they write to a new folder under ``spark.checkpoint.dir``.
"""
