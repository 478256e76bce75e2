"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains the tables defined in ``sources.tables``,
and returns a DataFrame. Queries that write data also take ``output``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use
as a reference implementation.
"""
