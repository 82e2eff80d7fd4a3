"""Predefined queries over an input directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist tables write them under ``output_dir``, defaulting to a new directory under
``spark.checkpoint.dir``, and return the data read back from there. Where a result can be expressed in
plain SQL, a constant next to the query holds the equivalent DuckDB SQL, over views named after the
input tables. The tests compare each query with its reference SQL.
"""
