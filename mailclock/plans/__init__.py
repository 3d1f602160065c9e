"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with DuckDB SQL reference
queries, written independently of the Spark code. The tests compare the two results.
"""
