"""Entry points that expose each job as a ``(spark, data_dir)`` function over a directory of input tables.

Each query writes to its own scratch directory, so it never touches deployed tables.
Each module's companion ``<module>_sql`` defines the expected results in DuckDB SQL.
"""
