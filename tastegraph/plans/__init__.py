"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files, tables or models also take
``out_dir``, which defaults to a new directory under the checkpoint directory.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
