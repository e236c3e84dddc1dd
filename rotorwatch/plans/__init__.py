"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; `schema.INPUT_TABLES` lists the
input tables. Queries that write tables run the same jobs as the CLI, in a new warehouse under
`spark.checkpoint.dir`. The `sql` directory contains equivalent reference queries in plain SQL.
"""
