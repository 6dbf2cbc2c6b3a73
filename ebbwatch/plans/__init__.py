"""Batch jobs that write their results, and predefined queries over a directory of tables.

Each query takes `(spark, data_dir)`. If it runs a job, the job writes to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module holds the DuckDB SQL equivalent of its sibling module.
"""
