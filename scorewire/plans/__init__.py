"""Batch jobs.

Each job's entry point takes `(spark, data_dir)` and runs on an archive directory. It delegates to
the DataFrame transformation defined above it, which accepts the same columns from any source. The
`.sql` file named after the job is an independent reference implementation in DuckDB SQL.
"""
