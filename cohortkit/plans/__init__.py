"""The registry's batch jobs, composed from the operators.

Each job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its result. Each
job module has a matching ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
