"""Batch jobs, with one package per domain.

Each package's modules operate on DataFrames and paths. Its ``queries`` module binds them to a data
directory as functions of ``(spark, data_dir)``, and its ``sql`` directory holds the DuckDB
reference queries that the tests compare their results against.
"""
