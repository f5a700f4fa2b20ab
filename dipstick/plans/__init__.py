"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries. The tests compare
job output against those reference queries.
"""
