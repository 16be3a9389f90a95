"""Analyses implemented as DataFrame transformations.

Each module ends with its ``query_*`` functions, which take a SparkSession and a directory of input
tables. ``sql/`` contains equivalent plain SQL queries that the tests use as a reference.
"""
