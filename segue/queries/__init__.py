"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

Queries that wrap a write job run it against a scratch folder and read back the output. For queries
with exact results, a sibling ``*_sql`` module provides the reference SQL used by the tests.
"""
