"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

A query builds its dependencies (a clean folder, a warehouse, a model) under the session's shared
folder and returns its result. Use the jobs in :mod:`kerbside.plans` and :mod:`kerbside.streaming`
to build those artifacts only once and store them at paths you choose.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the DuckDB
equivalent. It documents the result and lets the tests verify it against a second engine.
"""
