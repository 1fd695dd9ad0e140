"""Predefined jobs and reports over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.
To customise paths, dates or thresholds, call the underlying functions directly. ``sql/`` contains
plain SQL equivalents of the exact queries, and the tests compare the two.
"""
