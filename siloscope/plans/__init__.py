"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. Use
:mod:`siloscope.jobs` or the CLI to set the output directory and other options.
"""
