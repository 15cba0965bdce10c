"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
