"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns its main result.

Jobs that also write tables take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
