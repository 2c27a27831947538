"""Predefined jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also accept `out_dir`. If it is omitted, they write to a new directory under
`spark.checkpoint.dir`.
"""
