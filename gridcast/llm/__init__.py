"""Operators for preparing language-model training data with Spark.

Each module holds one operator with a general interface over DataFrames, and
the job that applies it to the tables of a folder. Nothing outside this
subpackage imports it.
"""
