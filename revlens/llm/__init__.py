"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function with its own
parameters, and one job ``job(spark, data_dir) -> DataFrame`` that applies it to a
whole table.  Nothing outside this subpackage imports it.
"""
