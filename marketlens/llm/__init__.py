"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and a thin job of the form
``job(spark, data_dir)`` over a folder of input tables. Nothing outside this package uses it.
"""
