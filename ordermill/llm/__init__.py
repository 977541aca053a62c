"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames, and a
``*_from_tables(spark, folder)`` job that applies it to the tables stored in
a folder.  Nothing outside this package depends on it.
"""
