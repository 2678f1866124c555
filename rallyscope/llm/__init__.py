"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface over DataFrames and a
thin ``query(spark, tables_folder)`` function that applies it to the corpus
tables.  Nothing outside this package imports it.
"""
