"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
one query function ``(spark, folder) -> DataFrame`` that applies it to a whole
landed table.
"""
