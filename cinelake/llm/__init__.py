"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames, and a job function
``(spark, folder)`` that applies it with its production settings to the tables
of a corpus folder: ``documents``, ``pages`` and ``benchmark``.
"""
