"""Preparation of text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and the
query that applies it to a whole table of a data folder.
"""
