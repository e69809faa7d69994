"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and one job over a
folder of tables. Nothing outside this package depends on it.
"""
