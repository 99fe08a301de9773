"""Operators that prepare text corpora for training language models.

Each module is one operator on DataFrames; ``queries`` applies them to the
tables ``documents`` and ``benchmark`` with the parameters used in production.
"""
