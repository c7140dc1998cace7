"""Operators that prepare large text corpora for training language models.

Each module holds one operator over a DataFrame of documents.  Nothing else in
the package imports this subpackage.
"""
