"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
Output columns overwrite input columns of the same name, and unrelated input columns never affect
them. Nothing else in the library imports this package.
"""
