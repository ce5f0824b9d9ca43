"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. The
monitoring code does not depend on this package.
"""
