"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads only ``doc_id`` and ``text``, treats null text as
empty, ignores all other columns regardless of name, and returns no rows for empty input.
"""
