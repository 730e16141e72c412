"""Prepare a text corpus for training language models.

The operators take DataFrames. Documents are rows with an integer ``doc_id`` and a string ``text``;
all other columns pass through unchanged, regardless of name. Null text is treated as empty, and empty
input produces empty output. :mod:`spendlens.llm.queries` runs each operator on a directory of tables.

Nothing else in the library depends on this package.
"""
