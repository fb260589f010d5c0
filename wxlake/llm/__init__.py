"""Operators for text corpora: tokens, near copies, leaks, repeated lines, vectors, personal data, language, toxicity.

Every operator takes a DataFrame with an id and a text (or vector) column and
returns a DataFrame; ``run_*`` functions apply one to the stored tables.
"""
