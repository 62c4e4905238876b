"""Prepare training data from a text corpus: filtering, deduplication, sanitising, packing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that report on
documents ignore all other columns. Operators that filter or rewrite documents pass the other columns
through unchanged, regardless of their names. Nothing else in the library depends on this package.
"""
