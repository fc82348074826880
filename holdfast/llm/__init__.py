"""Operators that turn a raw corpus into training data: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package.
"""
