"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and packaging.

Nothing else in the library depends on this package.
"""
