"""Operators that turn a text corpus into training data for language models.

They filter, deduplicate, mix, tokenize, pack and shard document tables. ``jobs`` runs each
operator on a data directory. Nothing else in the library depends on this package.
"""
