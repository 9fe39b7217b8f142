"""Operators for preparing text corpora: deduplication, filtering, tokenizing, search.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of corpus tables (``documents``, ``labels``, ``pages``,
``benchmark``, ``embeddings``).
"""
