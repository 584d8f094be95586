"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to
the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables. Nothing
outside this subpackage imports it.
"""
