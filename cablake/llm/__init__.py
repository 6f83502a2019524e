"""Spark jobs that turn a crawled corpus into language-model training data.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to the landed tables ``documents``, ``embeddings``, ``pages`` and
``benchmark``. Nothing outside this subpackage imports it.
"""
