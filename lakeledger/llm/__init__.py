"""Preparing text and vectors of a document corpus for training language models.

Every module holds one operator from DataFrames to DataFrames; ``jobs`` applies them to the stored
tables ``documents`` and ``embeddings``. Nothing else in the library depends on this subpackage.
"""
