"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables ``documents`` and ``embeddings`` of a folder.
"""
