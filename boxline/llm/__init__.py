"""Operators that prepare text, page and embedding tables for model training.

Each module holds one operator as a function from DataFrames to DataFrames;
``queries`` applies them to the tables ``documents``, ``pages`` and
``embeddings`` of a folder.  Nothing else in the library imports this package.
"""
