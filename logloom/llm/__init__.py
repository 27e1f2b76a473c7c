"""Operators for preparing training data for language models.

Each module holds one operator over plain tables (documents, pages,
embeddings); ``queries`` applies them to a folder of tables. Nothing outside
this package depends on it.
"""
