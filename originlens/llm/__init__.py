"""Preparation of text for language-model training.

Each module holds one operation over DataFrames of documents, pages,
conversations or vectors; ``queries`` applies them to stored tables.
"""
