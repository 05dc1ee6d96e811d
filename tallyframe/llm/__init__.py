"""Operators for preparing language-model training data.

Each module holds one operator on documents or embeddings; ``queries`` applies
them with production parameters to whole tables. Nothing else in the library
imports this package.
"""
