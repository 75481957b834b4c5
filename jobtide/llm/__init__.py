"""Operators that prepare documents, web pages and embeddings as language-model training data.

Each module implements all or part of an operator and accepts any DataFrame with the required
columns. ``queries`` applies the operators to a directory of tables. Nothing else in the library
depends on this package.
"""
