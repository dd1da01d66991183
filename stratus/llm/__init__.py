"""Preparing text, web pages and vectors for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing else in the library imports this package.
"""
