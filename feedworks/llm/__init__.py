"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames, and the query
that applies it to the corpus tables with production settings.
"""
