"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with the
operator's own parameters, and a thin query that applies it to a folder of tables.
"""
