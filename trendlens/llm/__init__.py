"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents (an id column and a text column) and return DataFrames.
Reports hold the id and the operator's own columns only, so extra input columns never clash;
operators that return documents keep every input column. A null text counts as an empty one.
"""
