"""Operators that clean, filter and arrange text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
tables.  Nothing outside this subpackage imports it.
"""
