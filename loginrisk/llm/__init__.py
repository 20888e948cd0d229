"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables of a data folder. Operators name the columns they use, ignore all
others and return only the id column and their own, so extra columns never
clash. A null text counts as an empty one unless a module says otherwise.
"""
