"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, below it, the report that
applies it to the tables of a folder.
"""
