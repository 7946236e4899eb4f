"""Operators that prepare text collections for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the tables of a data folder.
"""
