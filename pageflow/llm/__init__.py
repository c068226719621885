"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a query over a
folder of tables. Nothing else in the library imports this package.
"""
