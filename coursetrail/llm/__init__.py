"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to the tables of a corpus folder.  Nothing else in the package imports
this subpackage.
"""
