"""Operators that prepare text corpora for training language models: filters, deduplication, token work, archives.

Every operator takes DataFrames and column names, reads only the columns it names, and returns a new
DataFrame, so extra columns of the input never clash with its own.  ``jobs`` applies each one to the tables
of a folder.
"""
