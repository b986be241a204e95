"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
`jobs` runs them over a folder of Parquet tables.  Nothing else in the library
imports this subpackage.
"""
