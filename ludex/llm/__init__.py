"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and a
job that applies it to a folder of tables.  Nothing outside this package imports it.
"""
