"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function of DataFrames with its own options
and full results, and below it the report that applies it to a folder of
tables.
"""
