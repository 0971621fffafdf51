"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames (or
files on shared storage) that spreads its work over the cluster. The functions
in :mod:`tenantkit.llm.jobs` run the operators over a folder of tables.
"""
