"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`churnkit.llm.jobs` applies
them to the corpus tables.  Nothing else in the library imports this package.
"""
