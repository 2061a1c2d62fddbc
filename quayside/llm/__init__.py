"""Operators that prepare training data for language models.

Nothing else in the library depends on this package. The operators take and return DataFrames, and
:mod:`quayside.llm.jobs` applies each of them to a directory of tables.
"""
