"""Operators on DataFrames and stores, independent of any particular dataset."""
