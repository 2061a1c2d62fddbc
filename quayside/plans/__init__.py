"""Predefined jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``, which
defaults to a new directory under the session's shared checkpoint directory. The ``*_sql`` modules compute the same
results in plain DuckDB SQL, as executable specifications for the tests.
"""
