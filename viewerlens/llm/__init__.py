"""Corpus operators for preparing language-model training data.

Each module holds one operator with a DataFrame interface and, at its end, a
``*_query(spark, base_dir)`` function that applies it to a whole table with
production parameters. Nothing else in the library imports this package.
"""
