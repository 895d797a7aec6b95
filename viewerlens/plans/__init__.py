"""The scoring jobs and reports, composed from the operators.

Each job has a DataFrame-level function taking ``SourceTables`` and
``ScoringSettings``, and a ``*_query(spark, base_dir)`` runner that reads the
Parquet inputs from ``base_dir`` and applies the default settings.
"""
