"""Ready-made jobs over a folder of line tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``corpus_lines``, ``corpus_listing``, ``edge_lines``,
``tree_lines`` and ``station_lines``, and returns a lazy DataFrame. Constants
ending in ``_SQL`` state the same results in DuckDB SQL over those tables and
serve as independent checks.
"""
