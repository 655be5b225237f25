"""Batch jobs: each reads an input, applies operators, writes its output and returns its result.

``data_dir`` is a folder of the Parquet tables described in :mod:`tallymark.sources.tables`.
``out_dir`` is the output folder, and defaults to a new folder under the shared scratch folder.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries.
"""
