"""Batch jobs: each reads its inputs, composes operators and writes its outputs.

Jobs read their tables from ``data_dir`` as ``<name>.parquet``. Jobs that write output also take
``output_dir``, which defaults to a new directory in the cluster's shared storage.
The ``*_sql`` modules reimplement the jobs in DuckDB SQL to verify their results independently.
"""
