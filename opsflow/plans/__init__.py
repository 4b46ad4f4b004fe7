"""Jobs: each reads its tables from a folder, applies operators and returns (and where asked, writes) a result.

Every job function takes ``(spark, base_dir)`` where ``base_dir`` holds one ``<table>.parquet`` per table.
DuckDB SQL beside a job states the same result for an independent engine.
"""
