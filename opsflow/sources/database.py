"""Database tables through Spark's JDBC source: filtered reads, id-range parallel reads, appends by column name.

The filter is handed to the database in the query, and an initial load is split into half-open id ranges that
Spark reads in parallel (one task per range). JDBC partition bounds alone do not filter rows, so ranges are
given as explicit predicates, one task each; choose the step for the number of tasks a load should have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(key: str, lo: int, hi: int, step: int) -> list[str]:
    """Half-open ranges ``lo <= key < lo + step`` ... covering ``[lo, hi)``, each ``step`` wide but the last."""
    out = []
    start = lo
    while start < hi:
        end = min(start + step, hi)
        out.append(f"{key} >= {start} AND {key} < {end}")
        start = end
    return out


def read_table(spark: SparkSession, url: str, table: str, predicate: str | None = None,
               properties: dict | None = None) -> DataFrame:
    """One database table (or query), with ``predicate`` evaluated by the database."""
    source = table if predicate is None else f"(SELECT * FROM {table} WHERE {predicate}) AS filtered"
    return spark.read.jdbc(url, source, properties=properties or {})


def read_key_ranges(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, step: int,
                    properties: dict | None = None) -> DataFrame:
    """An initial load split into id ranges, read in parallel."""
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, lo, hi, step), properties=properties or {})


def append_table(df: DataFrame, url: str, table: str, columns: list[str], properties: dict | None = None,
                 batch_size: int = 10_000) -> None:
    """Bulk insert into the named columns of an existing table."""
    props = dict(properties or {}, batchsize=str(batch_size))
    df.select(*columns).write.mode("append").jdbc(url, table, properties=props)
