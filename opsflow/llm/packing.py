"""Carry a table's other columns through an Arrow function without any clash of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, text: str, **added: str) -> DataFrame:
    """``_row`` (all columns but the text), ``_text``, and the added columns from SQL expressions."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]
    return docs.select(F.struct(F.lit(True).alias("c"), *rest).alias("_row"), F.col(f"`{text}`").cast("string").alias("_text"),
                       *[F.expr(e).alias(c) for c, e in added.items()])


def unpack(rows: DataFrame, docs: DataFrame, text: str, added: list[str]) -> DataFrame:
    """The columns of ``docs`` again, in their order, then the added ones, which replace any of the same name."""
    return rows.select(*[(F.col("_text") if c == text else F.col(f"_row.c{i}")).alias(c)
                         for i, c in enumerate(docs.columns) if c not in added], *added)
