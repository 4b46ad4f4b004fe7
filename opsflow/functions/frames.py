"""Frame-level helpers: shaping a result to a declared column list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(38,2)"`` to ``[("a", "bigint"), ("b", "decimal(38,2)")]``."""
    out, depth, cur = [], 0, ""
    for ch in spec:
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur += ch
    out.append(cur)
    pairs = []
    for item in out:
        name, _, dtype = item.strip().partition(" ")
        pairs.append((name.strip(), dtype.strip()))
    return pairs


def shape(df: DataFrame, spec: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in parse_columns(spec)])
