"""Publishing a relation with an exact, declared column list and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """'a string, b decimal(18,2)' -> [('a', 'string'), ('b', 'decimal(18,2)')]."""
    out, depth, cur = [], 0, ""
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    pairs = []
    for item in out:
        name, type_name = item.strip().split(None, 1)
        pairs.append((name, type_name.strip()))
    return pairs


def shape(df: DataFrame, spec: str) -> DataFrame:
    """Select exactly the declared columns, in order, cast to the declared types."""
    return df.select(*[F.col(name).cast(type_name).alias(name) for name, type_name in parse_columns(spec)])
