"""Small builders for sparse test rows: columns a case does not mention are NULL."""

from decimal import Decimal

from pyspark.sql import functions as F

from seamline.operators.shape import parse_columns


def frame(spark, spec: str, rows: list[dict]):
    """DataFrame with the declared columns; keys missing from a row are NULL."""
    cols = parse_columns(spec)
    names = [n for n, _ in cols]

    def value(v, type_name):
        if v is not None and type_name.startswith("decimal"):
            return Decimal(str(v))
        return v

    data = [tuple(value(r.get(n), t) for n, t in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} {t}" for n, t in cols))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def count(df):
    return df.agg(F.count(F.lit(1))).first()[0]
