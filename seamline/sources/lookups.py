"""The four hand-kept lookups, read from CSV with declared types.

A value that does not fit its declared type fails the read (FAILFAST)
instead of silently becoming NULL; empty cells are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_SCHEMAS = {
    "product_types": "product_type_code string, product_type string, has_sizes boolean, sort_order int",
    "colour_codes": "colour_code string, colour_name string, sort_order int",
    "product_models": "model_code string, model_name string, collection string, launch_date date, "
                      "lifecycle_status string, discontinued_date date",
    "warehouse_attributes": "warehouse_id bigint, cluster_name string, warehouse_role string, sort_order int",
}


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup CSV (with header) typed by its declared schema."""
    return (spark.read.schema(LOOKUP_SCHEMAS[name]).option("header", "true").option("mode", "FAILFAST")
            .option("enforceSchema", "false").option("dateFormat", "yyyy-MM-dd").csv(path))


def load_lookups(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Read every lookup CSV under ``csv_root``, write the typed tables, and list their rows.

    Returns lookup, row_key (the first column as text), n_columns per row.
    """
    listed = []
    for name, schema in LOOKUP_SCHEMAS.items():
        df = read_lookup(spark, f"{csv_root.rstrip('/')}/{name}.csv", name)
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
        typed = spark.read.parquet(f"{out_root.rstrip('/')}/{name}")
        first = typed.columns[0]
        listed.append(typed.select(F.lit(name).alias("lookup"), F.col(first).cast("string").alias("row_key"),
                                   F.lit(len(typed.columns)).alias("n_columns")))
    out = listed[0]
    for df in listed[1:]:
        out = out.unionByName(df)
    return out
