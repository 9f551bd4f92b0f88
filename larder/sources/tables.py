"""Reading the input tables of a folder.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Turn NaN into NULL in floating columns, since Spark aggregates do not skip NaN."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    targets = [c for c in (cols or floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) for c in targets})


def require_columns(df: DataFrame, cols, what: str) -> None:
    """Fail early when an input lacks a column a job needs."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
