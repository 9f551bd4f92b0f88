"""Point-of-sale lines: conforming raw text columns into typed sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import require_columns

POS_REQUIRED = ["timestamp", "item_name", "item_category", "quantity", "price_per_item"]

POS_COLUMNS = [
    "line_id",
    "timestamp",
    "item_name",
    "item_category",
    "quantity",
    "price_per_item",
    "customer_id",
    "total_price",
    "received_at",
]

# a plain decimal number: optional sign, digits with an optional fraction, optional exponent
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(text.cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncated_int(text: Column) -> Column:
    """The trimmed text read as a number and truncated toward zero; anything else,
    and a number too large for an integer, gives 0."""
    return F.coalesce(parse_decimal(text).try_cast("int"), F.lit(0))


def conform_headers(df: DataFrame, canonical) -> DataFrame:
    """Trim header names and rename case-insensitive matches to their canonical spelling."""
    wanted = {c.lower(): c for c in canonical}
    renames = {}
    for c in df.columns:
        key = c.strip().lower()
        if key in wanted and c != wanted[key] and wanted[key] not in df.columns:
            renames[c] = wanted[key]
    return df.withColumnsRenamed(renames) if renames else df


def valid_price(df: DataFrame) -> Column:
    return parse_decimal(F.col("price_per_item")).isNotNull()


def pos_ingest(raw: DataFrame) -> DataFrame:
    """Typed sale lines: integer quantity, numeric price; lines with an unusable price dropped.

    Quantities that are not numbers become 0 and fractions truncate toward zero. Every
    other column passes through unchanged, repeated lines included.
    """
    df = conform_headers(raw, POS_COLUMNS)
    require_columns(df, POS_REQUIRED, "sale lines")
    price = parse_decimal(F.col("price_per_item"))
    conformed = df.withColumns(
        {
            "quantity": truncated_int(F.col("quantity")),
            "price_per_item": price,
            "timestamp": F.col("timestamp").cast("timestamp_ntz"),
        }
    ).where(F.col("price_per_item").isNotNull())
    cols = [c for c in POS_COLUMNS if c in conformed.columns]
    return conformed.select(*cols)


def single_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once: of rows that share one, the smallest by its other columns."""
    rest = [c for c in lines.columns if c != "line_id"]
    return lines.groupBy("line_id").agg(F.min(F.struct(*rest)).alias("_line")).select("line_id", "_line.*").select(*lines.columns)
