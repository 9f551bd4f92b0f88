"""Which purchases returned goods came from, what they are worth and how long they were kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.places import strip_ws
from larder.operators.customers import whole_days


def match_returns(lines: DataFrame) -> DataFrame:
    """Takes each return from the customer's latest earlier purchases of the item that still have units.

    ``lines`` are conformed sale lines, each once; a quantity below 0 is a return. A customer's units of
    an item are a pile: purchases lay units on top, returns lift them off. A unit's height in the pile
    therefore tells its purchase, the last line before to reach that height. Heights come from running
    sums within months and over the months' totals, so a long history isn't one task's work. Only
    customers and items with returns are unfolded to units. Returned units that were never bought give a
    row without a purchase.
    """
    item = F.lower(strip_ws(F.col("item_name")))
    moves = lines.select("line_id", "customer_id", item.alias("item"), "timestamp", F.col("quantity").cast("long").alias("q"), "price_per_item")
    moves = moves.where("customer_id is not null and item <> '' and q <> 0")
    pile = ["customer_id", "item"]
    moves = moves.join(moves.where("q < 0").select(*pile).distinct(), pile, "left_semi").withColumn("month", F.trunc("timestamp", "month"))

    inside = Window.partitionBy(*pile, "month").orderBy("timestamp", "line_id")
    moves = moves.withColumn("_sum", F.sum("q").over(inside))
    moves = moves.withColumn("_low", F.min("_sum").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    earlier = Window.partitionBy(*pile).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = moves.groupBy(*pile, "month").agg(F.sum("q").alias("_total"), F.min("_sum").alias("_lowest"))
    months = months.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    months = months.withColumn("_before", F.min(F.col("_start") + F.col("_lowest")).over(earlier)).drop("_total", "_lowest")
    # returns of what was never bought don't dig below the ground
    ground = F.least(F.lit(0), F.col("_before"), F.col("_start") + F.col("_low"))
    moves = moves.join(months, [*pile, "month"]).withColumn("height", F.col("_start") + F.col("_sum") - F.col("q") - ground)

    top = F.col("height") + F.greatest("q", F.lit(0))
    bottom = F.greatest(F.col("height") + F.least("q", F.lit(0)), F.lit(0))
    units = moves.where(top > bottom).withColumn("unit", F.explode(F.sequence(bottom + 1, top)))
    last = Window.partitionBy(*pile, "unit").orderBy("timestamp", "line_id")
    source = F.lag(F.struct("line_id", "timestamp", "price_per_item")).over(last)
    taken = (
        units.withColumn("source", source)
        .where("q < 0")
        .groupBy(F.col("line_id").alias("return_line_id"), *pile, "timestamp", "source")
        .agg(F.count("*").alias("units"))
        .select(
            "return_line_id",
            *pile,
            F.col("source.line_id").alias("purchase_line_id"),
            "units",
            (F.col("units") * F.col("source.price_per_item")).alias("credit"),
            whole_days(F.col("source.timestamp"), F.col("timestamp")).cast("int").alias("days_kept"),
        )
    )
    unknown = moves.where(F.col("height") + F.col("q") < 0).select(
        F.col("line_id").alias("return_line_id"),
        *pile,
        F.lit(None).cast("long").alias("purchase_line_id"),
        (-F.col("q") - F.col("height")).alias("units"),
        F.lit(None).cast("double").alias("credit"),
        F.lit(None).cast("int").alias("days_kept"),
    )
    return taken.unionByName(unknown)
