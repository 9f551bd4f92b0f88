"""Customer value: RFM metrics, scores and segments.

Transactions are sale lines with a customer id. Everything is one pass of grouped
aggregates plus table-wide scalars (the as-of time, quintile edges) that are one-row
DataFrames cross-joined by broadcast, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.places import strip_ws
from larder.functions.ranking import exact_quantiles, quantile_bin, rank_bin, running_totals
from larder.session import broadcast_if_small, stored

# RFM segment names by recency score (rows) and frequency score (columns 1-5),
# spelled as the segment vocabulary defines them.
SEGMENT_TABLE = {
    1: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
    2: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
    3: ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
    4: ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
    5: ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
}


def customer_transactions(lines: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Sale lines that belong to a known customer; repeated lines count as given."""
    return lines.where(F.col(customer_col).isNotNull())


def as_of_time(tx: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """One-row table: the latest transaction time plus one day."""
    return tx.agg((F.max(ts_col) + F.expr("INTERVAL 1 DAY")).alias("_as_of"))


def whole_days(start: str | F.Column, end: str | F.Column) -> F.Column:
    """Elapsed time from start to end floored to whole 24-hour days (not a date difference)."""
    return F.timestamp_diff("DAY", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def rfm_metrics(
    tx: DataFrame,
    customer_col: str = "customer_id",
    ts_col: str = "timestamp",
    amount_col: str = "total_price",
) -> DataFrame:
    """Recency (whole days to the as-of time), frequency (rows) and monetary (sum) per customer."""
    per_customer = tx.groupBy(customer_col).agg(
        F.max(ts_col).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(amount_col), F.lit(0.0)).cast("double").alias("monetary"),
    )
    return per_customer.crossJoin(F.broadcast(as_of_time(tx, ts_col))).select(
        F.col(customer_col).alias("customer_id"),
        whole_days("_last", "_as_of").cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.col("monetary"),
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores: recency 5..1 and monetary 1..5 by value edges, frequency by rank bins."""
    probs = {"e1": 0.2, "e2": 0.4, "e3": 0.6, "e4": 0.8}
    r_edges = exact_quantiles(metrics, "recency", probs).select(*[F.col(k).alias(f"r_{k}") for k in probs])
    m_edges = exact_quantiles(metrics, "monetary", probs).select(*[F.col(k).alias(f"m_{k}") for k in probs])
    ranked = running_totals(metrics, ["frequency", "customer_id"])
    scored = ranked.crossJoin(F.broadcast(r_edges)).crossJoin(F.broadcast(m_edges))
    r_bin = quantile_bin(F.col("recency").cast("double"), [F.col(f"r_{k}") for k in probs])
    m_bin = quantile_bin(F.col("monetary"), [F.col(f"m_{k}") for k in probs])
    out = scored.select(
        "customer_id",
        (F.lit(6) - r_bin).cast("int").alias("recency_score"),
        rank_bin(F.col("_through"), F.col("_total"), 5).alias("frequency_score"),
        m_bin.alias("monetary_score"),
    )
    return out.withColumns(
        {
            "rf_score": F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string")),
        }
    ).withColumn("rfm_score", F.concat("rf_score", F.col("monetary_score").cast("string")))


def segment_of(recency_score: F.Column, frequency_score: F.Column) -> F.Column:
    """Segment name from the recency/frequency score table."""
    lookup = F.create_map(
        *[
            item
            for r, names in SEGMENT_TABLE.items()
            for f, name in enumerate(names, start=1)
            for item in (F.lit(f"{r}{f}"), F.lit(name))
        ]
    )
    return F.try_element_at(lookup, F.concat(recency_score.cast("string"), frequency_score.cast("string")))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select(
        "customer_id", "rf_score", segment_of(F.col("recency_score"), F.col("frequency_score")).alias("segment")
    )


def rfm_table(metrics: DataFrame) -> DataFrame:
    """Metrics, scores and segment in one row per customer."""
    scores = rfm_scores(metrics)
    return metrics.join(scores, "customer_id").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rf_score",
        "rfm_score",
        segment_of(F.col("recency_score"), F.col("frequency_score")).alias("segment"),
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Mean recency, frequency and spend and customer count per segment, by spend descending."""
    return (
        rfm.groupBy("segment")
        .agg(
            F.avg("recency").alias("recency_mean"),
            F.avg("frequency").alias("frequency_mean"),
            F.avg("monetary").alias("monetary_mean"),
            F.count(F.lit(1)).alias("customers"),
        )
        .orderBy(F.desc("monetary_mean"), "segment")
    )


def likely_items(purchases: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` items that each customer is most likely to take up, by what like customers buy.

    ``purchases`` has (customer_id, item), repeated rows count once. Two items are alike by the cosine of
    their sets of buyers; a customer's score for a new item sums its likeness to all items they bought,
    rounded to 9 decimals. Items with score 0 are not offered.
    """
    bought = stored(purchases.distinct(), "customer-items")
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers"))
    other = bought.select("customer_id", F.col("item").alias("other"))
    both = bought.join(other, "customer_id").where("item < other").groupBy("item", "other").agg(F.count("*").alias("shared"))
    alike = both.join(buyers, "item").join(buyers.select(F.col("item").alias("other"), F.col("buyers").alias("_buyers")), "other")
    alike = stored(alike.select("item", "other", (F.col("shared") / F.sqrt(F.col("buyers") * F.col("_buyers"))).alias("alike")), "like-items")
    # an item's pair with itself has no likeness: it marks what a customer has already
    own = buyers.select("item", F.col("item").alias("other"), F.lit(None).cast("double").alias("alike"))
    alike = alike.unionByName(alike.select(F.col("other").alias("item"), F.col("item").alias("other"), "alike")).unionByName(own)
    # customers are dealt to tasks once, and their scores are summed and ranked where they are
    dealt = bought.repartition("customer_id").join(broadcast_if_small(stored(alike, "item-pairs")), "item")
    scores = dealt.groupBy("customer_id", F.col("other").alias("item")).agg(
        F.round(F.sum("alike"), 9).alias("score"), F.max(F.col("alike").isNull()).alias("_has")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    new = scores.where("score > 0 and not _has")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("customer_id", "rank", "item", "score")


def sales_totals(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines, units, revenue and customers by month, category and customer segment, with all subtotals.

    ``lines`` are conformed sale lines, ``segments`` has (customer_id, segment). 'ALL' stands for a column
    that is summed over, 'walk_in' for sales without a customer and 'unknown' for a blank category. Sales
    are summed for each customer first, so only those sums are repeated for the subtotals.
    """
    category = F.lower(strip_ws(F.col("item_category")))
    sums = lines.groupBy(
        F.date_format("timestamp", "yyyy-MM").alias("month"),
        F.when(category != "", category).otherwise("unknown").alias("category"),
        "customer_id",
    ).agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(F.coalesce("total_price", F.lit(0.0))).alias("revenue"))
    sums = sums.join(segments.select("customer_id", "segment"), "customer_id", "left")
    sums = sums.withColumn("segment", F.when(F.col("customer_id").isNull(), "walk_in").otherwise(F.col("segment")))
    keys = ["month", "category", "segment"]
    totals = sums.cube(*keys).agg(
        *[F.grouping(k).alias(f"_{k}") for k in keys],
        *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")],
        F.count_distinct("customer_id").alias("customers"),
    )
    named = [F.when(F.col(f"_{k}") == 1, "ALL").otherwise(F.col(k)).alias(k) for k in keys]
    return totals.select(*named, "lines", "units", "revenue", "customers")
