"""Global ranks, running totals and exact quantiles without single-task windows.

A window with no ``partitionBy`` runs in one task, and ``percentile`` keeps every
value of a group in one buffer. Both break at scale. Here rows are range-partitioned
on the ordering (Spark samples the boundaries), each range is numbered and ordered
on its own, and the per-range totals, a table of at most ``groups x ranges`` rows,
give each range its offset. Hot values and hot groups spread over many ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    sums: Mapping[str, str | Column],
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Running sums in a global (or per ``by`` group) order without a single-task window.

    For each name in ``sums`` adds ``<name>_before`` (sum over rows strictly earlier),
    ``<name>_through`` (inclusive) and ``<name>_total`` (whole group). The ordering should
    be unique (add a key), otherwise tied rows get an arbitrary but consistent order.
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_cols(order_cols)
    by = list(by)
    names = list(sums)
    ranged = (
        df.withColumns({f"_w_{n}": (F.col(c) if isinstance(c, str) else c) for n, c in sums.items()})
        .repartitionByRange(n_ranges, *[F.col(c) for c in by], *order)
        .withColumn("_range", F.spark_partition_id())
    )
    inner = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # materialise once: the range ids come from the physical partitioning, so every
    # later branch must read the same rows rather than recompute (and re-coalesce) them
    from larder.session import checkpoint_root

    checkpoint_root(spark)
    ranged = ranged.withColumns({f"_local_{n}": F.sum(f"_w_{n}").over(inner) for n in names}).checkpoint()
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(f"_w_{n}").alias(f"_rt_{n}") for n in names])
    across = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_range",
        *[F.coalesce(F.sum(f"_rt_{n}").over(across), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_rt_{n}").over(whole).alias(f"{n}_total") for n in names],
    )
    joined = ranged.join(offsets, on=[*by, "_range"], how="inner")
    out = joined.withColumns(
        {
            **{f"{n}_through": F.col(f"_off_{n}") + F.col(f"_local_{n}") for n in names},
            **{f"{n}_before": F.col(f"_off_{n}") + F.col(f"_local_{n}") - F.col(f"_w_{n}") for n in names},
        }
    )
    return out.drop("_range", *[f"_{k}_{n}" for n in names for k in ("w", "local", "off")])


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    weight: str | Column | None = None,
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_before`` (weight of rows strictly earlier), ``_through`` (inclusive) and ``_total``.

    With weight 1 and a unique ordering, ``_through`` is the 1-based rank.
    """
    w = F.lit(1).cast("long") if weight is None else weight
    return running_sums(df, order_cols, {"": w}, by=by, ranges=ranges)


def _magnitude(v: Column) -> Column:
    """A whole number that never falls as ``v`` rises: 256 steps for each doubling, either side of zero."""
    size = F.abs(v)
    power = F.floor(F.log2(size))
    step = (power + 1100) * 256 + F.floor((size / F.pow(F.lit(2.0), power) - 1) * 256)
    return F.when(size == 0, 0).when(size == float("inf"), F.signum(v) * (1 << 20)).otherwise(F.signum(v) * step).cast("long")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact linear-interpolation quantiles (position p*(n-1)) of ``value`` per ``by`` group.

    Rows are first collapsed to distinct (value, count) pairs with a partial aggregate, so repeated
    values and hot groups cost nothing. Counts by magnitude then tell which narrow ranges of values
    hold the ranks that are asked for, and only values in these ranges are sorted. So no task holds
    a whole column, however many distinct values it has. NULL and NaN are ignored; a group with no
    values is absent.
    """
    by, names = list(by), list(probs)
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_at", _magnitude(F.col("_v")))

    def placed(rows: DataFrame, within: Sequence[str], order: str) -> DataFrame:
        upto = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_to", F.sum("_cnt").over(upto)).withColumn("_from", F.col("_to") - F.col("_cnt"))

    ranges = placed(counts.groupBy(*by, "_at").agg(F.sum("_cnt").alias("_cnt")), by, "_at").withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*by)))
    ends = []
    for n in names:
        place = (F.col("_n") - 1) * float(probs[n])
        ends += [F.struct(F.lit(n).alias("name"), F.lit(low).alias("low"), (F.floor(place) if low else F.ceil(place)).cast("long").alias("rank"), place.alias("place")) for low in (True, False)]
    asked = F.filter(F.array(*ends), lambda e: (e["rank"] >= F.col("_from")) & (e["rank"] < F.col("_to")))
    asked = ranges.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_at").alias("_in"), F.col("_from").alias("_base"), asked.alias("_asked")).where(F.size("_asked") > 0)

    same = F.col("_at") == F.col("_in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    near = placed(counts.join(asked, same), [*by, "_at"], "_v").withColumn("_e", F.explode("_asked"))
    near = near.where((F.col("_e.rank") >= F.col("_base") + F.col("_from")) & (F.col("_e.rank") < F.col("_base") + F.col("_to")))
    found = near.groupBy(*by).agg(
        *[F.max(F.when((F.col("_e.name") == n) & (F.col("_e.low") == low), F.struct("_v", "_e.place", "_e.rank"))).alias(f"_{low}_{n}") for n in names for low in (True, False)]
    )

    def between(n: str) -> Column:
        low, high = F.col(f"_True_{n}"), F.col(f"_False_{n}")
        mixed = (high["rank"] - low["place"]) * low["_v"] + (low["place"] - low["rank"]) * high["_v"]
        return F.when(low["_v"] == high["_v"], low["_v"]).otherwise(mixed)

    return found.select(*by, *[between(n).alias(n) for n in names])


def quantile_bin(value: Column, edges: Sequence[Column]) -> Column:
    """1 + the number of edges strictly below ``value``: equal values share a bin and
    repeated edges favour the lowest bin."""
    expr = F.lit(1)
    for e in edges:
        expr = expr + F.when(e < value, 1).otherwise(0)
    return expr.cast("int")


def rank_bin(rank: Column, n: Column, q: int) -> Column:
    """Bin of 1-based rank ``rank`` among ``n`` into ``q`` bins: max(1, ceil((r-1)*q/(n-1))), 1 when n = 1.

    Integer arithmetic, so no float edge can move a rank across a boundary.
    """
    num = (rank - 1) * q
    den = n - 1
    top = num + den - 1
    ceil_div = F.when(den <= 0, F.lit(1)).otherwise(((top - F.pmod(top, den)) / den).cast("long"))
    return F.greatest(F.lit(1), ceil_div).cast("int")


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """One-row table of exact quantiles for several columns, computed in one job.

    Column ``<name>_<col>`` holds quantile ``name`` of ``col`` (NULL when the column
    has no values). NULL and NaN values are ignored.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols])
        ).alias("_kv")
    ).select("_kv._col", "_kv._v").where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    qs = exact_quantiles(long, "_v", probs, by=["_col"])
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    wide = qs.agg(
        *[F.max(F.when(F.col("_col") == c, F.col(n))).alias(f"{n}_{c}") for c in cols for n in probs]
    )
    return one.join(wide, how="left").drop("_one")
