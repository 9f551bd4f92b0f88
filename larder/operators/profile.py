"""Table profiles: column quality, quantiles, summaries, correlations, histograms, imputation.

Per-column statistics are computed for all columns in one pass where possible;
quantiles use the distributed exact order statistics of ``functions.ranking`` on an
unpivoted (column, value) table so one job serves every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import exact_quantiles

NUMERIC = {"double", "float", "integer", "long", "short", "byte", "decimal"}


def _numeric_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in NUMERIC]


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows of the non-null values of ``cols``, as doubles."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value").where(F.col("value").isNotNull() & ~F.isnan("value"))


def column_quality(df: DataFrame) -> DataFrame:
    """Per column: type name, share of NULLs and number of distinct non-null values."""
    spark = df.sparkSession
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"_nd_{i}") for i, c in enumerate(cols)],
    )
    types = spark.createDataFrame(
        [(i, c, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(cols, df.schema.fields))],
        "i int, column_name string, data_type string",
    )
    stacked = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        F.when(F.col("_rows") > 0, (F.col("_rows") - F.col(f"_nn_{i}")) / F.col("_rows")).alias(
                            "null_rate"
                        ),
                        F.col(f"_nd_{i}").alias("n_unique"),
                    )
                    for i in range(len(cols))
                ]
            )
        ).alias("s")
    ).select("s.*")
    return (
        types.join(stacked, "i")
        .select("column_name", "data_type", F.col("null_rate").cast("double"), F.col("n_unique").cast("long"))
        .orderBy(F.desc("null_rate"), "column_name")
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, type, NULL count and, for numeric columns, six quantiles."""
    spark = df.sparkSession
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    base = counts.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("_nn")) for i, c in enumerate(cols)])
        ).alias("s"),
    ).select("s.column_name", "n_rows", (F.col("n_rows") - F.col("s._nn")).alias("null_count"))
    types = spark.createDataFrame(
        [(c, f.dataType.simpleString()) for c, f in zip(cols, df.schema.fields)], "column_name string, data_type string"
    )
    probs = {"q00": 0.0, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99, "q100": 1.0}
    num = _numeric_cols(df)
    out = types.join(base, "column_name")
    if num:
        qs = exact_quantiles(_long_values(df, num), "value", probs, by=["column_name"])
        out = out.join(qs, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(k) for k in probs])
    return out.select(
        "column_name", "data_type", F.col("n_rows").cast("long"), F.col("null_count").cast("long"), *list(probs)
    )


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column's non-null values."""
    long = _long_values(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["column_name"])
    return stats.join(qs, "column_name", "left").select(
        "column_name", F.col("n").cast("long"), "mean", "sd", "min", "q25", "q50", "q75", "max"
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over rows where both are non-null."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            aggs.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.count(x).alias("n"),
                    F.var_pop(x).alias("vx"),
                    F.var_pop(y).alias("vy"),
                    F.corr(x, y).alias("r"),
                ).alias(f"_p{i}_{j}")
            )
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(c) for c in wide.columns])).alias("p")).select("p.*")
    return long.select(
        "col_a",
        "col_b",
        F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")).alias("corr"),
    )


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); a constant column spans v +- 0.5."""
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(F.col(col).cast("double").alias("x"))
    b = vals.agg(F.min("x").alias("_mn"), F.max("x").alias("_mx")).select(
        F.when(F.col("_mx") > F.col("_mn"), F.col("_mn")).otherwise(F.col("_mn") - 0.5).alias("_lo"),
        F.when(F.col("_mx") > F.col("_mn"), F.col("_mx")).otherwise(F.col("_mx") + 0.5).alias("_hi"),
    )

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / bins)

    rows = vals.crossJoin(F.broadcast(b))
    guess = F.floor((F.col("x") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))).cast("int")
    rows = rows.withColumn("_i", F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))
    rows = rows.withColumn("_i", F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    rows = rows.withColumn(
        "_i",
        F.when((F.col("x") >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1), F.col("_i") + 1).otherwise(
            F.col("_i")
        ),
    )
    counts = rows.groupBy("_i").agg(F.count(F.lit(1)).alias("n"))
    grid = b.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    return (
        grid.join(counts, "_i", "left")
        .select(
            (F.col("_i") + 1).cast("int").alias("bin"),
            edge(F.col("_i")).alias("lo"),
            edge(F.col("_i") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population deviation; a zero deviation leaves x - mean."""
    stats = df.agg(
        *[F.avg(c).alias(f"_mu_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"_sd_{i}") for i, c in enumerate(cols)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    return joined.withColumns(
        {
            c: F.when(F.col(f"_sd_{i}") > 0, (F.col(c) - F.col(f"_mu_{i}")) / F.col(f"_sd_{i}")).otherwise(
                F.col(c) - F.col(f"_mu_{i}")
            )
            for i, c in enumerate(cols)
        }
    ).drop(*[f"_mu_{i}" for i in range(len(cols))], *[f"_sd_{i}" for i in range(len(cols))])


def impute_mean_mode(df: DataFrame, keys: list[str]) -> DataFrame:
    """Numeric NULLs -> column mean; text NULLs -> most frequent value (smallest on ties)."""
    num = [c for c in _numeric_cols(df) if c not in keys]
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in keys]
    means = df.agg(*[F.avg(c).alias(f"_fill_{c}") for c in num]) if num else None
    fills = means
    for c in text:
        top = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min_by(F.col(c), F.struct(-F.col("_n"), F.col(c))).alias(f"_fill_{c}"))
        )
        fills = top if fills is None else fills.crossJoin(top)
    if fills is None:
        return df
    joined = df.crossJoin(F.broadcast(fills))
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)) for c in num + text})
    return out.select(*df.columns)
