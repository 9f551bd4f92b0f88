"""Category-day demand: aggregation, calendar, lags, rolling statistics and forecast frames.

Sale lines (the large table) are reduced once to one row per date and category with a
partial (map-side) aggregate; everything after works on that small table. Windows are
partitioned by category, never global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import calendar_columns, date_range, is_observed_holiday
from larder.functions.ranking import exact_quantiles

LAGS = (1, 7, 14, 28)
ROLLING = ((7, 3), (14, 7), (28, 14))  # (rows, minimum values)


def daily_demand(lines: DataFrame) -> DataFrame:
    """One row per sale date and category (as given): quantity sum, mean unit price, line count."""
    return (
        lines.where(F.col("item_category").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"), "item_category")
        .agg(
            F.sum("quantity").cast("long").alias("total_qty"),
            F.avg("price_per_item").alias("avg_price"),
            F.count(F.lit(1)).alias("num_txn"),
        )
    )


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.select("date", "item_category", *[c.alias(n) for n, c in calendar_columns(F.col("date")).items()])


def _by_category():
    return Window.partitionBy("item_category").orderBy("date")


def demand_lags(daily: DataFrame) -> DataFrame:
    """total_qty 1, 7, 14 and 28 rows earlier in the category; each category's first row left out."""
    w = _by_category()
    lagged = daily.select(
        "date",
        "item_category",
        *[F.lag("total_qty", n).over(w).alias(f"lag_{n}") for n in LAGS],
        F.row_number().over(w).alias("_rn"),
    )
    return lagged.where(F.col("_rn") > 1).drop("_rn")


def rolling_columns(w_rows: int, min_count: int, value: str = "total_qty"):
    frame = _by_category().rowsBetween(-w_rows, -1)
    n = F.count(value).over(frame)
    mean = F.when(n >= min_count, F.avg(value).over(frame))
    std = F.when(n >= min_count, F.stddev_samp(value).over(frame))
    return mean.alias(f"rollmean_{w_rows}"), std.alias(f"rollstd_{w_rows}")


def demand_rolling(daily: DataFrame) -> DataFrame:
    """Mean and sample deviation of the previous 7, 14, 28 rows (needing 3, 7, 14 values)."""
    cols = []
    for w_rows, min_count in ROLLING:
        cols.extend(rolling_columns(w_rows, min_count))
    return daily.select("date", "item_category", *cols)


def last_date(daily: DataFrame) -> DataFrame:
    """One-row table with the latest date of the demand table."""
    return daily.agg(F.max("date").alias("_last"))


def holiday_calendar(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """One row per date from the first sale date through the last + horizon, with is_holiday."""
    bounds = daily.agg(F.min("date").alias("_first"), F.date_add(F.max("date"), horizon).alias("_end"))
    dates = date_range(bounds, "_first", "_end")
    return dates.select("date", is_observed_holiday(F.col("date")).alias("is_holiday"))


def time_split(daily: DataFrame, val_days: int = 28) -> DataFrame:
    """'validation' for dates on or after the global last date minus val_days, else 'train'."""
    last = F.broadcast(last_date(daily))
    return daily.crossJoin(last).select(
        "date",
        "item_category",
        F.when(F.col("date") >= F.date_sub("_last", val_days), "validation").otherwise("train").alias("split"),
    )


def forecast_grid(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Every category crossed with each of the horizon days after the global last date."""
    cats = daily.select("item_category").distinct()
    steps = last_date(daily).select(
        "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    return cats.crossJoin(F.broadcast(steps)).select(
        "item_category", F.date_add("_last", F.col("step")).alias("forecast_date"), F.col("step").cast("int")
    )


def features_for_date(history: DataFrame, target: DataFrame, holidays: DataFrame) -> DataFrame:
    """Feature row per category for the date in the one-row ``target`` table (column ``_t``).

    Latest non-null price and count before the date (else the history-wide median),
    total_qty at exactly t - n calendar days, mean and sample deviation of the last w
    rows before t with no minimum count; any missing lag or rolling value takes the
    category's mean total_qty.
    """
    hist = history.crossJoin(F.broadcast(target)).where(F.col("date") < F.col("_t"))
    medians = exact_quantiles(hist, "avg_price", {"_med_price": 0.5}).crossJoin(
        exact_quantiles(hist.withColumn("_n", F.col("num_txn").cast("double")), "_n", {"_med_txn": 0.5})
    )
    recent = Window.partitionBy("item_category").orderBy(F.desc("date"))
    ranked = hist.withColumn("_rn", F.row_number().over(recent))
    aggs = [
        F.first("_t").alias("_t"),
        F.avg("total_qty").alias("_cat_mean"),
        F.max_by("avg_price", F.when(F.col("avg_price").isNotNull(), F.col("date"))).alias("_last_price"),
        F.max_by("num_txn", F.when(F.col("num_txn").isNotNull(), F.col("date"))).alias("_last_txn"),
    ]
    for n in LAGS:
        aggs.append(F.max(F.when(F.col("date") == F.date_sub("_t", n), F.col("total_qty"))).alias(f"_lag_{n}"))
    for w_rows, _ in ROLLING:
        in_w = F.when(F.col("_rn") <= w_rows, F.col("total_qty"))
        aggs.append(F.avg(in_w).alias(f"_rm_{w_rows}"))
        aggs.append(F.stddev_samp(in_w).alias(f"_rs_{w_rows}"))
    per_cat = ranked.groupBy("item_category").agg(*aggs)
    per_cat = per_cat.crossJoin(F.broadcast(medians)).join(
        F.broadcast(holidays.withColumnRenamed("date", "_t")), "_t", "left"
    )
    fill = F.col("_cat_mean").cast("double")
    cal = calendar_columns(F.col("_t"))
    return per_cat.select(
        "item_category",
        F.col("_t").alias("forecast_date"),
        F.coalesce(F.col("_last_price"), F.col("_med_price")).cast("double").alias("avg_price"),
        F.coalesce(F.col("_last_txn").cast("double"), F.col("_med_txn")).alias("num_txn"),
        *[cal[k].alias(k) for k in ("dow", "is_weekend", "weekofyear", "month")],
        F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int").alias("is_holiday"),
        *[F.coalesce(F.col(f"_lag_{n}").cast("double"), fill).alias(f"lag_{n}") for n in LAGS],
        *[
            c
            for w_rows, _ in ROLLING
            for c in (
                F.coalesce(F.col(f"_rm_{w_rows}"), fill).alias(f"rollmean_{w_rows}"),
                F.coalesce(F.col(f"_rs_{w_rows}"), fill).alias(f"rollstd_{w_rows}"),
            )
        ],
    )


def forecast_features(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Feature row per category for the first forecast day (latest date + 1)."""
    target = last_date(daily).select(F.date_add("_last", 1).alias("_t"))
    return features_for_date(daily, target, holiday_calendar(daily, horizon))


def training_frame(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Model rows: lags (first row per category dropped), rolling statistics, calendar,
    holiday flag and the train/validation split."""
    lags = demand_lags(daily)
    rolling = demand_rolling(daily)
    cal = calendar_features(daily)
    split = time_split(daily)
    hol = holiday_calendar(daily, horizon)
    return (
        lags.join(daily, ["date", "item_category"])
        .join(rolling, ["date", "item_category"])
        .join(cal, ["date", "item_category"])
        .join(split, ["date", "item_category"])
        .join(F.broadcast(hol), "date", "left")
    )
