"""Demand, pricing and stock jobs over a folder of tables.

The sale lines are conformed and reduced to the category-day table once per job;
every later step works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.ranking import exact_quantiles
from larder.operators import demand as dem
from larder.operators import evaluation as ev
from larder.operators import pricing as pr
from larder.operators.donation import share_surplus
from larder.plans.neighbourhoods import charity_ranking_run
from larder.session import stored
from larder.sinks.publish import delivers, long_metrics
from larder.sources.pos import pos_ingest as conform_pos
from larder.sources.tables import read_table

# DuckDB statement: conformed sale lines.
POS_INGEST_SQL = r"""
SELECT line_id, "timestamp", item_name, item_category,
       coalesce(CAST(trunc(CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(quantity) AS DOUBLE) END) AS INTEGER), 0) AS quantity,
       CAST(trim(price_per_item) AS DOUBLE) AS price_per_item,
       customer_id, total_price, received_at
FROM pos_lines
WHERE regexp_full_match(trim(price_per_item), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

# DuckDB statement: one row per sale date and category.
DAILY_DEMAND_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS date, item_category, CAST(sum(quantity) AS BIGINT) AS total_qty,
       avg(price_per_item) AS avg_price, count(*) AS num_txn
FROM ({POS_INGEST_SQL}) WHERE item_category IS NOT NULL GROUP BY 1, 2
"""

# DuckDB statement: previous-row lags per category without each category's first row.
DEMAND_LAGS_SQL = f"""
SELECT date, item_category, lag_1, lag_7, lag_14, lag_28 FROM (
  SELECT date, item_category,
    lag(total_qty, 1) OVER w AS lag_1, lag(total_qty, 7) OVER w AS lag_7,
    lag(total_qty, 14) OVER w AS lag_14, lag(total_qty, 28) OVER w AS lag_28,
    row_number() OVER w AS rn
  FROM ({DAILY_DEMAND_SQL}) WINDOW w AS (PARTITION BY item_category ORDER BY date)) WHERE rn > 1
"""

# DuckDB statement: rolling mean and deviation of the previous rows.
DEMAND_ROLLING_SQL = f"""
SELECT date, item_category,
  CASE WHEN count(total_qty) OVER w7 >= 3 THEN avg(total_qty) OVER w7 END AS rollmean_7,
  CASE WHEN count(total_qty) OVER w7 >= 3 THEN stddev_samp(total_qty) OVER w7 END AS rollstd_7,
  CASE WHEN count(total_qty) OVER w14 >= 7 THEN avg(total_qty) OVER w14 END AS rollmean_14,
  CASE WHEN count(total_qty) OVER w14 >= 7 THEN stddev_samp(total_qty) OVER w14 END AS rollstd_14,
  CASE WHEN count(total_qty) OVER w28 >= 14 THEN avg(total_qty) OVER w28 END AS rollmean_28,
  CASE WHEN count(total_qty) OVER w28 >= 14 THEN stddev_samp(total_qty) OVER w28 END AS rollstd_28
FROM ({DAILY_DEMAND_SQL})
WINDOW w7 AS (PARTITION BY item_category ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY item_category ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY item_category ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

# DuckDB statement: the 29-day validation tail.
TIME_SPLIT_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL})
SELECT date, item_category,
  CASE WHEN date >= (SELECT max(date) FROM d) - INTERVAL 28 DAY THEN 'validation' ELSE 'train' END AS split
FROM d
"""

# DuckDB statement: per-category log-log price slope with a fallback of -1.
PRICE_ELASTICITY_SQL = f"""
SELECT item_category,
  CASE WHEN count(x) >= 10 AND max(p) > min(p) THEN regr_slope(y, x) ELSE -1.0 END AS price_elasticity,
  count(x) AS n_obs
FROM (SELECT item_category,
        CASE WHEN avg_price > 0 AND total_qty > 0 THEN ln(avg_price) END AS x,
        CASE WHEN avg_price > 0 AND total_qty > 0 THEN ln(total_qty) END AS y,
        CASE WHEN avg_price > 0 AND total_qty > 0 THEN avg_price END AS p
      FROM ({DAILY_DEMAND_SQL})) GROUP BY item_category
"""

# DuckDB statement: the panel joined to meal categories and centre regions.
DEMAND_STAR_JOIN_SQL = """
SELECT p.id, p.week, p.center_id, p.meal_id, p.checkout_price, p.num_orders, m.category, c.region_code
FROM panel_orders p LEFT JOIN meals m USING (meal_id) LEFT JOIN centers c USING (center_id)
WHERE p.checkout_price > 0 AND p.num_orders > 0 AND c.region_code IN (23, 34, 45, 56, 67)
"""

# DuckDB statement: per-category demeaned panel elasticity.
PANEL_ELASTICITY_SQL = f"""
WITH s AS ({DEMAND_STAR_JOIN_SQL}),
d AS (SELECT category, ln(checkout_price) - avg(ln(checkout_price)) OVER (PARTITION BY meal_id) AS x,
             ln(num_orders) - avg(ln(num_orders)) OVER (PARTITION BY meal_id) AS y FROM s)
SELECT category, sum(x * y) / sum(x * x) AS fd_elasticity, count(*) AS n_obs
FROM d WHERE category IS NOT NULL GROUP BY category HAVING count(*) >= 20 AND sum(x * x) > 1e-12
"""

# DuckDB statement: one panel-wide demeaned elasticity.
GLOBAL_ELASTICITY_SQL = """
WITH d AS (SELECT ln(checkout_price) - avg(ln(checkout_price)) OVER (PARTITION BY meal_id) AS x,
                  ln(num_orders) - avg(ln(num_orders)) OVER (PARTITION BY meal_id) AS y
           FROM panel_orders WHERE checkout_price > 0 AND num_orders > 0)
SELECT CASE WHEN sum(x * x) > 1e-12 THEN sum(x * y) / sum(x * x) END AS elasticity, count(*) AS n_obs FROM d
"""

# DuckDB statement: holdout predictions of the lag-7 stand-in predictor.
LAG7_PREDICTIONS_SQL = f"""
SELECT d.date, d.item_category, CAST(d.total_qty AS DOUBLE) AS y, CAST(l.lag_7 AS DOUBLE) AS yhat
FROM ({DAILY_DEMAND_SQL}) d JOIN ({DEMAND_LAGS_SQL}) l USING (date, item_category)
JOIN ({TIME_SPLIT_SQL}) s USING (date, item_category)
WHERE s.split = 'validation' AND l.lag_7 IS NOT NULL
"""

# DuckDB statement: overall holdout error metrics of the stand-in predictor.
REGRESSION_METRICS_SQL = f"""
SELECT avg(abs(yhat - y)) AS mae, sqrt(avg((yhat - y) * (yhat - y))) AS rmse,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((yhat - y) * (yhat - y)) / (var_pop(y) * count(*)) END AS r2,
  avg(yhat - y) AS bias, avg(CASE WHEN y > 0 THEN abs(yhat - y) / abs(y) END) AS mape,
  avg(2 * abs(yhat - y) / (abs(y) + abs(yhat) + 1e-9)) AS smape, count(*) AS n
FROM ({LAG7_PREDICTIONS_SQL})
"""

# DuckDB statement: per-category holdout errors of the stand-in predictor.
CATEGORY_ERRORS_SQL = f"""
SELECT item_category, avg(abs(yhat - y)) AS mae, avg(CASE WHEN y > 0 THEN abs(yhat - y) / abs(y) END) AS mape,
  sqrt(avg((yhat - y) * (yhat - y))) AS rmse, count(*) AS support
FROM ({LAG7_PREDICTIONS_SQL}) GROUP BY item_category
"""

# DuckDB statement: global safety stock at a 95% service level.
SAFETY_STOCK_SQL = f"""
SELECT greatest(0, 1.6448536269514722 * sqrt(greatest(coalesce(var_pop(y - yhat), 0), 1e-6))) AS safety_stock,
  1.6448536269514722 AS z, count(*) AS n
FROM ({LAG7_PREDICTIONS_SQL})
"""

# DuckDB statement: one row per date with its observed-holiday flag.
HOLIDAY_FLAG_SQL = f"""
WITH b AS (SELECT min(date) AS lo, max(date) + INTERVAL 7 DAY AS hi FROM ({DAILY_DEMAND_SQL})),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
f AS (SELECT date,
  isodow(date) - 1 AS dow, month(date) AS m, day(date) AS dd, year(date) AS y,
  (month(date) = 1 AND day(date) = 1) OR (month(date) = 6 AND day(date) = 19 AND year(date) >= 2021)
   OR (month(date) = 7 AND day(date) = 4) OR (month(date) = 11 AND day(date) = 11)
   OR (month(date) = 12 AND day(date) = 25) AS fixed,
  (month(date + 1) = 1 AND day(date + 1) = 1) OR (month(date + 1) = 6 AND day(date + 1) = 19 AND year(date + 1) >= 2021)
   OR (month(date + 1) = 7 AND day(date + 1) = 4) OR (month(date + 1) = 11 AND day(date + 1) = 11)
   OR (month(date + 1) = 12 AND day(date + 1) = 25) AS fixed_next,
  (month(date - 1) = 1 AND day(date - 1) = 1) OR (month(date - 1) = 6 AND day(date - 1) = 19 AND year(date - 1) >= 2021)
   OR (month(date - 1) = 7 AND day(date - 1) = 4) OR (month(date - 1) = 11 AND day(date - 1) = 11)
   OR (month(date - 1) = 12 AND day(date - 1) = 25) AS fixed_prev
  FROM d)
SELECT date, CAST(CASE WHEN (fixed AND dow < 5) OR (dow = 4 AND fixed_next) OR (dow = 0 AND fixed_prev)
  OR (dow = 0 AND m = 1 AND dd BETWEEN 15 AND 21 AND y >= 1986) OR (dow = 0 AND m = 2 AND dd BETWEEN 15 AND 21)
  OR (dow = 0 AND m = 5 AND dd >= 25) OR (dow = 0 AND m = 9 AND dd <= 7) OR (dow = 0 AND m = 10 AND dd BETWEEN 8 AND 14)
  OR (dow = 3 AND m = 11 AND dd BETWEEN 22 AND 28) OR (dow = 4 AND m = 11 AND dd BETWEEN 23 AND 29)
  THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM f
"""


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return conform_pos(read_table(spark, root, "pos_lines"))


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    return dem.daily_demand(sales_lines(spark, root))


def pos_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Conformed sale lines."""
    return sales_lines(spark, root)


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Category-day demand."""
    return daily_table(spark, root)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return dem.calendar_features(daily_table(spark, root))


def demand_lags(spark: SparkSession, root: str) -> DataFrame:
    return dem.demand_lags(daily_table(spark, root))


def demand_rolling(spark: SparkSession, root: str) -> DataFrame:
    return dem.demand_rolling(daily_table(spark, root))


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    return dem.holiday_calendar(daily_table(spark, root))


def forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    return dem.forecast_grid(daily_table(spark, root))


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    return dem.forecast_features(daily_table(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return dem.time_split(daily_table(spark, root))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Line totals capped at their 1st and 99th percentiles (rounded to cents)."""
    lines = sales_lines(spark, root)
    limits = exact_quantiles(lines, "total_price", {"_lo": 0.01, "_up": 0.99})
    capped = lines.crossJoin(F.broadcast(limits))
    t = F.col("total_price")
    return capped.select(
        "line_id",
        "customer_id",
        "timestamp",
        F.when(t < F.col("_lo"), F.round("_lo", 2)).when(t > F.col("_up"), F.round("_up", 2)).otherwise(t).alias(
            "total_price"
        ),
    )


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return pr.price_elasticity(daily_table(spark, root))


def star_rows(spark: SparkSession, root: str) -> DataFrame:
    return pr.demand_star_join(
        read_table(spark, root, "panel_orders"), read_table(spark, root, "meals"), read_table(spark, root, "centers")
    )


def demand_star_join(spark: SparkSession, root: str) -> DataFrame:
    return star_rows(spark, root)


def panel_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return pr.panel_elasticity(star_rows(spark, root))


def global_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return pr.global_elasticity(read_table(spark, root, "panel_orders"))


def blended(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else daily_table(spark, root)
    fallback = pr.global_elasticity(read_table(spark, root, "panel_orders"))
    own = pr.price_elasticity(daily, fallback=fallback)
    return pr.blend_elasticity(own, pr.panel_elasticity(star_rows(spark, root)))


def blend_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return blended(spark, root)


def lag7_predictions(daily: DataFrame) -> DataFrame:
    """Holdout predictions of the seasonal-naive stand-in: yesterday-week's demand."""
    lags = dem.demand_lags(daily)
    split = dem.time_split(daily)
    return (
        daily.join(lags, ["date", "item_category"])
        .join(split, ["date", "item_category"])
        .where((F.col("split") == "validation") & F.col("lag_7").isNotNull())
        .select(
            "date",
            "item_category",
            F.col("total_qty").cast("double").alias("y"),
            F.col("lag_7").cast("double").alias("yhat"),
        )
    )


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    return pr.safety_stock(lag7_predictions(daily_table(spark, root)))


@delivers(metrics=lambda spark, root, table: long_metrics(table, []))
def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_metrics(lag7_predictions(daily_table(spark, root)))


@delivers(holdout_errors=lambda spark, root, table: ev.row_errors(lag7_predictions(daily_table(spark, root))))
def category_errors(spark: SparkSession, root: str) -> DataFrame:
    return ev.category_errors(lag7_predictions(daily_table(spark, root)))


def stock_coverage(spark: SparkSession, root: str) -> DataFrame:
    pred = lag7_predictions(daily_table(spark, root))
    return ev.stock_coverage(pred, pr.safety_stock(pred))


def standin_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows from the rolling 7-day mean, with elasticity and safety stock attached."""
    daily = stored(daily_table(spark, root), "daily-demand")  # else each use would read the sale lines again
    feats = dem.forecast_features(daily).select("item_category", "rollmean_7", "avg_price")
    grid = dem.forecast_grid(daily)
    ss = pr.safety_stock(lag7_predictions(daily)).select("safety_stock")
    el = blended(spark, root, daily).select("item_category", "price_elasticity")
    return (
        grid.join(feats, "item_category", "left")
        .join(el, "item_category", "left")
        .crossJoin(F.broadcast(ss))
        .select(
            "forecast_date",
            "item_category",
            F.col("rollmean_7").alias("predicted_qty"),
            "avg_price",
            "price_elasticity",
            "safety_stock",
        )
    )


def stock_plan(spark: SparkSession, root: str) -> DataFrame:
    return pr.stock_plan(standin_forecast(spark, root))


def markdown_choice(spark: SparkSession, root: str) -> DataFrame:
    return pr.markdown_choice(standin_forecast(spark, root))


def model_rows(spark: SparkSession, root: str):
    from larder.operators import models

    daily = stored(daily_table(spark, root), "daily-demand")
    return daily, models.training_rows(daily)


@delivers()
def demand_model_compare(spark: SparkSession, root: str) -> DataFrame:
    """Two boosted ensembles and a forest compared on the 29-day holdout; first lowest MAE chosen."""
    from larder.operators import models

    _, rows = model_rows(spark, root)
    table, _, _ = models.compare_models(rows)
    return table


@delivers()
def demand_model_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Twelve random settings per model family, ranked by holdout MAE."""
    from larder.operators import models

    _, rows = model_rows(spark, root)
    return models.sweep(rows)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Recursive seven-day forecast per category with the chosen model."""
    from larder.operators import models

    daily, rows = model_rows(spark, root)
    _, _, model = models.compare_models(rows)
    return models.recursive_forecast(model, daily)


def evaluation_tables(spark: SparkSession, root: str, plan: DataFrame) -> dict[str, DataFrame]:
    """How the demand models did on the holdout days, and the two halves of the plan."""
    from larder.operators import models

    _, rows = model_rows(spark, root)
    comparison, _, model = models.compare_models(rows)
    held_out = model.transform(rows.where(F.col("split") == "validation"))
    held_out = stored(held_out.select("date", "item_category", F.col("label").alias("y"), F.col("prediction").alias("yhat")), "holdout-predictions")
    return {
        "model_comparison": comparison,
        "model_sweep": models.sweep(rows),
        "holdout_errors": ev.row_errors(held_out),
        "category_errors": ev.category_errors(held_out),
        "metrics": long_metrics(ev.regression_metrics(held_out), []),
        "stock_projection": plan.select("forecast_date", "item_category", "recommended_stock", "expected_waste"),
        "markdown_plan": plan.select("forecast_date", "item_category", "opt_discount_schedule", "expected_revenue"),
    }


@delivers(evaluation=evaluation_tables)
def pos_demand_plan(spark: SparkSession, root: str) -> DataFrame:
    """Whole demand job: forecast, blended elasticity, safety stock from the chosen model's
    holdout errors, stock and waste projection and the markdown plan per category-day."""
    from larder.operators import models

    daily, rows = model_rows(spark, root)
    _, _, model = models.compare_models(rows)
    valid = model.transform(rows.where(F.col("split") == "validation")).select(
        F.col("label").alias("y"), F.col("prediction").alias("yhat")
    )
    ss = pr.safety_stock(valid).select("safety_stock")
    forecast = models.recursive_forecast(model, daily)
    el = blended(spark, root, daily).select("item_category", "price_elasticity")
    base = forecast.join(el, "item_category", "left").crossJoin(F.broadcast(ss))
    plan = pr.stock_plan(base)
    choice = pr.markdown_choice(base)
    return plan.join(choice.drop("expected_waste"), ["forecast_date", "item_category"]).select(
        "forecast_date", "item_category", "predicted_qty", "avg_price", "price_elasticity",
        "expected_demand_post_discounts", "recommended_stock", "expected_waste",
        "opt_discount_schedule", "expected_revenue",
    )


@delivers()
def surplus_donation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Whole donation job: each forecast day's expected surplus shared out among charities by priority."""
    waste = stock_plan(spark, root).groupBy("forecast_date").agg(F.floor(F.sum("expected_waste")).cast("long").alias("surplus"))
    return share_surplus(stored(waste, "daily-surplus"), charity_ranking_run(spark, root))
