"""Price elasticity, safety stock, end-of-day markdown projection and schedule choice.

Elasticities are least-squares slopes computed with grouped sums (regression
aggregates or sums of products), so no group is ever collected. Per-meal demeaning
uses sum(x*y) - sum(x)*sum(y)/n per meal, a two-level aggregate instead of a join.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CITY_REGIONS = (23, 34, 45, 56, 67)

# Panel meal categories mapped onto sales categories for blending elasticities.
PANEL_TO_SALES_CATEGORY = {
    "Beverages": "Cool Drinks",
    "Soup": "Hot Soups",
    "Salad": "Salads",
    "Rice Bowl": "Curries",
    "Pasta": "Curries",
    "Biryani": "Biryani",
    "Sandwich": "Roti",
    "Other Snacks": "Pakoras",
    "Starters": "Pakoras",
    "Desert": "Ice Cream",
}

# End-of-day markdown windows (minutes before close) and their default price ratios.
WINDOW_MINUTES = (120, 60, 30)
DEFAULT_RATIOS = (0.8, 0.6, 0.4)
OPEN_HOUR = 10
# Candidate schedules in preference order: none, the default, deeper and shallower by 0.1.
CANDIDATE_SCHEDULES = ((1.0, 1.0, 1.0), (0.8, 0.6, 0.4), (0.9, 0.7, 0.5), (0.7, 0.5, 0.3))


def price_elasticity(daily: DataFrame, fallback: float | DataFrame = -1.0, min_rows: int = 10) -> DataFrame:
    """Per category: slope of ln(total_qty) on ln(avg_price) over positive rows, else the fallback.

    ``fallback`` is a number or a one-row table whose ``elasticity`` column holds it
    (NULL there means -1).
    """
    ok = (F.col("avg_price") > 0) & (F.col("total_qty") > 0)
    x = F.when(ok, F.log(F.col("avg_price")))
    y = F.when(ok, F.log(F.col("total_qty").cast("double")))
    agg = daily.groupBy("item_category").agg(
        F.regr_slope(y, x).alias("_slope"),
        F.count(x).alias("n_obs"),
        F.max(F.when(ok, F.col("avg_price"))).alias("_pmax"),
        F.min(F.when(ok, F.col("avg_price"))).alias("_pmin"),
    )
    if isinstance(fallback, DataFrame):
        agg = agg.crossJoin(
            F.broadcast(fallback.select(F.coalesce(F.col("elasticity"), F.lit(-1.0)).alias("_fallback")))
        )
        fb = F.col("_fallback")
    else:
        fb = F.lit(float(fallback))
    usable = (F.col("n_obs") >= min_rows) & (F.col("_pmax") > F.col("_pmin")) & F.col("_slope").isNotNull()
    return agg.select(
        "item_category",
        F.when(usable, F.col("_slope")).otherwise(fb).cast("double").alias("price_elasticity"),
        F.col("n_obs").cast("long"),
    )


def demand_star_join(panel: DataFrame, meals: DataFrame, centers: DataFrame, regions=CITY_REGIONS) -> DataFrame:
    """Panel rows with meal category and centre region; valid priced orders in the city regions."""
    m = meals.select("meal_id", "category")
    c = centers.select("center_id", "region_code")
    return (
        panel.where((F.col("checkout_price") > 0) & (F.col("num_orders") > 0))
        .join(F.broadcast(m), "meal_id", "left")
        .join(F.broadcast(c), "center_id", "left")
        .where(F.col("region_code").isin(list(regions)))
        .select("id", "week", "center_id", "meal_id", "checkout_price", "num_orders", "category", "region_code")
    )


def _demeaned_sums(rows: DataFrame, group_cols) -> DataFrame:
    """Per group: n, sum(x*y) and sum(x^2) with x, y demeaned within each meal."""
    x = F.log(F.col("checkout_price"))
    y = F.log(F.col("num_orders").cast("double"))
    per_meal = rows.groupBy(*group_cols, "meal_id").agg(
        F.count(F.lit(1)).alias("_n"), F.covar_pop(x, y).alias("_xy"), F.var_pop(x).alias("_xx")
    )
    return per_meal.groupBy(*group_cols).agg(
        F.sum("_n").alias("n_obs"),
        F.sum(F.col("_xy") * F.col("_n")).alias("_cxy"),
        F.sum(F.col("_xx") * F.col("_n")).alias("_cxx"),
    )


def panel_elasticity(star: DataFrame, min_rows: int = 20, tol: float = 1e-12) -> DataFrame:
    """Per meal category: sum(x*y)/sum(x^2) of per-meal demeaned log price and log orders."""
    sums = _demeaned_sums(star.where(F.col("category").isNotNull()), ["category"])
    return sums.where((F.col("n_obs") >= min_rows) & (F.col("_cxx") > tol)).select(
        "category", (F.col("_cxy") / F.col("_cxx")).alias("fd_elasticity"), F.col("n_obs").cast("long")
    )


def global_elasticity(panel: DataFrame, tol: float = 1e-12) -> DataFrame:
    """One panel-wide demeaned slope over all positive rows: the fallback elasticity."""
    rows = panel.where((F.col("checkout_price") > 0) & (F.col("num_orders") > 0))
    sums = _demeaned_sums(rows, [])
    return sums.select(
        F.when(F.col("_cxx") > tol, F.col("_cxy") / F.col("_cxx")).alias("elasticity"),
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
    )


def blend_elasticity(own: DataFrame, panel: DataFrame, weight_own: float = 0.7, mapping=None) -> DataFrame:
    """0.7 * own + 0.3 * mean of mapped panel elasticities where any map to the category, else own."""
    mapping = mapping or PANEL_TO_SALES_CATEGORY
    spark = own.sparkSession
    mapping_df = spark.createDataFrame(list(mapping.items()), "category string, item_category string")
    mapped = (
        panel.join(F.broadcast(mapping_df), "category")
        .groupBy("item_category")
        .agg(F.avg("fd_elasticity").alias("panel_elasticity"))
    )
    return own.join(mapped, "item_category", "left").select(
        "item_category",
        F.col("price_elasticity").alias("own_elasticity"),
        "panel_elasticity",
        F.when(
            F.col("panel_elasticity").isNotNull(),
            weight_own * F.col("price_elasticity") + (1 - weight_own) * F.col("panel_elasticity"),
        )
        .otherwise(F.col("price_elasticity"))
        .alias("price_elasticity"),
    )


def normal_quantile(service_level: float) -> float:
    if not 0.0 < service_level < 1.0:
        raise ValueError(f"service level must lie strictly between 0 and 1, got {service_level}")
    return NormalDist().inv_cdf(service_level)


def safety_stock(predictions: DataFrame, service_level: float = 0.95, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """One row: max(0, z * sqrt(max(var_pop(y - yhat), 1e-6))) with z the normal quantile."""
    z = normal_quantile(service_level)
    return predictions.agg(
        F.var_pop(F.col(y) - F.col(yhat)).alias("_v"), F.count(F.lit(1)).alias("n")
    ).select(
        F.greatest(
            F.lit(0.0), F.lit(z) * F.sqrt(F.greatest(F.coalesce(F.col("_v"), F.lit(0.0)), F.lit(1e-6)))
        ).alias("safety_stock"),
        F.lit(z).alias("z"),
        F.col("n").cast("long"),
    )


def _fractions(close_hour: int):
    span = 60.0 * max(close_hour - OPEN_HOUR, 1)
    return [w / span for w in WINDOW_MINUTES]


def markdown_outcome(q: F.Column, p: F.Column, e: F.Column, ss: F.Column, ratios, close_hour: int = 22):
    """(demand, waste, revenue, stock) of a markdown schedule for forecast q at price p."""
    fr = _fractions(close_hour)
    rest = q * (1 - sum(fr))
    sold = [q * f * F.pow(F.lit(d), e) for f, d in zip(fr, ratios)]
    demand = F.greatest(F.lit(0.0), rest + sum(sold[1:], sold[0]))
    stock = F.ceil(q + ss)
    waste = F.greatest(F.lit(0.0), stock - demand)
    revenue = p * F.greatest(rest, F.lit(0.0)) + sum(
        [p * d * s for d, s in zip(ratios[1:], sold[1:])], p * ratios[0] * sold[0]
    )
    return demand, waste, revenue, stock


def stock_plan(forecast: DataFrame, close_hour: int = 22, ratios=DEFAULT_RATIOS) -> DataFrame:
    """Demand after the default markdowns, stock to hold and expected waste per row.

    ``forecast`` has forecast_date, item_category, predicted_qty, avg_price,
    price_elasticity and safety_stock.
    """
    q, p, ss = F.col("predicted_qty"), F.col("avg_price"), F.col("safety_stock")
    e = F.coalesce(F.col("price_elasticity"), F.lit(-1.0))
    demand, waste, _, stock = markdown_outcome(q, p, e, ss, ratios, close_hour)
    return forecast.select(
        "forecast_date",
        "item_category",
        F.col("predicted_qty").cast("double"),
        F.col("avg_price").cast("double"),
        e.alias("price_elasticity"),
        demand.alias("expected_demand_post_discounts"),
        stock.cast("long").alias("recommended_stock"),
        waste.alias("expected_waste"),
    )


def markdown_choice(forecast: DataFrame, close_hour: int = 22, candidates=CANDIDATE_SCHEDULES) -> DataFrame:
    """Per row, the candidate schedule with least waste, then most revenue, then listed first."""
    q, p, ss = F.col("predicted_qty"), F.col("avg_price"), F.col("safety_stock")
    e = F.coalesce(F.col("price_elasticity"), F.lit(-1.0))
    options = []
    for pos, ratios in enumerate(candidates):
        _, waste, revenue, _ = markdown_outcome(q, p, e, ss, ratios, close_hour)
        options.append(
            F.struct(
                waste.alias("waste"),
                (-revenue).alias("neg_revenue"),
                F.lit(pos).alias("pos"),
                F.array(*[F.lit(float(r)) for r in ratios]).alias("schedule"),
                revenue.alias("revenue"),
            )
        )
    best = F.array_min(F.array(*options))
    return forecast.select("forecast_date", "item_category", best.alias("_best")).select(
        "forecast_date",
        "item_category",
        F.col("_best.schedule").alias("opt_discount_schedule"),
        F.col("_best.waste").alias("expected_waste"),
        F.col("_best.revenue").alias("expected_revenue"),
    )
