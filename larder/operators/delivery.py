"""Delivery orders: location matching, flags, road context, distance and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import ellipsoid_km
from larder.operators.names import best_matches, location_points, normalised
from larder.sources.pos import parse_decimal

CITY_CENTRE = (40.7580, -73.9855)
ON_TIME_MINUTES = 25.0
HIGH_COST = 25.0
WEEKEND_VALUES = ("weekend", "saturday", "sunday", "5", "6")


def fuzzy_name_join(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Each order's best location name (score >= 90) and that name's coordinates."""
    points = location_points(locations)
    o = orders.select("order_id", normalised("restaurant_name").alias("name"))
    matches = best_matches(o.select("name"), points.select("name"))
    return (
        o.join(matches.withColumnRenamed("query", "name"), "name", "left")
        .join(points.withColumnRenamed("name", "matched_name"), "matched_name", "left")
        .select("order_id", "matched_name", "latitude", "longitude")
    )


def coordinate_backfill(matched: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill each still-missing coordinate from the exact normalised name's point."""
    points = location_points(locations).select(
        "name", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    names = orders.select("order_id", normalised("restaurant_name").alias("name"))
    return (
        matched.join(names, "order_id")
        .join(points, "name", "left")
        .select(
            "order_id",
            F.coalesce("latitude", "_lat").alias("latitude"),
            F.coalesce("longitude", "_lon").alias("longitude"),
        )
    )


def gazetteer_fill(located: DataFrame, orders: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Orders lacking either coordinate look up 'name, New York, USA' in a gazetteer
    (query, latitude, longitude) and take both coordinates on a hit."""
    text = F.concat_ws(", ", F.trim("restaurant_name"), F.lit("New York"), F.lit("USA"))
    names = orders.select("order_id", F.lower(F.trim(text)).alias("query"))
    # one place for each text in any case, so that orders never multiply
    known = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    places = known.groupBy(F.lower(F.trim("query")).alias("query")).agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
    g = places.select("query", F.col("_p.latitude").alias("_glat"), F.col("_p.longitude").alias("_glon"))
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    hit = F.col("_glat").isNotNull() & F.col("_glon").isNotNull()
    return (
        located.join(names, "order_id")
        .join(g, "query", "left")
        .select(
            "order_id",
            F.when(missing & hit, F.col("_glat")).otherwise(F.col("latitude")).alias("latitude"),
            F.when(missing & hit, F.col("_glon")).otherwise(F.col("longitude")).alias("longitude"),
        )
    )


def order_rollup(orders: DataFrame) -> DataFrame:
    """One row per order and cuisine: summed cost, mean times, first non-null attributes, row count."""
    return orders.groupBy("order_id", "cuisine_type").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.first("restaurant_name", ignorenulls=True).alias("restaurant_name"),
        F.first("day_of_the_week", ignorenulls=True).alias("day_of_the_week"),
        F.first("rating", ignorenulls=True).alias("rating"),
        F.sum("cost_of_the_order").alias("cost"),
        F.avg("food_preparation_time").alias("food_preparation_time"),
        F.avg("delivery_time").alias("delivery_time"),
        F.count(F.lit(1)).alias("order_count"),
    )


def order_flag_columns() -> dict[str, F.Column]:
    rating_value = F.coalesce(parse_decimal(F.col("rating")), F.lit(0.0))
    return {
        "is_weekend": F.lower(F.col("day_of_the_week")).isin(*WEEKEND_VALUES).cast("int"),
        "rating_value": rating_value,
        "rating_given_flag": (rating_value != 0).cast("int"),
        "high_cost_flag": F.coalesce((F.col("cost_of_the_order") > HIGH_COST).cast("int"), F.lit(0)),
        "on_time": (F.col("delivery_time") <= ON_TIME_MINUTES).cast("int"),
    }


def order_flags(orders: DataFrame) -> DataFrame:
    flags = order_flag_columns()
    return orders.select("order_id", *[c.alias(n) for n, c in flags.items()])


def road_type_label(highway: F.Column) -> F.Column:
    """A list literal such as "['primary', 'tertiary']" -> 'primary, tertiary'; a tag stays."""
    t = F.trim(highway)
    parsed = F.from_json(t, "array<string>", {"allowSingleQuotes": "true"})
    return F.when(t.startswith("[") & parsed.isNotNull(), F.array_join(parsed, ", ")).otherwise(highway)


def road_type_labels(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v", "key", "length", road_type_label(F.col("highway")).alias("label"))


def road_type_stats(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean_length")
    )


def ranked_top(df: DataFrame, order, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def road_context(edges: DataFrame) -> DataFrame:
    """One row: mean segment length, commonest road type label (smallest on ties), edge count."""
    labels = road_type_labels(edges)
    top = (
        road_type_stats(labels)
        .agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("top_road_type"))
    )
    base = edges.agg(F.avg("length").alias("avg_road_length"), F.count(F.lit(1)).alias("n_edges"))
    return base.crossJoin(top).select("avg_road_length", "top_road_type", F.col("n_edges").cast("long"))


def mode_value(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One-row table with the most frequent non-null value of ``col`` (smallest on ties)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias(alias))
    )


def distance_to_center(located: DataFrame, centre=CITY_CENTRE) -> DataFrame:
    rows = located.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # once for each place, as many orders come from the same restaurant
    places = rows.select("latitude", "longitude").distinct()
    far = places.withColumn("distance_km", ellipsoid_km(F.col("latitude"), F.col("longitude"), *centre))
    return rows.join(far, ["latitude", "longitude"]).select("order_id", "distance_km")


def holdout_split(orders: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """'test' or 'train' as a fixed function of (order_id, seed): stable across runs,
    partitionings and subsets."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1_000_000))
    return orders.select(
        "order_id", F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train").alias("split")
    )


def standin_predictions(orders: DataFrame) -> DataFrame:
    """Two simple predictors of delivery minutes for evaluating the metric jobs:
    the mean delivery time of the same weekday value, and 0.8 x preparation time."""
    rows = orders.where(F.col("delivery_time").isNotNull())
    day_mean = rows.groupBy("day_of_the_week").agg(F.avg("delivery_time").alias("yhat"))
    a = rows.join(day_mean, "day_of_the_week").select(
        "order_id", F.lit("day_mean").alias("model"), F.col("delivery_time").alias("y"), "yhat"
    )
    b = rows.select(
        "order_id",
        F.lit("prep_scaled").alias("model"),
        F.col("delivery_time").alias("y"),
        (0.8 * F.col("food_preparation_time")).alias("yhat"),
    )
    return a.unionByName(b)
