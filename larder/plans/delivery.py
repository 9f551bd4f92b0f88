"""Delivery jobs over a folder of tables: matching, features, summaries and metrics."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import delivery as dl
from larder.operators import evaluation as ev
from larder.operators import profile
from larder.operators.attribution import feature_attribution as explained
from larder.operators.learning import side_by_side, training_table
from larder.session import stored
from larder.sinks.publish import delivers, long_metrics
from larder.sources.tables import read_table

NUMERIC_DELIVERY = ["cost_of_the_order", "food_preparation_time", "delivery_time"]

# DuckDB statement: order and cuisine roll-up.
ORDER_ROLLUP_SQL = """
SELECT order_id, cuisine_type, first(customer_id) AS customer_id, first(restaurant_name) AS restaurant_name,
  first(day_of_the_week) AS day_of_the_week, first(rating) AS rating, sum(cost_of_the_order) AS cost,
  avg(food_preparation_time) AS food_preparation_time, avg(delivery_time) AS delivery_time, count(*) AS order_count
FROM deliveries GROUP BY order_id, cuisine_type
"""

# DuckDB statement: weekend, rating, cost and on-time flags.
ORDER_FLAGS_SQL = r"""
SELECT order_id,
  CAST(lower(day_of_the_week) IN ('weekend', 'saturday', 'sunday', '5', '6') AS INTEGER) AS is_weekend,
  coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(trim(rating) AS DOUBLE) END, 0) AS rating_value,
  CAST(coalesce(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(trim(rating) AS DOUBLE) END, 0) <> 0 AS INTEGER) AS rating_given_flag,
  CAST(coalesce(cost_of_the_order > 25, false) AS INTEGER) AS high_cost_flag,
  CAST(delivery_time <= 25 AS INTEGER) AS on_time
FROM deliveries
"""

# DuckDB statement: mean delivery time per weekday value.
DELIVERY_TIME_BY_DAY_SQL = """
SELECT day_of_the_week, avg(delivery_time) AS mean_delivery_time, count(*) AS n FROM deliveries GROUP BY 1
"""

# DuckDB statement: the ten costliest cuisines.
CUISINE_COST_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_cost DESC, cuisine_type) AS INTEGER) AS rank, * FROM (
  SELECT cuisine_type, avg(cost_of_the_order) AS mean_cost, avg(food_preparation_time) AS mean_preparation_time,
    avg(delivery_time) AS mean_delivery_time FROM deliveries GROUP BY 1 ORDER BY mean_cost DESC, cuisine_type LIMIT 10)
"""

# DuckDB statement: rating frequencies.
RATING_COUNTS_SQL = "SELECT rating, count(*) AS n FROM deliveries WHERE rating IS NOT NULL GROUP BY rating"

# DuckDB statement: numeric summaries of the delivery columns.
NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, min({c}) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max
  FROM deliveries"""
    for c in NUMERIC_DELIVERY
)

# DuckDB statement: road type labels (list literals joined with ', ').
ROAD_TYPE_LABELS_SQL = """
SELECT u, v, key, length, CASE WHEN starts_with(trim(highway), '[')
  THEN array_to_string(list_transform(string_split(regexp_replace(trim(highway), '^\\[|\\]$', '', 'g'), ','),
        lambda x: trim(trim(x), '''')), ', ')
  ELSE highway END AS label FROM road_edges
"""

# DuckDB statement: the 20 commonest road types.
TOP_ROAD_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n, mean_length FROM (
  SELECT label, count(*) AS n, avg(length) AS mean_length FROM ({ROAD_TYPE_LABELS_SQL}) WHERE label IS NOT NULL
  GROUP BY label ORDER BY n DESC, label LIMIT 20)
"""

# DuckDB statement: the 10 road types with the longest mean segment.
LONGEST_ROAD_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_length DESC, label) AS INTEGER) AS rank, label, n, mean_length FROM (
  SELECT label, count(*) AS n, avg(length) AS mean_length FROM ({ROAD_TYPE_LABELS_SQL}) WHERE label IS NOT NULL
  GROUP BY label ORDER BY mean_length DESC, label LIMIT 10)
"""

# DuckDB statement: classification counts of the two stand-in predictors.
STANDIN_SQL = """
WITH r AS (SELECT * FROM deliveries WHERE delivery_time IS NOT NULL),
p AS (SELECT r.order_id, 'day_mean' AS model, r.delivery_time AS y, d.m AS yhat FROM r
        JOIN (SELECT day_of_the_week, avg(delivery_time) AS m FROM r GROUP BY 1) d USING (day_of_the_week)
      UNION ALL SELECT order_id, 'prep_scaled', delivery_time, 0.8 * food_preparation_time FROM r)
"""
CONFUSION_METRICS_SQL = STANDIN_SQL + """
, c AS (SELECT model, count(*) FILTER (WHERE y > 25 AND yhat > 25) AS tn, count(*) FILTER (WHERE y > 25 AND yhat <= 25) AS fp,
   count(*) FILTER (WHERE y <= 25 AND yhat > 25) AS fn, count(*) FILTER (WHERE y <= 25 AND yhat <= 25) AS tp FROM p GROUP BY model),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
   CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT model, tn, fp, fn, tp, CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0 END AS accuracy,
  precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""
ROC_PR_SQL = STANDIN_SQL + """
, l AS (SELECT model, -yhat AS s, (y <= 25) AS pos FROM p),
auc AS (SELECT a.model, (sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
          / (count(*)))::DOUBLE AS roc_auc
        FROM l a JOIN l b ON a.model = b.model AND a.pos AND NOT b.pos GROUP BY a.model),
d AS (SELECT model, s, count(*) FILTER (WHERE pos) AS np, count(*) AS nall FROM l GROUP BY model, s),
cum AS (SELECT model, s, np, sum(np) OVER (PARTITION BY model ORDER BY s DESC) AS tp,
        sum(nall) OVER (PARTITION BY model ORDER BY s DESC) AS k, sum(np) OVER (PARTITION BY model) AS P FROM d),
ap AS (SELECT model, sum(np / P * tp / k) AS average_precision FROM cum GROUP BY model)
SELECT ap.model, auc.roc_auc, ap.average_precision FROM ap LEFT JOIN auc USING (model)
"""
CLASS_BALANCE_SQL = """
SELECT CAST(delivery_time <= 25 AS INTEGER) AS on_time, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share FROM deliveries WHERE delivery_time IS NOT NULL GROUP BY 1
"""


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restaurant_locations")


def fuzzy_name_join(spark: SparkSession, root: str) -> DataFrame:
    return dl.fuzzy_name_join(orders(spark, root), locations(spark, root))


def located_orders(spark: SparkSession, root: str) -> DataFrame:
    o, loc = orders(spark, root), locations(spark, root)
    return dl.coordinate_backfill(dl.fuzzy_name_join(o, loc), o, loc)


def coordinate_backfill(spark: SparkSession, root: str) -> DataFrame:
    return located_orders(spark, root)


def gazetteer_fill(spark: SparkSession, root: str) -> DataFrame:
    """Orders still without coordinates, looked up in the table of places by query text."""
    return dl.gazetteer_fill(located_orders(spark, root), orders(spark, root), read_table(spark, root, "gazetteer"))


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return dl.order_rollup(orders(spark, root))


def road_type_labels(spark: SparkSession, root: str) -> DataFrame:
    return dl.road_type_labels(read_table(spark, root, "road_edges"))


def top_road_types(spark: SparkSession, root: str) -> DataFrame:
    stats = dl.road_type_stats(road_type_labels(spark, root))
    return dl.ranked_top(stats, [F.desc("n"), F.asc("label")], 20).select("rank", "label", F.col("n").cast("long"), "mean_length")


def longest_road_types(spark: SparkSession, root: str) -> DataFrame:
    stats = dl.road_type_stats(road_type_labels(spark, root))
    return dl.ranked_top(stats, [F.desc("mean_length"), F.asc("label")], 10).select(
        "rank", "label", F.col("n").cast("long"), "mean_length"
    )


def road_context(spark: SparkSession, root: str) -> DataFrame:
    return dl.road_context(read_table(spark, root, "road_edges"))


def distance_to_center(spark: SparkSession, root: str) -> DataFrame:
    return dl.distance_to_center(located_orders(spark, root))


def delivery_time_by_day(spark: SparkSession, root: str) -> DataFrame:
    return (
        orders(spark, root)
        .groupBy("day_of_the_week")
        .agg(F.avg("delivery_time").alias("mean_delivery_time"), F.count(F.lit(1)).alias("n"))
        .orderBy("mean_delivery_time", "day_of_the_week")
    )


def cuisine_cost_profile(spark: SparkSession, root: str) -> DataFrame:
    stats = orders(spark, root).groupBy("cuisine_type").agg(
        F.avg("cost_of_the_order").alias("mean_cost"),
        F.avg("food_preparation_time").alias("mean_preparation_time"),
        F.avg("delivery_time").alias("mean_delivery_time"),
    )
    return dl.ranked_top(stats, [F.desc("mean_cost"), F.asc("cuisine_type")], 10)


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(orders(spark, root), "rating").orderBy(F.desc("n"), "rating")


def order_flags(spark: SparkSession, root: str) -> DataFrame:
    return dl.order_flags(orders(spark, root))


@delivers()
def class_balance(spark: SparkSession, root: str) -> DataFrame:
    flags = dl.order_flags(orders(spark, root)).where(F.col("on_time").isNotNull())
    total = flags.agg(F.count(F.lit(1)).alias("_t"))
    return (
        flags.groupBy("on_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .crossJoin(F.broadcast(total))
        .select("on_time", "n", (F.col("n") / F.col("_t")).alias("share"))
    )


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return dl.holdout_split(orders(spark, root))


def impute_mean_mode(spark: SparkSession, root: str) -> DataFrame:
    return profile.impute_mean_mode(orders(spark, root), keys=["order_id", "customer_id"])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(orders(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_summary(orders(spark, root), NUMERIC_DELIVERY)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(orders(spark, root), NUMERIC_DELIVERY)


@delivers()
def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Train-mean predictor of delivery minutes: MAE and RMSE on train and test."""
    o = orders(spark, root).where(F.col("delivery_time").isNotNull())
    rows = o.join(dl.holdout_split(o), "order_id")
    mean = rows.where(F.col("split") == "train").agg(F.avg("delivery_time").alias("yhat"))
    pred = rows.crossJoin(F.broadcast(mean)).select("split", F.col("delivery_time").alias("y"), "yhat")
    return ev.regression_metrics(pred, by=["split"]).select("split", "mae", "rmse", "n")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return dl.standin_predictions(orders(spark, root))


@delivers()
def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_metrics(predictions(spark, root))


@delivers(curve_points=lambda spark, root, table: ev.curve_points(predictions(spark, root)))
def roc_pr(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_pr(predictions(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ev.best_threshold(predictions(spark, root))


@delivers(
    matched_orders=lambda spark, root, table: located_orders(spark, root),
    left_out=lambda spark, root, table: orders(spark, root).join(table, "order_id", "left_anti"),
)
def delivery_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Orders with both coordinates, flags, popular-cuisine flag, road context and distance."""
    o = orders(spark, root)
    located = located_orders(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    popular = dl.mode_value(o, "cuisine_type", "_popular")
    ctx = dl.road_context(read_table(spark, root, "road_edges")).select("avg_road_length", "top_road_type")
    dist = dl.distance_to_center(located)
    flags = dl.order_flag_columns()
    base = o.join(located, "order_id").join(dist, "order_id", "left")
    return (
        base.crossJoin(F.broadcast(popular))
        .crossJoin(F.broadcast(ctx))
        .select(
            "order_id",
            "customer_id",
            "restaurant_name",
            "cuisine_type",
            "cost_of_the_order",
            "food_preparation_time",
            "delivery_time",
            "latitude",
            "longitude",
            *[c.alias(n) for n, c in flags.items()],
            F.coalesce((F.col("cuisine_type") == F.col("_popular")).cast("int"), F.lit(0)).alias("is_popular_cuisine"),
            "avg_road_length",
            "top_road_type",
            "distance_km",
        )
    )


DELIVERY_FEATURES = [
    "cost_of_the_order", "food_preparation_time", "is_weekend", "avg_road_length", "is_popular_cuisine",
    "chain_flag", "distance_km", "rating_given_flag", "high_cost_flag",
]


def delivery_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature-table orders with a delivery time, split 80/20, features filled with the training mean."""
    feats = delivery_feature_table(spark, root).where(F.col("delivery_time").isNotNull())
    feats = feats.withColumn("chain_flag", F.lit(0.0)).join(dl.holdout_split(feats), "order_id")
    for c in DELIVERY_FEATURES:
        feats = feats.withColumn(c, F.col(c).cast("double"))
    means = feats.where(F.col("split") == "train").agg(*[F.avg(c).alias(f"_mu_{c}") for c in DELIVERY_FEATURES])
    filled = feats.crossJoin(F.broadcast(means)).withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mu_{c}"), F.lit(0.0)) for c in DELIVERY_FEATURES}
    )
    return filled.select("order_id", "split", F.col("delivery_time").alias("label"), *DELIVERY_FEATURES)


def tree_learners() -> dict:
    """The tree models that are compared, and that the stacked model rests on."""
    settings = {"seed": 42, "labelCol": "label"}
    return {
        "random_forest": RandomForestRegressor(numTrees=200, maxDepth=10, **settings),
        "gbt_shallow": GBTRegressor(maxDepth=4, stepSize=0.1, maxIter=200, **settings),
        "gbt_deep": GBTRegressor(maxDepth=6, stepSize=0.05, maxIter=300, **settings),
    }


def fitted(spark: SparkSession, jobs: dict) -> dict:
    """Fits learners side by side: ``jobs`` has a (learner, rows) for each name."""
    return side_by_side(spark, jobs, lambda job: job[0].fit(job[1]))


def assembled(rows: DataFrame) -> DataFrame:
    """Rows as learners take them, kept in memory since each fit reads them many times."""
    made = VectorAssembler(inputCols=DELIVERY_FEATURES, outputCol="features").transform(rows)
    return training_table(made, ["order_id"], "delivery-rows")


def stacked_predictions(data: DataFrame, folds: int = 5) -> tuple[dict, DataFrame]:
    """The tree models fitted on all training rows, and the stacked model's predictions for test rows.

    A ridge regression (penalty 1) on scaled predictions of the tree models plus the raw features.
    What it learns from are predictions for rows that the models haven't seen. Folds are a hash of the
    order id, so they are repeatable and need no sort.
    """
    spark, train = data.sparkSession, data.where("split = 'train'")
    fold = F.pmod(F.xxhash64(F.lit(7), F.col("order_id")), F.lit(folds))
    jobs = {(k, name): (learner, train.where(fold != k)) for k in range(folds) for name, learner in tree_learners().items()}
    models = fitted(spark, jobs | {(None, name): (learner, train) for name, learner in tree_learners().items()})
    names = list(tree_learners())

    def predicted(rows: DataFrame, k: int | None) -> DataFrame:
        for name in names:
            rows = models[k, name].transform(rows).withColumnRenamed("prediction", f"p_{name}")
        return rows

    seen = predicted(train.where(fold == 0), 0)
    for k in range(1, folds):
        seen = seen.unionByName(predicted(train.where(fold == k), k))
    assemble = VectorAssembler(inputCols=[f"p_{n}" for n in names] + DELIVERY_FEATURES, outputCol="_raw")
    seen = stored(assemble.transform(seen).select("order_id", "label", "_raw"), "stack-training")
    scaler = StandardScaler(inputCol="_raw", outputCol="_stack", withMean=True, withStd=True).fit(seen)
    ridge = LinearRegression(featuresCol="_stack", labelCol="label", regParam=1.0 / max(seen.count(), 1), elasticNetParam=0.0, standardization=False)
    unseen = assemble.transform(predicted(data.where("split = 'test'"), None))
    out = ridge.fit(scaler.transform(seen)).transform(scaler.transform(unseen))
    return {name: models[None, name] for name in names}, out.select("order_id", "split", "label", "prediction")


@delivers(
    metrics__json=lambda spark, root, table: table,
    long_metrics=lambda spark, root, table: long_metrics(table, ["model", "split"]),
    confusion=lambda spark, root, table: table.where("split = 'test'").select("model", "tn", "fp", "fn", "tp"),
    curves=lambda spark, root, table: table.where("split = 'test'").select("model", "roc_auc", "average_precision"),
)
def delivery_time_models(spark: SparkSession, root: str) -> DataFrame:
    """Train-mean baseline, a forest, two boosted models and a stacked one on the 80/20 split; regression
    metrics per model and split, and on-time classification metrics on the test rows."""
    data = assembled(delivery_model_rows(spark, root))
    models, stacked = stacked_predictions(data)
    mean = data.where("split = 'train'").agg(F.avg("label").alias("prediction"))
    named = {"mean_baseline": data.crossJoin(F.broadcast(mean)), "stacked_model": stacked} | {n: m.transform(data) for n, m in models.items()}
    preds = None
    for name, rows in named.items():
        part = rows.select(F.lit(name).alias("model"), "split", F.col("label").alias("y"), F.col("prediction").alias("yhat"))
        preds = part if preds is None else preds.unionByName(part)
    preds = stored(preds, "delivery-predictions")
    data.unpersist()
    reg = ev.regression_metrics(preds, by=["model", "split"]).select("model", "split", "mae", "rmse", "r2")
    test = preds.where(F.col("split") == "test")
    cls = ev.confusion_metrics(test).join(ev.roc_pr(test), "model").withColumn("split", F.lit("test"))
    return reg.join(cls, ["model", "split"], "left").select(
        "model", "split", "mae", "rmse", "r2", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
        "roc_auc", "average_precision",
    )


def stacked_model(spark: SparkSession, root: str) -> DataFrame:
    """Delivery minutes of each test order as the stacked model predicts them."""
    return stacked_predictions(assembled(delivery_model_rows(spark, root)))[1].select("order_id", "prediction")


def feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    """What each of the nine features adds to each test order's predicted delivery time.

    Explains the tree model with the lowest mean absolute error on the test orders.
    """
    data = assembled(delivery_model_rows(spark, root))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    models = fitted(spark, {name: (learner, train) for name, learner in tree_learners().items()})
    error = {name: m.transform(test).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0] for name, m in models.items()}
    best = min(error, key=lambda name: (error[name] is None, error[name], name))
    return explained(test, "order_id", DELIVERY_FEATURES, models[best], train)
