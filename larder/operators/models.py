"""Demand models: feature frames, MLlib tree ensembles, holdout comparison and a
recursive multi-day forecast.

Training data is the category-day table (one row per category and day), so it is
small next to the sale lines; fitting is MLlib's distributed tree learning. The
recursive forecast keeps the history table on Spark and stores it every day.
"""

from __future__ import annotations

import json
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import demand as dem
from larder.operators.evaluation import regression_metrics
from larder.operators.learning import side_by_side, training_table
from larder.session import stored

NUMERIC_FEATURES = [
    "avg_price", "num_txn", "dow", "is_weekend", "weekofyear", "month", "is_holiday",
    "lag_1", "lag_7", "lag_14", "lag_28",
    "rollmean_7", "rollstd_7", "rollmean_14", "rollstd_14", "rollmean_28", "rollstd_28",
]

# Default learners: two boosted ensembles and a forest.
PRESETS = {
    "gbt_depth6": lambda seed: GBTRegressor(maxDepth=6, stepSize=0.1, maxIter=30, seed=seed),
    "gbt_depth8": lambda seed: GBTRegressor(maxDepth=8, stepSize=0.1, maxIter=20, subsamplingRate=0.8, seed=seed),
    "forest": lambda seed: RandomForestRegressor(numTrees=60, maxDepth=12, seed=seed),
}


def training_rows(daily: DataFrame) -> DataFrame:
    """Model rows with every numeric feature filled by its training mean within the category."""
    frame = dem.training_frame(daily).withColumn("num_txn", F.col("num_txn").cast("double"))
    for c in NUMERIC_FEATURES:
        frame = frame.withColumn(c, F.col(c).cast("double"))
    means = frame.where(F.col("split") == "train").groupBy("item_category").agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in NUMERIC_FEATURES]
    )
    filled = frame.join(means, "item_category", "left")
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mu_{c}"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    ).drop(*[f"_mu_{c}" for c in NUMERIC_FEATURES]).withColumn("label", F.col("total_qty").cast("double"))


def prepared(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The fitted steps that make feature vectors, and ``rows`` with their vectors, ready for many fits."""
    steps = Pipeline(
        stages=[
            StringIndexer(inputCol="item_category", outputCol="_cat_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat_idx"], outputCols=["_cat_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["_cat_vec"], outputCol="features", handleInvalid="keep"),
        ]
    )
    table = training_table(rows, ["date", "item_category"], "demand-rows")
    made = steps.fit(table.where(F.col("split") == "train"))
    return made, made.transform(table)


def evaluate(model, rows: DataFrame) -> dict:
    pred = model.transform(rows).select(F.col("label").alias("y"), F.col("prediction").alias("yhat"))
    return regression_metrics(pred).first().asDict()


def fit_and_score(rows: DataFrame, learners: dict) -> dict:
    """Each learner, by name, fitted on the training rows, with its errors on the validation rows."""
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")

    def trial(learner):
        model = learner.fit(train)
        return model, evaluate(model, valid)

    return side_by_side(rows.sparkSession, learners, trial)


def compare_models(rows: DataFrame, seed: int = 42, presets=None):
    """Fit each preset on the training rows and score the validation rows.

    Returns (metrics DataFrame, name of the chosen model, fitted chosen model). The
    first model with the lowest MAE is chosen; it is not refitted.
    """
    presets = presets or PRESETS
    steps, table = prepared(rows)
    tried = fit_and_score(table, {name: make(seed) for name, make in presets.items()})
    results = [(name, m["mae"], m["rmse"], m["r2"], m["n"]) for name, (_, m) in tried.items()]
    best = min(range(len(results)), key=lambda i: (results[i][1], i))
    spark = rows.sparkSession
    scores = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], i == best) for i, r in enumerate(results)],
        "model string, mae double, rmse double, r2 double, n_val bigint, chosen boolean",
    )
    return scores, results[best][0], PipelineModel([*steps.stages, tried[results[best][0]][0]])


def sample_settings(seed: int = 42, n: int = 12) -> list[tuple[str, dict]]:
    """Twelve random settings per family from fixed ranges, drawn with replacement."""
    rng = random.Random(seed)
    out = []
    for family in ("gbt_depth6", "gbt_depth8", "forest"):
        for _ in range(n):
            if family == "forest":
                p = {"numTrees": rng.choice([20, 40, 60]), "maxDepth": rng.choice([6, 8, 10, 12]),
                     "minInstancesPerNode": rng.choice([1, 2, 5])}
            else:
                p = {"maxIter": rng.choice([10, 20, 30]), "maxDepth": rng.choice([3, 4, 5, 6, 8]),
                     "stepSize": rng.choice([0.03, 0.05, 0.1, 0.2]), "subsamplingRate": rng.choice([0.7, 0.8, 1.0])}
            out.append((family, p))
    return out


def sweep(rows: DataFrame, seed: int = 42, n: int = 12) -> DataFrame:
    settings = sample_settings(seed, n)
    kind = lambda family: RandomForestRegressor if family == "forest" else GBTRegressor
    tried = fit_and_score(prepared(rows)[1], {i: kind(family)(seed=seed, **params) for i, (family, params) in enumerate(settings)})
    results = []
    for i, (family, params) in enumerate(settings):
        m = tried[i][1]
        results.append((family, i % n + 1, json.dumps(params, sort_keys=True), m["mae"], m["rmse"], m["r2"]))
    order = sorted(range(len(results)), key=lambda i: (results[i][3], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return rows.sparkSession.createDataFrame(
        [(*results[i], rank[i]) for i in range(len(results))],
        "family string, trial int, params string, mae double, rmse double, r2 double, rank int",
    )


def recursive_forecast(model, daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast each of the next ``horizon`` days from history, feeding predictions back.

    Each day's features come from the history so far; the clipped prediction is then
    appended as that day's total_qty with the category's price and count carried
    forward. The history is stored every day to keep the plan short.
    """
    holidays = stored(dem.holiday_calendar(daily, horizon), "holidays")
    history = stored(daily.select("date", "item_category", "total_qty", "avg_price", F.col("num_txn").cast("double")), "demand-history")
    last = stored(dem.last_date(daily), "last-sale-date")
    outputs = []
    for step in range(1, horizon + 1):
        target = last.select(F.date_add("_last", step).alias("_t"))
        feats = dem.features_for_date(history, target, holidays)
        pred = model.transform(feats.withColumn("label", F.lit(0.0))).select(
            "item_category",
            "forecast_date",
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_qty"),
            "avg_price",
            "num_txn",
        )
        pred = stored(pred, "day-forecast")
        outputs.append(pred.select("forecast_date", "item_category", "predicted_qty", "avg_price"))
        longer = history.unionByName(
            pred.select(
                F.col("forecast_date").alias("date"),
                "item_category",
                F.col("predicted_qty").alias("total_qty"),
                "avg_price",
                "num_txn",
            ),
            allowMissingColumns=True,
        )
        history = stored(longer, "demand-history")
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
