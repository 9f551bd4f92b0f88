"""Learners fitted side by side over rows that are packed into few partitions."""

import datetime as dt
import threading

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from larder.operators import models
from larder.plans import delivery


def test_chosen_demand_model_takes_rows_as_they_are(spark):
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=d), c, "train" if d < 60 else "validation", 10.0 * (c == "soup") + d % 7) for d in range(80) for c in ("soup", "rice")]
    rows = spark.createDataFrame(days, "date date, item_category string, split string, label double")
    for name in models.NUMERIC_FEATURES:
        rows = rows.selectExpr("*", f"{'CAST(dayofweek(date) AS DOUBLE)' if name == 'dow' else '0D'} AS {name}")
    learners = {"stump": lambda seed: RandomForestRegressor(numTrees=1, maxDepth=1, seed=seed), "boosted": lambda seed: GBTRegressor(maxIter=5, maxDepth=5, seed=seed)}
    table, name, model = models.compare_models(rows, presets=learners)
    found = {r["model"]: r for r in table.collect()}
    assert name == "boosted" and found["boosted"]["chosen"] and not found["stump"]["chosen"]
    assert found["boosted"]["n_val"] == 40
    predicted = model.transform(rows.where("split = 'validation'").repartition(5)).collect()
    assert sum(abs(r["prediction"] - r["label"]) for r in predicted) / 40 == pytest.approx(found["boosted"]["mae"])


def test_delivery_rows_are_packed_for_all_fits(spark, monkeypatch):
    small = lambda: {
        "random_forest": RandomForestRegressor(numTrees=3, maxDepth=3, seed=1, labelCol="label"),
        "gbt_shallow": GBTRegressor(maxIter=3, maxDepth=2, seed=1, labelCol="label"),
    }
    monkeypatch.setattr(delivery, "tree_learners", small)
    zeros = [f"0D AS {c}" for c in delivery.DELIVERY_FEATURES[1:]]
    rows = spark.range(400).repartition(40).selectExpr(
        "id AS order_id", "if(id % 5 = 0, 'test', 'train') AS split", "20D + id % 10 AS label", "CAST(id % 10 AS DOUBLE) AS cost_of_the_order", *zeros
    )
    data = delivery.assembled(rows)
    assert data.rdd.getNumPartitions() == 1 and data.count() == 400
    models_, stacked = delivery.stacked_predictions(data)
    found = {r["order_id"]: abs(r["prediction"] - r["label"]) for r in stacked.collect()}
    assert set(models_) == set(small()) and set(found) == set(range(0, 400, 5))
    assert sum(found.values()) / len(found) < 1
