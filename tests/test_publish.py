"""Results are written as a whole or not at all, and jobs write what the session asks for."""

import pytest
from pyspark.sql import functions as F
from larder.session import scratch_path
from larder.sinks.publish import  long_metrics, publish, published


def rows(spark, *values):
    return spark.createDataFrame([(v, [v, v]) for v in values], "v long, pair array<long>")


def test_newest_complete_run_counts(spark):
    folder = scratch_path(spark, "test-publish")
    with pytest.raises(FileNotFoundError):
        published(spark, folder, "a")
    first = publish(spark, folder, {"a": rows(spark, 1), "b.csv": rows(spark, 2), "c.json": rows(spark, 3)})
    assert [tuple(published(spark, folder, n).first()) for n in "abc"] == [(1, [1, 1]), (2, "[2,2]"), ([3, 3], 3)]

    # the second table of this run can't be written: the value isn't a number
    broken = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("long"))
    with pytest.raises(Exception):
        publish(spark, folder, {"a": rows(spark, 9), "b": broken})
    assert published(spark, folder, "a").first()["v"] == 1
    assert published(spark, folder, "b").first()["v"] == 2

    second = publish(spark, folder, {"a": rows(spark, 4)})
    assert second != first and published(spark, folder, "a").first()["v"] == 4


def test_long_metrics(spark):
    table = spark.createDataFrame([("m", 1, 2.5)], "model string, n int, mae double")
    assert {tuple(r) for r in long_metrics(table, ["model"]).collect()} == {("m", "n", 1.0), ("m", "mae", 2.5)}
