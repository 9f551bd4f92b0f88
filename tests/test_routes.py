"""Rounds visit every site once, can't be shortened by reversing stops and stay near the least length."""

import numpy as np
from pyspark.sql import functions as F

from larder.operators import routes
from larder.plans.neighbourhoods import donation_route_run
from larder.sources.tables import read_table


def test_curve_visits_neighbours_in_turn(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    rows = cells.withColumn("place", routes.curve_place(F.col("x"), F.col("y"), bits=3)).orderBy("place").collect()
    assert [r["place"] for r in rows] == list(range(64))
    assert all(abs(a["x"] - b["x"]) + abs(a["y"] - b["y"]) == 1 for a, b in zip(rows, rows[1:]))


def test_rounds_are_short(spark, root):
    plan = donation_route_run(spark, root).toPandas().sort_values(["round", "stop"])
    sites = routes.left_out(read_table(spark, root, "food_sites")).where("reason is null").toPandas().set_index("site_id")
    assert sorted(plan["site_id"]) == sorted(sites.index)
    total = 0.0
    for _, stops in plan.groupby("round"):
        assert stops["stop"].tolist() == list(range(1, len(stops) + 1)) and len(stops) <= 20
        here = sites.loc[stops["site_id"]]
        apart = routes._distances(np.r_[routes.DEPOT[0], here["latitude"]], np.r_[routes.DEPOT[1], here["longitude"]])
        n = len(apart)
        length = lambda order: sum(apart[a, b] for a, b in zip([0, *order], [*order, 0]))
        driven = list(range(1, n))
        assert np.allclose(stops["leg_km"], apart[np.arange(n - 1), np.arange(1, n)])
        for i in range(n - 1):
            for j in range(i + 2, n):
                assert length(driven[:i] + driven[i:j][::-1] + driven[j:]) > length(driven) - 0.001
        total += length(driven)
    apart = routes._distances(np.r_[routes.DEPOT[0], sites["latitude"]], np.r_[routes.DEPOT[1], sites["longitude"]])
    nearest, links, joined = apart[0].copy(), 0.0, np.zeros(len(apart), bool)
    joined[0] = True
    while not joined.all():  # the least total length of links that connect all
        following = np.where(joined, np.inf, nearest).argmin()
        links += nearest[following]
        joined[following] = True
        nearest = np.minimum(nearest, apart[following])
    assert total <= 1.5 * (apart[0].sum() / 10 + links)


def test_sites_that_no_round_visits(spark):
    rows = [(1, 40.7, -74.0), (2, None, -74.0), (3, 95.0, 0.0), (4, 10.0, 10.0), (5, float("nan"), 1.0), (6, 40.7, -74.0)]
    sites = spark.createDataFrame(rows, "site_id long, latitude double, longitude double").withColumn("program", F.lit("p"))
    reasons = {r["site_id"]: r["reason"] for r in routes.left_out(sites).collect()}
    unusable, far = "no usable coordinates", "too far from the depot"
    assert reasons == {1: None, 2: unusable, 3: unusable, 4: far, 5: unusable, 6: None}
    assert {(r["site_id"], r["round"]) for r in routes.plan_rounds(sites).collect()} == {(1, 1), (6, 1)}
    assert routes.plan_rounds(sites.limit(0)).count() == 0
