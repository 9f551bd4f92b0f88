"""Small hand-built inputs with known answers, including awkward rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.functions.calendar import is_observed_holiday
from larder.functions.places import schedule_columns
from larder.functions.ranking import exact_quantiles, rank_bin, running_totals
from larder.operators import density, pricing, products
from larder.sources.pos import pos_ingest


def test_rank_bins_are_not_ntile(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 8)], "id long, v long")
    ranked = running_totals(df, ["v", "id"]).select("id", rank_bin(F.col("_through"), F.col("_total"), 5).alias("b"))
    assert [r.b for r in ranked.orderBy("id").collect()] == [1, 1, 2, 3, 4, 5, 5]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, size=301)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", {"a": 0.01, "b": 0.5, "c": 0.99}).first()
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    for name, p in (("a", 0.01), ("b", 0.5), ("c", 0.99)):
        assert got[name] == pytest.approx(np.quantile(clean, p))


def test_exact_quantiles_by_group_of_wide_values(spark):
    """Values of all sizes and signs, in groups of which one has no name, one a single value and one none."""
    rng = np.random.default_rng(4)
    groups = {"a": [*(rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400)), 0.0, -0.0], None: [2.0**k for k in range(-20, 20)], "one": [7.5], "none": [None]}
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, own in groups.items() for v in own], "g string, v double")
    found = {r["g"]: r for r in exact_quantiles(df, "v", {"low": 0.0, "q": 0.37, "high": 1.0}, by=["g"]).collect()}
    assert set(found) == {"a", None, "one"}
    for g, r in found.items():
        assert (r["low"], r["high"]) == (min(groups[g]), max(groups[g]))
        assert r["q"] == pytest.approx(np.quantile(groups[g], 0.37), rel=1e-12)


def test_pos_ingest_conversions(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1, 12), "A", "Cat", "x", "1.50"),
        (2, dt.datetime(2024, 1, 1, 12), "B", "Cat", "2.9", " 2 "),
        (3, dt.datetime(2024, 1, 1, 12), "C", "Cat", "-3", "n/a"),
        (4, dt.datetime(2024, 1, 1, 12), "D", "Cat", None, "$3.49"),
        (5, dt.datetime(2024, 1, 1, 12), "E", "Cat", "", "4"),
    ]
    df = spark.createDataFrame(rows, "line_id long, timestamp timestamp_ntz, item_name string, item_category string, quantity string, price_per_item string")
    out = {r.line_id: (r.quantity, r.price_per_item) for r in pos_ingest(df).collect()}
    assert out == {1: (0, 1.5), 2: (2, 2.0), 5: (0, 4.0)}


def test_pos_ingest_requires_columns(spark):
    df = spark.createDataFrame([(1, "a")], "line_id long, item_name string")
    with pytest.raises(ValueError):
        pos_ingest(df)


def test_holidays_2021(spark):
    days = spark.range(0, 365).select(F.date_add(F.lit(dt.date(2021, 1, 1)), F.col("id").cast("int")).alias("d"))
    flagged = {r.d for r in days.where(is_observed_holiday(F.col("d")) == 1).collect()}
    for d in ("2021-06-18", "2021-07-05", "2021-11-26", "2021-12-24", "2021-12-31"):
        assert dt.date.fromisoformat(d) in flagged
    for d in ("2021-07-04", "2021-12-25"):
        assert dt.date.fromisoformat(d) not in flagged


def test_markdown_examples(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "c", 72.0, 10.0, -1.0, 20.0)],
                               "forecast_date date, item_category string, predicted_qty double, avg_price double, price_elasticity double, safety_stock double")
    plan = pricing.stock_plan(df).first()
    assert plan.expected_demand_post_discounts == pytest.approx(83.5)
    assert plan.recommended_stock == 92
    assert plan.expected_waste == pytest.approx(8.5)
    df2 = df.withColumn("price_elasticity", F.lit(-2.0)).withColumn("safety_stock", F.lit(10.0))
    best = pricing.markdown_choice(df2).first()
    assert best.opt_discount_schedule == [0.7, 0.5, 0.3]
    assert best.expected_revenue == pytest.approx(901.43, abs=0.01)


def test_safety_stock_example(spark):
    df = spark.createDataFrame([(0.0, 2.0), (4.0, 2.0)], "y double, yhat double")
    assert pricing.safety_stock(df).first().safety_stock == pytest.approx(3.2897, abs=1e-4)
    with pytest.raises(ValueError):
        pricing.safety_stock(df, service_level=1.0)


@pytest.mark.parametrize(
    "text,days,weeks,hours",
    [
        ("MON-FRI 9AM-5PM", ["MON", "TUE", "WED", "THU", "FRI"], [1, 2, 3, 4], ["9AM-5PM"]),
        ("TUE (1,3) 9-11AM & 2-4PM", ["TUE"], [1, 3], ["9-11AM", "2-4PM"]),
        ("fri-mon 10am to 2pm", ["MON", "FRI", "SAT", "SUN"], [1, 2, 3, 4], ["10AM - 2PM"]),
        ("BY APPOINTMENT", [], [1, 2, 3, 4], ["APPOINTMENT"]),
        ("MON", [], [], []),
        ("", [], [], []),
        (None, [], [], []),
    ],
)
def test_schedule_parsing(spark, text, days, weeks, hours):
    df = spark.createDataFrame([(text,)], "days string")
    row = df.select(*[c.alias(n) for n, c in schedule_columns(F.col("days")).items()]).first()
    assert (row.days_list, row.weeks_list, row.hours_list) == (days, weeks, hours)


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(0, 0.01, (40, 2)), rng.normal(0.2, 0.01, (30, 2)), rng.uniform(-1, 1, (15, 2))])
    # repeated positions on purpose
    pts = np.vstack([pts, pts[:5]])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = {r.id: (r.label, r.is_core) for r in density.dbscan_euclidean(df, "id", ["x", "y"], 0.02, 5).collect()}
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    core = (d <= 0.02).sum(1) >= 5
    comp = -np.ones(len(pts), dtype=int)
    for i in np.where(core)[0]:
        if comp[i] >= 0:
            continue
        stack, comp[i] = [i], i
        while stack:
            j = stack.pop()
            for k in np.where((d[j] <= 0.02) & core & (comp < 0))[0]:
                comp[k] = i
                stack.append(k)
    label = comp.copy()
    for i in np.where(~core)[0]:
        near = np.where((d[i] <= 0.02) & core)[0]
        if len(near):
            label[i] = comp[near.min()]
    firsts = sorted({min(np.where(label == c)[0]) for c in set(label) if c >= 0})
    number = {label[f]: n for n, f in enumerate(firsts)}
    want = {i: (number.get(label[i], -1), bool(core[i])) for i in range(len(pts))}
    assert got == want


def test_constant_prices_have_no_elasticity(spark):
    rows = spark.range(20_000).select(
        F.lit(1).alias("meal_id"), F.lit(136.83).alias("checkout_price"), (F.col("id") % 97 + 1).alias("num_orders"), F.lit("Beverages").alias("category")
    )
    assert pricing.global_elasticity(rows).first().elasticity is None
    assert pricing.panel_elasticity(rows).count() == 0


def test_huge_quantity_counts_as_unusable(spark):
    from larder.sources.pos import truncated_int

    df = spark.createDataFrame([("99999999999",), ("2.9",), ("x",)], "q string")
    assert [r[0] for r in df.select(truncated_int(F.col("q"))).collect()] == [0, 2, 0]


def test_checkpoint_folder_has_to_be_named(spark):
    from unittest.mock import MagicMock

    from larder.session import checkpoint_root

    bare = MagicMock()
    bare.sparkContext.getCheckpointDir.return_value = None
    bare.sparkContext.getConf.return_value.get.return_value = None
    bare.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(bare)
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("block_items", [7, 2000])
def test_nearest_items_match_a_dense_calculation(spark, block_items):
    rng = np.random.default_rng(5)
    dense = rng.integers(0, 3, size=(40, 6)) * (rng.random((40, 6)) < 0.5)
    dense[10:20] = dense[0]  # ties: ten items with one text
    dense[0, 0] = dense[10:20, 0] = 1
    norms = np.linalg.norm(dense, axis=1)
    unit = dense / np.where(norms == 0, 1, norms)[:, None]
    codes = [f"c{k:02d}" for k in range(40)]
    rows = [(codes[i], f"t{j}", float(unit[i, j])) for i in range(40) for j in range(6) if unit[i, j]]
    items = spark.createDataFrame([(c, c.upper()) for c in codes], "code string, product_name string")
    found = products.nearest_items(spark.createDataFrame(rows, "code string, term string, weight double"), block_items=block_items)
    got = {(r.src, r.rank): (r.dst, r.dst_name, round(r.score, 9)) for r in products.similar_items(found, items).collect()}
    cosine = np.round(unit @ unit.T, 12)
    expected = {}
    for i, src in enumerate(codes):
        others = sorted((-cosine[i, j], codes[j]) for j in range(40) if j != i)[:5]
        expected |= {(src, k + 1): (dst, dst.upper(), round(-score, 9) + 0.0) for k, (score, dst) in enumerate(others)}
    assert got == expected


def test_hybrid_vectors_give_the_mean_of_both_cosines(spark):
    weights = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 0.6), ("b", "y", 0.8)], "code string, term string, weight double")
    dense = spark.createDataFrame([("a", [2.0, 0.0]), ("b", [1.0, 1.0]), ("c", [0.0, 0.0])], "code string, embedding array<float>")
    found = {(r.src, r.dst): r.score for r in products.nearest_items(products.hybrid_weights(weights, dense)).collect()}
    assert found == {pair: pytest.approx((0.6 + 0.5**0.5) / 2) for pair in (("a", "b"), ("b", "a"))}


def test_nearest_items_of_an_empty_table(spark):
    assert products.nearest_items(spark.createDataFrame([], "code string, term string, weight double")).count() == 0
