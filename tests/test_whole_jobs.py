"""Returns, access, churn, totals and donation shares against plain Python on small tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from larder.operators import access, churn, customers
from larder.operators.donation import share_surplus
from larder.operators.returns import match_returns

START = dt.datetime(2024, 1, 1)


def test_returns_equal_a_stack(spark):
    rng = random.Random(3)
    lines = []
    for n in range(600):
        when = START + dt.timedelta(hours=rng.randrange(24 * 200))
        quantity = rng.choice([1, 2, 3, 5, 0, -1, -2, -6])
        lines.append((n, when, rng.choice(["Rice", " rice ", "soup", None, " "]), quantity, n / 100 + 1, rng.choice([1, 2, 2, None])))
    expected, piles = Counter(), defaultdict(list)
    times = {line[0]: line[1] for line in lines}
    for n, when, name, quantity, price, customer in sorted(lines, key=lambda line: (line[1], line[0])):
        item = (name or "").strip().lower()
        if customer is None or not item:
            continue
        pile = piles[customer, item]
        pile += [n] * quantity
        for _ in range(-quantity):
            expected[n, customer, item, pile.pop() if pile else None] += 1
    schema = "line_id long, timestamp timestamp_ntz, item_name string, quantity int, price_per_item double, customer_id long"
    found = match_returns(spark.createDataFrame(lines, schema)).collect()
    assert {(r["return_line_id"], r["customer_id"], r["item"], r["purchase_line_id"]): r["units"] for r in found} == expected
    assert len(found) == len(expected)
    for r in found:
        bought = r["purchase_line_id"]
        assert r["days_kept"] == (None if bought is None else (times[r["return_line_id"]] - times[bought]).days)
        assert r["credit"] == (None if bought is None else pytest.approx(r["units"] * (bought / 100 + 1)))


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_access_equals_all_distances(spark):
    rng = random.Random(8)
    areas = [(f"A{i:02}", 40.7 + rng.uniform(-0.1, 0.1), -74 + rng.uniform(-0.1, 0.1)) for i in range(30)]
    areas += [("FAR", -33.0, 151.0), ("POLE", 90.0, 0.0)]
    sites = [(i, 40.7 + rng.uniform(-0.1, 0.1), -74 + rng.uniform(-0.1, 0.1), rng.choice([None, 2.5]), "FRI, MON 9AM") for i in range(60)]
    sites += [(100, *sites[4][1:3], 1.0, None), (3000, -33.0, 151.1, 1.0, "TUE 9AM")]
    area_rows = spark.createDataFrame([(a, a.lower(), x, y) for a, x, y in areas], "nta string, nta_name string, latitude double, longitude double")
    site_rows = spark.createDataFrame(
        [(i, x, y, t, t, d) for i, x, y, t, d in sites],
        "site_id long, latitude double, longitude double, total_days_per_month double, weekly_open_hours double, days string",
    )
    found = {r["nta"]: r for r in access.area_access(area_rows, site_rows).collect()}
    assert len(found) == len(areas)
    for name, *place in areas:
        near = [s for s in sites if km(place, s[1:3]) <= 2]
        nearest = min((round(km(place, s[1:3]), 9), s[0]) for s in sites)
        row = found[name]
        assert row["n_sites"] == len(near)
        assert row["weekly_hours"] == pytest.approx(sum(s[3] or 0 for s in near))
        assert row["open_weekdays"] == (["MON", "FRI"] if any(s[4] for s in near) else [])
        assert (row["nearest_site_id"], row["nearest_km"]) == (nearest[1], pytest.approx(nearest[0], abs=1e-6))
    nowhere = access.area_access(area_rows, site_rows.limit(0)).collect()
    assert all(r["n_sites"] == 0 and r["nearest_km"] is None for r in nowhere)


def test_churn_snapshots(spark):
    days = [(1, 0), (1, 100), (2, 0), (2, 5), (3, 99)]
    tx = spark.createDataFrame([(c, START + dt.timedelta(days=d), 2.0 if d else None) for c, d in days], "customer_id long, timestamp timestamp_ntz, total_price double")
    shots = churn.customer_snapshots(tx)
    found = {(r["snapshot"], r["customer_id"]): (r["recency"], r["frequency"], r["monetary"], r["churned"]) for r in shots.collect()}
    assert found == {
        ("now", 1): (0, 2, 2.0, None), ("now", 2): (95, 2, 2.0, None), ("now", 3): (1, 1, 2.0, None),
        ("past", 1): (10, 1, 0.0, 0), ("past", 2): (5, 2, 2.0, 1),
    }
    one_class = churn.churn_risk(shots.where("customer_id = 2")).collect()
    assert len(one_class) == 2 and all(r["churn_probability"] is None for r in one_class)


def test_sales_totals(spark):
    lines = [(1, "Soup ", 2, 5.0, 7), (1, "soup", -1, None, 7), (2, None, 1, 1.0, None), (2, "soup", 1, 1.0, 8)]
    table = spark.createDataFrame(
        [(START + dt.timedelta(days=31 * (m - 1)), *rest) for m, *rest in lines],
        "timestamp timestamp_ntz, item_category string, quantity int, total_price double, customer_id long",
    )
    segments = spark.createDataFrame([(7, "champions"), (8, "champions")], "customer_id long, segment string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in customers.sales_totals(table, segments).collect()}
    assert found["ALL", "ALL", "ALL"] == (4, 3, 7.0, 2)
    assert found["2024-01", "soup", "champions"] == (2, 1, 5.0, 1)
    assert found["2024-02", "ALL", "ALL"] == (2, 2, 2.0, 1)
    assert found["ALL", "unknown", "walk_in"] == (1, 1, 1.0, 0)
    assert len(found) == 3 + 3 + 2 + 3 + 2 + 2 + 2 + 1  # the three together, then each pair, each one and none


def test_surplus_goes_by_priority(spark):
    ranked = spark.createDataFrame(
        [("b", 0.9, 5), ("a", 0.9, 3), ("a", 0.9, 3), ("c", None, 4), ("d", 0.5, 0), ("e", 0.1, 2)],
        "org_id string, org_priority double, capacity_daily int",
    ).selectExpr("org_id", "org_id as org_name", "'x' as boro", "org_priority", "capacity_daily")
    days = {1: 0, 2: 6, 3: 8, 4: 100}
    surplus = spark.createDataFrame([(START.date() + dt.timedelta(days=d), s) for d, s in days.items()], "forecast_date date, surplus long")
    found = sorted((r["surplus"], r["position"], r["org_id"], r["units"]) for r in share_surplus(surplus, ranked).collect())
    whole = [(1, "a", 3), (2, "b", 5)]
    assert found == [(6, 1, "a", 3), (6, 2, "b", 3), *[(8, *w) for w in whole], *[(100, *w) for w in whole], (100, 3, "e", 2), (100, 4, "c", 4)]


def test_scores_stay_with_their_customers(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "c"), (3, "c"), (4, "d")], "customer_id long, item string")
    found = customers.likely_items(rows)
    # customers' items are dealt out once; sums for each customer and item are not dealt again
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1 and "Exchange hashpartitioning(item" not in plan
    ac = 1 / math.sqrt(4)
    assert {(r["customer_id"], r["rank"], r["item"]): r["score"] for r in found.collect()} == {
        (1, 1, "c"): pytest.approx(2 * ac), (3, 1, "a"): pytest.approx(ac), (3, 2, "b"): pytest.approx(ac)
    }
