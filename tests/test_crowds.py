"""Jobs over crowded places and many items: right results without making a row of each pair."""

import numpy as np
import pytest

from larder.operators import access, density, products


def _weights(spark, items=60, terms=8):
    rng = np.random.default_rng(11)
    dense = rng.random((items, terms)) * (rng.random((items, terms)) < 0.3)
    dense /= np.maximum(np.linalg.norm(dense, axis=1), 1e-9)[:, None]
    rows = [(f"c{i:02d}", f"t{j}", float(dense[i, j])) for i in range(items) for j in range(terms) if dense[i, j]]
    return dense, spark.createDataFrame(rows, "code string, term string, weight double")


@pytest.mark.parametrize("tile", [3, 1000])
def test_items_go_to_few_blocks_and_all_are_compared(spark, tile):
    dense, weights = _weights(spark)
    known = int((dense.sum(axis=1) > 0).sum())
    few = products._block_pairs(weights, lambda items: 12, 1).count()
    assert few.groupBy().sum("count").first()[0] == 12 * known
    got = {}
    for r in products.nearest_items(weights, n=2, block_items=1, tile=tile).collect():
        got.setdefault(r.src, []).append((-r.score, r.dst))
    cosine = np.round(dense @ dense.T, 12)
    for i in range(len(dense)):
        best = sorted((-cosine[i, j], f"c{j:02d}") for j in range(len(dense)) if j != i and cosine[i, j] > 0)[:2]
        assert [dst for _, dst in sorted(got.get(f"c{i:02d}", []))[:2]] == [dst for _, dst in best]


def test_cosine_pairs_join_no_terms(spark):
    dense, weights = _weights(spark)
    pairs = products.cosine_pairs(weights, block_items=25)
    assert "Join" not in pairs._jdf.queryExecution().toString()
    cosine = dense @ dense.T
    np.fill_diagonal(cosine, 0)
    expected = {(f"c{i:02d}", f"c{j:02d}"): cosine[i, j] for i, j in zip(*np.nonzero(cosine > 0))}
    assert {(r.src, r.dst): r.score for r in pairs.collect()} == pytest.approx(expected)


def test_crowded_places_are_clustered_without_their_pairs(spark, monkeypatch):
    """Two crowds whose only link is a pair of inner points, a third beyond reach, and a lone point."""
    rng = np.random.default_rng(3)
    crowd = lambda x, y: np.column_stack([rng.uniform(x, x + 0.3, 300), rng.uniform(y, y + 0.6, 300)])
    points = np.vstack([crowd(0.0, 0.0), crowd(1.35, 0.0), [[0.33, 0.3], [1.32, 0.3]], crowd(5.0, 5.0), [[9.0, 0.0]]])
    sizes, stored = {}, density.stored

    def counted(df, name):
        out = stored(df, name)
        sizes[name] = max(sizes.get(name, 0), out.count())
        return out

    monkeypatch.setattr(density, "stored", counted)
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, x double, y double")
    labels = {r.id: r.label for r in density.dbscan_euclidean(table, "id", ["x", "y"], 1.0, 4).collect()}
    assert [labels[i] for i in range(len(points))] == [0] * 602 + [1] * 300 + [-1]
    assert sizes["positions-in-reach"] < 3 * len(points)


def test_service_of_all_sites_in_reach_is_added_up(spark):
    rng = np.random.default_rng(4)
    spots = lambda n: np.column_stack([rng.uniform(40.6, 40.7, n), rng.uniform(-74.0, -73.9, n)])
    areas, sites = spots(30), spots(200)
    asked = spark.createDataFrame([(f"a{i}", *map(float, p)) for i, p in enumerate(areas)], "nta string, latitude double, longitude double")
    days = [["MON"] if i % 2 else ["TUE", "SUN"] for i in range(len(sites))]
    rows = [(i, *map(float, p), 1, 2.0, float(i), days[i]) for i, p in enumerate(sites)]
    places = spark.createDataFrame(rows, "site_id long, latitude double, longitude double, n_sites long, total_days double, weekly_hours double, open_weekdays array<string>")
    found = {r.nta: r for r in access.service_within(asked, places, 2.0).collect()}
    pairs = access.places_within(asked, places, 2.0).collect()
    for nta in {r.nta for r in pairs} | set(found):
        near = [r for r in pairs if r.nta == nta]
        assert (found[nta].n_sites, found[nta].weekly_hours) == (len(near), sum(r.weekly_hours for r in near))
        assert found[nta].site_id == min((r.km, r.site_id) for r in near)[1]
        assert set(found[nta].open_weekdays) == {day for r in near for day in r.open_weekdays}


def test_multiplied_rows_are_not_sent_to_every_task(spark):
    """Each position looks in the cells around it; only the positions themselves may be broadcast."""
    places = density.stored(spark.range(300).selectExpr("id AS pid", "1L AS weight", "id % 20 / 10D AS x", "id / 200D AS y"), "places")
    for radius in (0.1, 0.3):
        pairs = density.euclidean_pairs(places, ["x", "y"], radius)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan
