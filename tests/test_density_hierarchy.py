"""The density hierarchy against a version that compares all points at every radius."""

import math
import random

import pytest

from larder.operators.hierarchy import density_hierarchy
from larder.plans import locations
from larder.plans.locations import model_profiles

RADII = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0)


def components(points: dict, radius: float, least: int) -> dict:
    """Each core point's component, named by its smallest member."""
    near = {a: [b for b in points if math.dist(points[a], points[b]) <= radius] for a in points}
    core = {a for a in points if len(near[a]) >= least}
    found = {}
    for a in sorted(core):
        stack = [] if a in found else [a]
        while stack:
            b = stack.pop()
            if b not in found:
                found[b] = a
                stack += [c for c in near[b] if c in core]
    return found


def by_brute_force(points: dict, min_size: int, least: int) -> dict:
    """The tree of components built from sets of points, and the best choice found by recursion from the top."""
    density = [1 / r for r in RADII] + [1 / RADII[-1] * RADII[-2] / RADII[-1]]
    levels = []
    for r in RADII:
        sets = {}
        for p, c in components(points, r, least).items():
            sets.setdefault(c, set()).add(p)
        levels.append([s for s in sets.values() if len(s) >= min_size])

    def best(k: int, members: set) -> tuple[float, list]:
        """The greatest mass within a new cluster, and the clusters that have it: (points with densities, persistence)."""
        own, at, joined, born = 0.0, k, {}, len(members)
        while True:
            own += len(members) * (density[at] - density[at + 1])
            joined |= dict.fromkeys(members, density[at])
            parts = [s for s in levels[at - 1] if s <= members] if at else []
            if len(parts) != 1:
                break
            at, members = at - 1, parts[0]
        inside = [best(at - 1, s) for s in parts]

        def deeper(level, whole):
            for s in levels[level - 1] if level else []:
                if s <= whole:
                    joined.update(dict.fromkeys(s, density[level - 1]))
                    deeper(level - 1, s)

        deeper(at, members)
        if own >= sum(i[0] for i in inside):
            return own, [(joined, own / born / density[0])]
        return sum(i[0] for i in inside), [c for i in inside for c in i[1]]

    clusters = [c for s in levels[-1] for c in best(len(RADII) - 1, s)[1]]
    found = {p: (-1, 0.0, None) for p in points}
    for label, (joined, persistence) in enumerate(sorted(clusters, key=lambda c: min(c[0]))):
        for p, d in joined.items():
            found[p] = (label, d / max(joined.values()), persistence)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_as_brute_force(spark, seed):
    rng = random.Random(seed)
    places = set()
    for x, y, spread, count in ((0, 0, 3, 25), (14, 2, 4, 25), (6, 30, 2, 12), (-40, -7, 6, 30), (20, 20, 30, 25)):
        places |= {(round(rng.gauss(x, spread)), round(rng.gauss(y, spread))) for _ in range(count)}
    points = {k: (float(x), float(y)) for k, (x, y) in enumerate(sorted(places))}
    rows = [(k, *p) for k, p in points.items()] + [(9999, None, 1.0)]
    found = density_hierarchy(spark.createDataFrame(rows, "id long, x double, y double"), "id", ["x", "y"], RADII, min_size=6, min_samples=4)
    want = by_brute_force(points, 6, 4) | {9999: (-1, 0.0, None)}
    got = {r["id"]: (r["label"], r["strength"], r["persistence"]) for r in found.collect()}
    assert len({v[0] for v in want.values()}) > 3
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k in want:
        assert got[k][1:] == pytest.approx(want[k][1:])


def test_model_profiles(spark):
    rows = [("a", 0, 1, None, 1.0), ("b", 0, 0, -1, 3.0), ("c", -1, 1, None, None)]
    report = spark.createDataFrame(rows, "nta string, density_label int, kmeans_label int, gap_label int, need_score double")
    report = report.selectExpr("*", "need_score as service_score", "need_score as priority_score", "need_score as donation_priority_score")
    found = {(r["model"], r["label"]): (r["areas"], r["need_score"]) for r in model_profiles(report).collect()}
    assert found == {
        ("density_label", 0): (2, 2.0), ("density_label", -1): (1, None),
        ("kmeans_label", 0): (1, 3.0), ("kmeans_label", 1): (2, 1.0), ("gap_label", -1): (1, 3.0),
    }


def test_area_job_labels_every_valid_area(spark, root, monkeypatch):
    areas = locations.valid_areas(spark, root).select("nta")
    by_code = areas.selectExpr("nta", "pmod(hash(nta), 3) as label", "0.5D as strength", "3 as k")
    models = locations.AreaModels(by_code, by_code, by_code.where("label = 0"), 3, 0.1, 0.2, 3, 0.4, 1)
    monkeypatch.setattr(locations, "area_models", lambda spark, root: models)
    report = locations.area_cluster_report(spark, root)
    rows = report.collect()
    assert len(rows) == areas.count()
    assert {(r["kmeans_silhouette"], r["density_persistence"]) for r in rows} == {(0.4, 0.1)}
    assert all(r["chosen_label"] is not None for r in rows) or rows[0]["chosen_model"] == "gap_hotspots"
    assert model_profiles(report).count() == 3 + 3 + 1
