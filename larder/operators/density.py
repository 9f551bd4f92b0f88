"""Density clustering (DBSCAN, reachability) by grid-keyed neighbour joins.

Points sharing a position are collapsed to one weighted position first, so repeated
coordinates cost nothing. Neighbours are found by an equi-join on grid cells of side
eps (each position looks in the 3^d cells around it) followed by an exact distance
test; no all-pairs join is formed. DBSCAN uses smaller cells, whose positions are all
within eps of each other: it links cells instead of positions, and looks for the neighbours
only of positions in cells with few, so its work grows with the positions and not with
how crowded they are. Cells are linked into clusters by iterative min-label propagation
with pointer jumping; each round is stored so the lineage stays short and a lost
executor recomputes one round only.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from larder.functions.ranking import running_totals
from larder.session import lookup_hint, stored


def positions(points: DataFrame, key: str, coords: list[str]) -> tuple[DataFrame, DataFrame]:
    """(positions, membership): one row per distinct coordinate tuple with its weight and
    smallest key, and the map from each point key to its position id."""
    pos = points.groupBy(*coords).agg(F.min(key).alias("pid"), F.count(F.lit(1)).alias("weight"))
    member = points.join(pos.select(*coords, "pid"), coords).select(key, "pid")
    return pos, member


def grid_neighbours(
    pos: DataFrame, dims: list[Column], radius: float, distance, cutoff: float | None = None, of: DataFrame | None = None
) -> DataFrame:
    """Pairs (a, b) of positions within ``cutoff`` (a == b included) with their distance.

    ``dims`` are the coordinates used for gridding (cell side = ``radius``, which must
    bound the cutoff in those coordinates); ``distance`` builds the exact distance from
    the columns of side a and side b. ``cutoff`` defaults to ``radius``. ``of``: the
    positions to find neighbours of, all by default.
    """
    cells = [F.floor(d / radius).cast("long").alias(f"_c{i}") for i, d in enumerate(dims)]
    offsets = list(itertools.product((-1, 0, 1), repeat=len(dims)))
    a = (pos if of is None else of).select(*pos.columns, *cells).withColumn(
        "_off", F.explode(F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets]))
    )
    a = a.select(*pos.columns, *[(F.col(f"_c{i}") + F.col("_off")[i]).alias(f"_c{i}") for i in range(len(dims))])
    b = pos.select("*", *cells).withColumnsRenamed({c: f"b_{c}" for c in pos.columns})
    pairs = a.join(b.hint(lookup_hint(pos)), [f"_c{i}" for i in range(len(dims))])
    dist = distance(a_cols=lambda c: F.col(c), b_cols=lambda c: F.col(f"b_{c}"))
    return pairs.select(
        F.col("pid").alias("a"),
        F.col("b_pid").alias("b"),
        F.col("b_weight").alias("b_weight"),
        dist.alias("dist"),
    ).where(F.col("dist") <= (radius if cutoff is None else cutoff))


def _euclidean(coords: list[str]):
    def distance(a_cols, b_cols):
        return F.sqrt(sum((a_cols(c) - b_cols(c)) * (a_cols(c) - b_cols(c)) for c in coords))

    return distance


def euclidean_pairs(pos: DataFrame, coords: list[str], radius: float) -> DataFrame:
    return grid_neighbours(pos, [F.col(c) for c in coords], radius, _euclidean(coords))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` (a, b) undirected, ``nodes`` (id). Min-label propagation with pointer
    jumping, stored every round; raises if it does not converge.
    """
    und = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")
    ).distinct()
    und = stored(und, "component-edges")
    labels = stored(nodes.select(F.col("id"), F.col("id").alias("label")), "component-labels")
    hint = lookup_hint(labels)
    for _ in range(max_rounds):
        # each node hears the smallest label of its neighbours and passes it on to the node that its own
        # label names, so that whole groups join at once and long chains take few rounds
        nb = und.join(labels.withColumnRenamed("id", "b").hint(hint), "b").groupBy("a").agg(F.min("label").alias("nl"))
        heard = nb.join(labels.withColumnRenamed("id", "a"), "a").select(F.explode(F.array("a", "label")).alias("id"), "nl")
        step = labels.join(heard.groupBy("id").agg(F.min("nl").alias("nl")), "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        # pointer jumping: adopt the label of your label
        jump = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.id"), "left").select(
            F.col("s.id").alias("id"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias(
                "label"
            )
        )
        new = stored(jump, "component-labels")
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _linked_cells(core: DataFrame, grid: list[str], dims: list[str], radius: float, distance, cutoff: float) -> DataFrame:
    """Core positions (``core``: all their columns and their cell, ``grid``) with the smallest pid of
    their cluster: (id, label).

    Two cells belong together if any of their positions are within ``cutoff``. The outermost positions
    of each show that for most cells; all positions are compared only for cells that lie close and are
    not linked in another way, and of these only the positions close to the other cell.
    """
    place = F.struct(*[c for c in core.columns if c not in grid])
    ends = [end(place, F.col(d)) for d in dims for end in (F.min_by, F.max_by)]
    box = [end(d).alias(f"{name}{d}") for d in dims for name, end in (("_lo", F.min), ("_hi", F.max))]
    cells = stored(core.groupBy(*grid).agg(F.min("pid").alias("node"), F.array_distinct(F.array(*ends)).alias("ends"), *box), "core-cells")

    reach = math.isqrt(len(dims)) + 1
    around = [o for o in itertools.product(range(-reach, reach + 1), repeat=len(dims)) if o > (0,) * len(dims)]
    seeking = cells.withColumn("_off", F.explode(F.array(*[F.array(*map(F.lit, o)) for o in around])))
    seeking = seeking.withColumns({g: F.col(g) + F.col("_off")[i] for i, g in enumerate(grid)}).drop("_off")
    there = cells.withColumnsRenamed({c: f"b_{c}" for c in cells.columns if c not in grid})
    gap = lambda lo, hi, other_lo, other_hi: F.greatest(F.lit(0.0), lo - other_hi, other_lo - hi)
    apart = sum(F.pow(gap(*[F.col(f"{side}{end}{d}") for side in ("", "b_") for end in ("_lo", "_hi")]), 2) for d in dims)
    limit = radius * radius * (1 + 1e-9)
    close = F.exists("ends", lambda p: F.exists("b_ends", lambda q: distance(a_cols=lambda c: p[c], b_cols=lambda c: q[c]) <= cutoff))
    boxes = [f"{side}{end}{d}" for side in ("", "b_") for end in ("_lo", "_hi") for d in dims]
    pairs = stored(seeking.join(there.hint(lookup_hint(cells)), grid).where(apart <= limit).select(F.col("node").alias("a"), F.col("b_node").alias("b"), *boxes, close.alias("close")), "cell-pairs")
    labels = connected_components(pairs.where("close"), cells.select(F.col("node").alias("id")))

    of = lambda side: labels.toDF(side, f"of_{side}")
    unsure = pairs.where("not close").join(of("a"), "a").join(of("b"), "b").where("of_a != of_b")
    named = core.join(cells.select(*grid, "node"), grid).drop(*grid)

    def facing(side: str, other: str) -> DataFrame:
        """The positions of one cell of each pair that are close enough to the box around the other's."""
        away = sum(F.pow(gap(F.col(d), F.col(d), F.col(f"{other}_lo{d}"), F.col(f"{other}_hi{d}")), 2) for d in dims)
        return unsure.join(named.withColumnRenamed("node", side), side).where(away <= limit)

    a = facing("a", "b_").select("a", "b", "of_a", "of_b", *[c for c in named.columns if c != "node"])
    b = facing("b", "").select("a", "b", *[F.col(c).alias(f"b_{c}") for c in named.columns if c != "node"])
    met = a.join(b, ["a", "b"]).where(distance(a_cols=F.col, b_cols=lambda c: F.col(f"b_{c}")) <= cutoff)
    more = stored(met.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "cluster-links")
    if not more.isEmpty():
        joined = connected_components(more, labels.select(F.col("label").alias("id")).distinct())
        labels = labels.join(joined.toDF("label", "_whole"), "label").select("id", F.col("_whole").alias("label"))
    return named.select(F.col("pid").alias("id"), "node").join(labels.withColumnRenamed("id", "node"), "node").select("id", "label")


def dbscan(
    pos: DataFrame, member: DataFrame, dims: list[str], radius: float, distance, key: str, min_samples: int, cutoff: float | None = None
) -> DataFrame:
    """DBSCAN labels from weighted positions; ``dims``, ``radius``, ``distance`` and ``cutoff`` as in ``grid_neighbours``.

    A position is core when the weight within the cutoff, itself included, reaches
    ``min_samples``. Core positions within the cutoff share a cluster; a non-core position
    within it of a core one joins the cluster of the lowest-key core point in reach.
    Clusters are numbered 0, 1, ... by their smallest member key; noise is -1.
    Returns (key, label, is_core).
    """
    cutoff = radius if cutoff is None else cutoff
    grid, side = [f"_g{i}" for i in range(len(dims))], radius / math.sqrt(len(dims)) * (1 - 1e-9)
    placed = pos.select("*", *[F.floor(F.col(d) / side).cast("long").alias(g) for d, g in zip(dims, grid)])
    held = placed.groupBy(*grid).agg(F.sum("weight").alias("_held"))
    placed = stored(placed.join(held, grid).withColumn("crowded", F.col("_held") >= min_samples).drop("_held"), "positions")
    everywhere = placed.drop("crowded", *grid)
    # all positions of a crowded cell are core; the others have to look around
    near = grid_neighbours(everywhere, [F.col(d) for d in dims], radius, distance, cutoff, of=placed.where("not crowded"))
    near = stored(near.select("a", "b", "b_weight"), "positions-in-reach")
    dense = near.groupBy("a").agg(F.sum("b_weight").alias("_nb")).where(F.col("_nb") >= min_samples).select(F.col("a").alias("pid"))
    core = placed.where("crowded").unionByName(placed.where("not crowded").join(dense, "pid", "left_semi")).drop("crowded")
    comp = stored(_linked_cells(stored(core, "core-positions"), grid, dims, radius, distance, cutoff), "core-labels")
    # border positions: nearest-key core position in reach
    border = (
        near.join(comp.select(F.col("id").alias("a")), "a", "left_anti")
        .join(comp.select(F.col("id").alias("b")), "b")
        .groupBy("a")
        .agg(F.min("b").alias("_via"))
        .join(comp.withColumnRenamed("id", "_via"), "_via")
        .select(F.col("a").alias("id"), "label")
    )
    pos_label = comp.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    points = member.join(pos_label.withColumnRenamed("id", "pid"), "pid", "left")
    # number clusters by their smallest member key
    firsts = points.where(F.col("label").isNotNull()).groupBy("label").agg(F.min(key).alias("_first"))
    numbered = running_totals(firsts, ["_first"]).select("label", (F.col("_through") - 1).cast("int").alias("_num"))
    return points.join(numbered, "label", "left").select(
        key,
        F.coalesce(F.col("_num"), F.lit(-1)).cast("int").alias("label"),
        F.coalesce(F.col("is_core"), F.lit(False)).alias("is_core"),
    )


def dbscan_euclidean(points: DataFrame, key: str, coords: list[str], eps: float, min_samples: int) -> DataFrame:
    pos, member = positions(points, key, coords)
    return dbscan(pos, member, coords, eps, _euclidean(coords), key, min_samples)


def dbscan_haversine(points: DataFrame, key: str, lat: str, lon: str, eps_km: float, min_samples: int) -> DataFrame:
    """Clusters by great-circle distance; the grid lies in the space around the unit sphere."""
    pos, member = positions(points, key, [lat, lon])
    pos = pos.select("*", *[v.alias(f"_u{i}") for i, v in enumerate(unit_vector(F.col(lat), F.col(lon)))])

    def distance(a_cols, b_cols):
        return haversine_km(a_cols(lat), a_cols(lon), b_cols(lat), b_cols(lon), EARTH_RADIUS_KM)

    return dbscan(pos, member, ["_u0", "_u1", "_u2"], chord_for_km(eps_km), distance, key, min_samples, cutoff=eps_km)


def reachability(points: DataFrame, key: str, coords: list[str], min_samples: int, max_eps: float) -> DataFrame:
    """Core distance (distance to the min_samples-th nearest point, itself included, within
    max_eps) and least reachability distance from any other point with a core distance."""
    pos, member = positions(points, key, coords)
    pairs = euclidean_pairs(pos, coords, max_eps)
    order = Window.partitionBy("a").orderBy("dist", "b")
    cum = pairs.withColumn("_cum", F.sum("b_weight").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    core = cum.where(F.col("_cum") >= min_samples).groupBy("a").agg(F.min("dist").alias("core_distance"))
    with_core = pairs.join(core.withColumnRenamed("a", "b").withColumnRenamed("core_distance", "_core_b"), "b")
    # other points at the same position reach with distance 0 when there are several
    same = pos.where(F.col("weight") > 1).select(F.col("pid").alias("a"))
    reach_other = with_core.where(F.col("a") != F.col("b")).groupBy("a").agg(
        F.min(F.greatest("_core_b", "dist")).alias("_r1")
    )
    reach_same = with_core.where(F.col("a") == F.col("b")).join(same, "a").select("a", F.col("_core_b").alias("_r2"))
    out = (
        pos.select(F.col("pid").alias("a"))
        .join(core, "a", "left")
        .join(reach_other, "a", "left")
        .join(reach_same, "a", "left")
        .select(
            F.col("a").alias("pid"),
            "core_distance",
            F.least("_r1", "_r2").alias("reachability"),
        )
    )
    return member.join(out, "pid").select(key, "core_distance", "reachability")
