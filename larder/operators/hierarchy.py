"""Hierarchical density clusters over a ladder of radii.

At each radius, points with enough others in reach are core, and core points in reach of each
other form components. Components only grow with the radius, so they make a tree. A cluster is a
component that persists from where it splits off until it breaks up or thins out; of a cluster
and those inside it, the side with the greater mass over the range of densities is kept.

Points are counted in square cells whose side is at most a quarter of the radius, and cells merge
as the radius grows. So a crowded place costs no more than a sparse one: no task sees more than
a bounded number of cells around each cell, however many points they hold. Points that share a
cell count as being at their mean place; all others are measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ranking import running_totals
from larder.operators.density import connected_components, euclidean_pairs
from larder.session import lookup_hint, passing_tables, stored

#: How many cells a radius spans at least.
CELLS = 4


def _level(cells: DataFrame, merge: int, coords: Sequence[str], index: Sequence[str], radius: float, min_samples: int, keep) -> tuple[DataFrame, DataFrame]:
    """Cells with their component at ``radius`` (null unless core), and where earlier components went.

    ``cells``: pid, weight, means, whole-numbered places (``index``) and the component at the last
    radius. ``merge``: by how many binary digits of their places cells are merged first.
    """
    places = [F.shiftright(i, merge).alias(i) for i in index]
    mean = [(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in coords]
    merged = keep(cells.groupBy(*places).agg(F.min("pid").alias("pid"), F.sum("weight").alias("weight"), *mean, F.collect_set("component").alias("held")), "cells")
    pairs = keep(euclidean_pairs(merged.drop("held", *index), list(coords), radius).drop("dist"), "cells-in-reach")

    dense = pairs.groupBy("a").agg(F.sum("b_weight").alias("near")).where(F.col("near") >= min_samples).select(F.col("a").alias("pid"), F.lit(True).alias("dense"))
    own = F.when(F.size("held") > 0, F.array_min("held")).when(F.col("dense"), F.col("pid"))
    core = keep(merged.join(dense, "pid", "left").withColumn("own", own).drop("dense"), "core-cells")
    # cells in a block this wide are all in reach of each other, so only blocks have to be linked
    wide = radius / math.sqrt(len(coords)) * (1 - 1e-9)
    block = Window.partitionBy(*[F.floor(F.col(c) / wide) for c in coords])
    ends = keep(core.where("own is not null").select("pid", "own", F.min("own").over(block).alias("block")), "core-blocks")
    hint = lookup_hint(ends)
    of = lambda side: ends.select(F.col("pid").alias(side), F.col("block").alias(f"of_{side}")).hint(hint)
    near = pairs.where("a < b").join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    inside = core.select(F.col("own").alias("a"), F.explode("held").alias("b")).unionByName(ends.select(F.col("own").alias("a"), F.col("block").alias("b")))
    edges = keep(near.unionByName(inside).where("a != b").distinct(), "component-links")
    joined = connected_components(edges, edges.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    cells = core.join(joined.toDF("own", "label"), "own", "left").withColumn("component", F.coalesce("label", "own"))
    return stored(cells.select("pid", "weight", *coords, *index, "component"), "density-level"), joined.toDF("component", "parent")


def _chosen(levels: list[tuple[DataFrame, DataFrame]], radii: Sequence[float], min_size: int, keep) -> list[DataFrame]:
    """For each radius its components with the cluster that they belong to, if any, and what holds for it.

    ``own`` is a cluster's mass so far, ``below`` the greatest that clusters inside it reach together.
    """
    density = [1 / r for r in radii]
    density.append(density[-1] * radii[-2] / radii[-1] if len(radii) > 1 else 0.0)
    up: list[DataFrame] = []
    for k, (cells, _) in enumerate(levels):
        sizes = cells.where("component is not null").groupBy("component").agg(F.sum("weight").alias("size")).where(F.col("size") >= min_size)
        gain = F.col("size") * (density[k] - density[k + 1])
        if k:
            parts = up[-1].groupBy(F.col("parent").alias("component")).agg(
                F.count("*").alias("parts"),
                F.sum("own").alias("_own"),
                F.sum("below").alias("_below"),
                F.sum(F.greatest("own", "below")).alias("_best"),
                F.max("densest").alias("_densest"),
            )
            sizes = sizes.join(parts, "component", "left")
            one = F.col("parts") == 1
            own, below = gain + F.when(one, F.col("_own")).otherwise(0.0), F.when(one, F.col("_below")).otherwise(F.coalesce("_best", F.lit(0.0)))
            densest = F.coalesce("_densest", F.lit(density[k]))
        else:
            sizes, own, below, densest = sizes.withColumn("parts", F.lit(0).cast("long")), gain, F.lit(0.0), F.lit(density[0])
        row = sizes.select("component", "size", F.coalesce("parts", F.lit(0)).alias("parts"), own.alias("own"), below.alias("below"), densest.alias("densest"))
        if k + 1 < len(levels):
            row = row.join(levels[k + 1][1], "component", "left").withColumn("parent", F.coalesce("parent", "component"))
        up.append(keep(row, "component-masses"))

    down: list[DataFrame] = []
    for k in reversed(range(len(levels))):
        new = F.struct(
            F.lit(k).alias("level"), "component", "densest", (F.col("own") / F.col("size") / density[0]).alias("persistence")
        )
        wins = F.when(F.col("own") >= F.col("below"), new)
        if down:
            above = down[-1].select(F.col("component").alias("parent"), F.col("cluster").alias("_above"), F.col("parts").alias("_parts"))
            # a component that is its parent's only part is the same cluster, and that has been turned down
            rows = up[k].join(above, "parent").withColumn("cluster", F.when(F.col("_above").isNotNull(), F.col("_above")).when(F.col("_parts") > 1, wins))
        else:
            rows = up[k].withColumn("cluster", wins)
        down.append(keep(rows.select("component", "parts", "cluster"), "component-clusters"))
    return down[::-1]


def density_hierarchy(
    points: DataFrame, key: str, coords: Sequence[str], radii: Sequence[float], min_size: int = 10, min_samples: int | None = None
) -> DataFrame:
    """Label, strength and persistence for each point: (key, label, strength, persistence).

    ``radii`` ascend, in the unit of ``coords``. A point is core where ``min_samples`` points (by
    default ``min_size``), itself included, are in reach; clusters have at least ``min_size`` core
    points. Labels count from 0 by each cluster's smallest key; -1 is noise, with strength 0 and no
    persistence. ``strength`` is the density (one by the radius) at which the point joins its cluster,
    as a share of the greatest one at which the cluster has points. ``persistence`` is the cluster's
    mass over the densities as a share of the most that its size allows. Points without coordinates
    are noise.
    """
    if list(radii) != sorted(set(radii)) or not radii or radii[0] <= 0:
        raise ValueError("radii must be positive and ascend")
    spark, least, side = points.sparkSession, min_samples or min_size, radii[0] / CELLS
    index = [f"_i{k}" for k in range(len(coords))]
    known = F.lit(True)
    for c in coords:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    # cells and components are named by numbers, which are far shorter than keys may be
    named_points = points.where(known).select(F.col(key).alias("point"), F.monotonically_increasing_id().alias("pid"), *coords)
    placed = stored(named_points.select("*", *[F.floor(F.col(c) / side).cast("long").alias(i) for c, i in zip(coords, index)]), "placed-points")
    cells = placed.drop("point").withColumn("weight", F.lit(1).cast("long")).withColumn("component", F.lit(None).cast("long"))

    levels, shifts = [], [int(math.floor(math.log2(r / radii[0]) + 1e-9)) for r in radii]
    for k, radius in enumerate(radii):
        with passing_tables(spark) as keep:
            cells, went = _level(cells, shifts[k] - (shifts[k - 1] if k else 0), coords, index, radius, least, keep)
            went = stored(went, "component-parents")
        levels.append((cells, went))

    with passing_tables(spark) as keep:
        found = []
        for k, clusters in enumerate(_chosen(levels, radii, min_size, keep)):
            at = levels[k][0].where("component is not null").select(*index, "component").join(clusters, "component")
            mine = placed.select("point", *[F.shiftright(i, shifts[k]).alias(i) for i in index]).join(at, index)
            found.append(mine.select("point", F.lit(1 / radii[k]).alias("density"), "cluster"))
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionByName(more)
        # where a point first belongs to a component that is large enough decides
        first = rows.groupBy("point").agg(F.max_by(F.struct("density", "cluster"), "density").alias("first")).select("point", "first.density", "first.cluster.*")
        first = stored(first.where("component is not null"), "clustered-points")
    firsts = first.groupBy("level", "component").agg(F.min("point").alias("_first"))
    numbers = running_totals(firsts, ["_first"]).select("level", "component", (F.col("_through") - 1).cast("int").alias("label"))
    named = first.join(numbers, ["level", "component"]).select(F.col("point").alias(key), "label", (F.col("density") / F.col("densest")).alias("strength"), "persistence")
    return points.select(key).join(named, key, "left").select(
        key, F.coalesce("label", F.lit(-1)).alias("label"), F.coalesce("strength", F.lit(0.0)).alias("strength"), "persistence"
    )
