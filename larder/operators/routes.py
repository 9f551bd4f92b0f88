"""Van rounds from a depot that together visit every site."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_KM, haversine_km
from larder.functions.ranking import running_totals
from larder.session import ship_package

DEPOT = (40.7580, -73.9855)


def curve_place(x: Column, y: Column, bits: int = 16) -> Column:
    """The place of whole-numbered (x, y) below 2**bits on a Hilbert curve, along which neighbours lie close."""
    last = (1 << bits) - 1

    def descend(at: Column, side: Column) -> Column:
        right, up = at["x"].bitwiseAND(side) > 0, at["y"].bitwiseAND(side) > 0
        quarter = F.when(right, F.when(up, 2).otherwise(3)).otherwise(F.when(up, 1).otherwise(0))
        x = F.when(right & ~up, last - at["x"]).otherwise(at["x"])
        y = F.when(right & ~up, last - at["y"]).otherwise(at["y"])
        turned = F.when(up, x).otherwise(y).alias("x"), F.when(up, y).otherwise(x).alias("y")
        return F.struct(*turned, (at["place"] + quarter * side * side).alias("place"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*[F.lit(1 << b).cast("long") for b in reversed(range(bits))]), start, descend)["place"]


def left_out(sites: DataFrame, depot: tuple[float, float] = DEPOT, limit_km: float = 100.0) -> DataFrame:
    """Each site with ``reason``, why no round can visit it, and its distance; NULL for those that are visited."""
    inside = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    away = haversine_km(F.lit(depot[0]), F.lit(depot[1]), F.col("latitude"), F.col("longitude"))
    placed = sites.withColumn("depot_km", F.when(inside, away))
    reason = F.when(F.col("depot_km").isNull(), "no usable coordinates").when(F.col("depot_km") > limit_km, "too far from the depot")
    return placed.withColumn("reason", reason)


def _distances(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, q = np.radians(lat), np.radians(lon)
    h = np.sin((p[:, None] - p) / 2) ** 2 + np.cos(p[:, None]) * np.cos(p) * np.sin((q[:, None] - q) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def short_round(apart: np.ndarray, least_gain: float = 1e-4) -> np.ndarray:
    """An order of all places that starts and ends at the first and that no reversed run makes shorter.

    Begins with the nearest place each time, then reverses whichever run saves most until none saves
    ``least_gain`` or more.
    """
    order = [0]
    while len(order) < len(apart):
        following = apart[order[-1]].copy()
        following[order] = np.inf
        order.append(int(following.argmin()))
    tour = np.array([*order, 0])
    while True:
        leg = apart[tour[:-1], tour[1:]]
        # reversing the stops i+1..j replaces the legs after i and after j
        saved = leg[:, None] + leg - apart[np.ix_(tour[:-1], tour[:-1])] - apart[np.ix_(tour[1:], tour[1:])]
        i, j = np.unravel_index(np.triu(saved, 1).argmax(), saved.shape)
        if i >= j or saved[i, j] < least_gain:
            return tour[:-1]
        tour[i + 1 : j + 1] = tour[i + 1 : j + 1][::-1]


def plan_rounds(sites: DataFrame, depot: tuple[float, float] = DEPOT, stops: int = 20, limit_km: float = 100.0) -> DataFrame:
    """Rounds of at most ``stops`` sites each, with the stops in driving order and the distance to each.

    Sites are laid along a space-filling curve and cut into runs, so a round's sites lie together; only
    the sites of one round meet in a task. Sites without usable coordinates or beyond ``limit_km`` are
    not visited.
    """
    ship_package(sites.sparkSession)
    within = left_out(sites, depot, limit_km).where("reason is null").select("site_id", "program", "latitude", "longitude")
    # a square of degrees around the depot, wide enough for the limit at its latitude
    reach = limit_km / 111.0 * 1.01
    wide = reach / max(0.01, float(np.cos(np.radians(min(89.0, abs(depot[0]) + reach)))))
    step = lambda c, middle, half: F.greatest(F.lit(0), F.least(F.lit(65535), F.floor((F.col(c) - middle + half) / (2 * half) * 65536)))
    curve = curve_place(step("longitude", depot[1], wide), step("latitude", depot[0], reach))
    ordered = running_totals(within.withColumn("_curve", curve), ["_curve", "site_id"])
    grouped = ordered.withColumn("round", F.floor(F.col("_before") / stops).cast("long") + 1)

    def drive(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("site_id")
        apart = _distances(np.r_[depot[0], rows["latitude"]], np.r_[depot[1], rows["longitude"]])
        tour = short_round(apart)
        out = rows.iloc[tour[1:] - 1][["round", "site_id", "program"]]
        return out.assign(stop=np.arange(1, len(tour)), leg_km=apart[tour[:-1], tour[1:]])[["round", "stop", "site_id", "program", "leg_km"]]

    columns = grouped.select("round", "site_id", "program", "latitude", "longitude")
    return columns.groupBy("round").applyInPandas(drive, "round long, stop int, site_id long, program string, leg_km double")
