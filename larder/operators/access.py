"""Which sites each area can reach, and how far the nearest one is."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from larder.functions.places import WEEK_DAYS, schedule_columns
from larder.session import ship_package, stored


def site_places(sites: DataFrame) -> DataFrame:
    """One row for each place with its number of sites, their service, open weekdays and lowest site_id.

    Sites that share an address then cost as much as one.
    """
    days = schedule_columns(F.col("days"))["days_list"]
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0.0)))
    return sites.withColumn("_days", days).groupBy("latitude", "longitude").agg(
        F.count("*").alias("n_sites"),
        total("total_days_per_month").alias("total_days"),
        total("weekly_open_hours").alias("weekly_hours"),
        F.flatten(F.collect_set("_days")).alias("open_weekdays"),
        F.min("site_id").alias("site_id"),
    )


def places_within(areas: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Pairs of an area and a place at most ``km`` apart, with the distance.

    Both sides are joined on cells of a grid through the globe, as wide as the distance: each area
    looks in its own cell and those around it.
    """
    side = chord_for_km(km) * (1 + 1e-9)
    cells = lambda: [F.floor(x / side).cast("long") for x in unit_vector(F.col("latitude"), F.col("longitude"))]
    around = [F.explode(F.sequence(cell - 1, cell + 1)) for cell in cells()]
    asked = areas.select("nta", "latitude", "longitude")
    for name, cell in zip("xyz", around):
        asked = asked.withColumn(name, cell)
    there = places.withColumns(dict(zip("xyz", cells()))).withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    apart = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return asked.join(there, ["x", "y", "z"]).withColumn("km", apart).where(F.col("km") <= km)


def service_within(areas: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """For each area with a place at most ``km`` away: the service of all such places and the closest one.

    Areas are grouped by the cells of a grid as wide as the distance; each group gets the places in
    and around its cell and adds up their service, so pairs never become rows.
    """
    side, cell = chord_for_km(km) * (1 + 1e-9), ["x", "y", "z"]
    cells = lambda: [F.floor(x / side).cast("long") for x in unit_vector(F.col("latitude"), F.col("longitude"))]
    asked = areas.select("nta", "latitude", "longitude", *[c.alias(name) for name, c in zip(cell, cells())])
    open_on = [F.array_contains("open_weekdays", day).cast("long").alias(day) for day in WEEK_DAYS]
    there = places.select("site_id", "latitude", "longitude", "n_sites", "total_days", "weekly_hours", *open_on)
    for name, c in zip(cell, cells()):
        there = there.withColumn(name, F.explode(F.sequence(c - 1, c + 1)))
    there = there.join(F.broadcast(asked.select(*cell).distinct()), cell, "left_semi")
    service, radius = ["n_sites", "total_days", "weekly_hours", *WEEK_DAYS], EARTH_RADIUS_KM

    def measure(near: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        sites = sites.sort_values("site_id")  # of equal distances the first counts
        lat, lon = (np.radians(sites[c].to_numpy()) for c in ("latitude", "longitude"))
        gives, found = sites[service].to_numpy(dtype=float), []
        rows = max(1, 2_000_000 // max(len(sites), 1))
        for k in range(0, len(near) if len(sites) else 0, rows):
            part = near.iloc[k : k + rows]
            own_lat, own_lon = (np.radians(part[c].to_numpy())[:, None] for c in ("latitude", "longitude"))
            a = np.sin((lat - own_lat) / 2) ** 2 + np.cos(own_lat) * np.cos(lat) * np.sin((lon - own_lon) / 2) ** 2
            apart = 2 * radius * np.arcsin(np.sqrt(np.minimum(a, 1)))
            total, closest = (apart <= km) @ gives, apart.argmin(axis=1)
            out = pd.DataFrame({"nta": part["nta"].to_numpy(), "n_sites": total[:, 0].astype("int64"), "total_days": total[:, 1], "weekly_hours": total[:, 2]})
            out["open_weekdays"] = [[day for day, n in zip(WEEK_DAYS, line) if n] for line in total[:, 3:]]
            out["km"], out["site_id"] = apart.min(axis=1), sites["site_id"].to_numpy()[closest]
            found.append(out[out["km"] <= km])
        return pd.concat(found) if found else pd.DataFrame(columns=["nta", "n_sites", "total_days", "weekly_hours", "open_weekdays", "km", "site_id"])

    kinds = dict(areas.dtypes)["nta"], dict(places.dtypes)["site_id"]
    schema = "nta {}, n_sites long, total_days double, weekly_hours double, open_weekdays array<string>, km double, site_id {}".format(*kinds)
    ship_package(areas.sparkSession)
    # the tables are small for the work that they make, so they are dealt to all tasks whatever their size
    tasks = int(areas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, there = (side.repartition(tasks, *cell).groupBy(*cell) for side in (asked, there))
    return asked.cogroup(there).applyInPandas(measure, schema)


def area_access(areas: DataFrame, sites: DataFrame, reach_km: float = 2.0) -> DataFrame:
    """Sites within ``reach_km`` of each area, their service, and the nearest site at any distance.

    Both tables need usable coordinates. Areas without a site in reach look four times as far in each
    further pass, until all have found one.
    """
    places = stored(site_places(sites), "site-places")
    closest = F.min(F.struct("km", "site_id")).alias("closest")
    near = service_within(areas, places, reach_km).groupBy("nta").agg(
        F.sum("n_sites").alias("n_sites"),
        F.sum("total_days").alias("total_days"),
        F.sum("weekly_hours").alias("weekly_hours"),
        F.flatten(F.collect_set("open_weekdays")).alias("_days"),
        closest,
    )
    near = stored(near, "sites-in-reach")
    found = near.select("nta", "closest")
    left, km = areas.join(found, "nta", "left_anti"), reach_km
    while km < math.pi * EARTH_RADIUS_KM and not places.isEmpty() and not left.isEmpty():
        km *= 4
        further = stored(service_within(left, places, km).groupBy("nta").agg(closest), "nearest-sites")
        found = found.unionByName(further)
        left = left.join(further, "nta", "left_anti")
    none = {"n_sites": F.lit(0), "total_days": F.lit(0.0), "weekly_hours": F.lit(0.0)}
    open_days = F.array_compact(F.array(*[F.when(F.array_contains("_days", day), F.lit(day)) for day in WEEK_DAYS]))
    return (
        areas.select("nta", "nta_name")
        .join(near.drop("closest"), "nta", "left")
        .join(found, "nta", "left")
        .select(
            "nta",
            "nta_name",
            *[F.coalesce(F.col(c), value).alias(c) for c, value in none.items()],
            open_days.alias("open_weekdays"),
            F.col("closest.site_id").alias("nearest_site_id"),
            F.col("closest.km").alias("nearest_km"),
        )
    )
