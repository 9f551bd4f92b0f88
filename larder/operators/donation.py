"""Neighbourhood need, national food-loss rate and donation priority.

Table-wide statistics (medians, minimum and maximum) are one-row aggregates joined
back by broadcast; medians are exact and computed without collecting a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.places import area_borough, canonical_borough, category_set, schedule_columns, strip_ws
from larder.functions.ranking import column_quantiles, exact_quantiles, running_sums, running_totals
from larder.sources.pos import truncated_int
from larder.sources.tables import require_columns

US_PATTERN = "(?i)(United States|America)"

AREA_FEATURES = [
    "need_score",
    "service_score",
    "efap_sites",
    "total_days",
    "food_insecure_pct",
    "unemployment_rate",
    "vulnerable_pop_pct",
    "sg_abv_ca",
]


def us_loss_rows(losses: DataFrame, pattern: str = US_PATTERN) -> DataFrame:
    """Rows where any text column matches the pattern (case-insensitive); NULL never matches."""
    text_cols = [f.name for f in losses.schema.fields if f.dataType.typeName() == "string"]
    cond = F.lit(False)
    for c in text_cols:
        cond = cond | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return losses.where(cond)


def yearly_loss_median(us_rows: DataFrame) -> DataFrame:
    rows = us_rows.where(F.col("year").isNotNull() & F.col("loss_percentage").isNotNull())
    med = exact_quantiles(rows, "loss_percentage", {"us_loss_pct": 0.5}, by=["year"])
    n = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return med.join(n, "year").select(F.col("year").cast("int"), "us_loss_pct", F.col("n").cast("long"))


def valid_coordinates(areas: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    ok = (
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & F.col(lat).between(-90, 90)
        & F.col(lon).between(-180, 180)
    )
    return areas.where(ok)


def loss_enrich(areas: DataFrame, yearly: DataFrame) -> DataFrame:
    """The median loss rate of the area's year, else of the latest year present."""
    latest = yearly.agg(F.max_by("us_loss_pct", "year").alias("_latest"))
    return (
        areas.join(F.broadcast(yearly.select("year", F.col("us_loss_pct").alias("_y"))), "year", "left")
        .crossJoin(F.broadcast(latest))
        .withColumn("us_loss_pct", F.coalesce("_y", "_latest"))
        .drop("_y", "_latest")
    )


def with_area_borough(areas: DataFrame) -> DataFrame:
    return areas.withColumn("boro", area_borough(F.col("boro"), F.col("nta")))


def median_fill(df: DataFrame, cols: list[str], default: float = 0.0) -> DataFrame:
    """NULLs take the column median; a column without values takes ``default``.

    All medians come from one job over the unpivoted (column, value) table.
    """
    meds = column_quantiles(df, cols, {"_m": 0.5})
    filled = df.crossJoin(F.broadcast(meds))
    return filled.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"), F.lit(default)) for c in cols}
    ).drop(*[f"_m_{c}" for c in cols])


def scaled_components(df: DataFrame, parts: dict[str, str]) -> DataFrame:
    """For each ``name: col`` add ``name`` = min-max scaled ``col`` with NULLs at the scaled
    median, and ``name``_ok = whether the column varies (a constant or empty column
    contributes 0). Minimum, maximum and median of every column come from one job."""
    cols = list(dict.fromkeys(parts.values()))
    meds = column_quantiles(df, cols, {"_med": 0.5})
    ranges = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(ranges.crossJoin(meds)))
    new = {}
    for name, c in parts.items():
        lo, hi, med = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(f"_med_{c}")
        ok = hi > lo
        new[name] = F.when(ok, F.coalesce((F.col(c) - lo) / (hi - lo), (med - lo) / (hi - lo)))
        new[f"{name}_ok"] = F.coalesce(ok, F.lit(False))
    return joined.withColumns(new).drop(*[f"_{k}_{c}" for c in cols for k in ("lo", "hi", "med")])


def donation_priority(areas: DataFrame) -> DataFrame:
    """0.5*need' + 0.3*(1 - service') + 0.2*loss' over min-max scaled, median-filled parts.

    need is priority_score when present, else need_score. A constant or empty part
    adds 0; the score is NULL only when every part is degenerate.
    """
    need_col = "priority_score" if "priority_score" in areas.columns else "need_score"
    df = areas.withColumn("need", F.col(need_col).cast("double"))
    df = scaled_components(df, {"_need": "need", "_svc": "service_score", "_loss": "us_loss_pct"})
    any_ok = F.col("_need_ok") | F.col("_svc_ok") | F.col("_loss_ok")
    score = (
        F.when(F.col("_need_ok"), 0.5 * F.col("_need")).otherwise(0.0)
        + F.when(F.col("_svc_ok"), 0.3 * (1 - F.col("_svc"))).otherwise(0.0)
        + F.when(F.col("_loss_ok"), 0.2 * F.col("_loss")).otherwise(0.0)
    )
    return df.withColumn("donation_priority_score", F.when(any_ok, score)).drop(
        "_need", "_need_ok", "_svc", "_svc_ok", "_loss", "_loss_ok"
    )


def borough_need(scored: DataFrame) -> DataFrame:
    return scored.groupBy("boro").agg(
        F.avg("donation_priority_score").alias("boro_need"), F.count(F.lit(1)).alias("n_areas")
    )


def coverage_gap(areas: DataFrame) -> DataFrame:
    """Areas with service below its median and priority above its median (both strict)."""
    meds = column_quantiles(areas, ["service_score", "priority_score"], {"_m": 0.5})
    return (
        areas.crossJoin(F.broadcast(meds))
        .where(
            (F.col("service_score") < F.col("_m_service_score"))
            & (F.col("priority_score") > F.col("_m_priority_score"))
            & F.col("nta").isNotNull()
            & F.col("nta_name").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .select("nta", "nta_name", "latitude", "longitude", "priority_score")
    )


def site_schedules(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", "program", "days", *[c.alias(n) for n, c in schedule_columns(F.col("days")).items()])


ORG_TEXT = ["org_id", "org_name", "borough", "categories", "open_days", "open_time", "close_time", "address", "contact"]
ORG_FLAGS = ["capacity_daily", "accepts_hot", "accepts_cold", "accepts_packed", "accepts_bulk"]


def org_ingest(orgs: DataFrame) -> DataFrame:
    """Trimmed text, canonical borough, integer capacity and intake flags, clean category set."""
    require_columns(orgs, ["borough"], "charity register")
    text = [c for c in ORG_TEXT if c in orgs.columns]
    out = orgs.select(
        *[strip_ws(F.col(c)).alias(c) for c in text],
        canonical_borough(F.col("borough")).alias("boro"),
        *[
            (truncated_int(F.col(c)) if c in orgs.columns else F.lit(0))
            .alias(c)
            for c in ORG_FLAGS
        ],
        category_set(F.col("categories") if "categories" in orgs.columns else F.lit(None).cast("string")).alias(
            "category_set"
        ),
    )
    order = ["org_id", "org_name", "borough", "boro", "categories", "open_days", "open_time", "close_time",
             "address", "contact", *ORG_FLAGS, "category_set"]
    return out.select(*[c for c in order if c in out.columns])


def org_priority(orgs: DataFrame, need: DataFrame) -> DataFrame:
    """0.7 * borough need + 0.3 * scaled capacity, median-filled, ranked within borough."""
    joined = orgs.join(F.broadcast(need.select("boro", "boro_need")), "boro", "left")
    joined = scaled_components(joined, {"_cap": "capacity_daily"})
    meds = column_quantiles(joined, ["boro_need"], {"_mn": 0.5})
    joined = joined.crossJoin(F.broadcast(meds))
    need_part = F.coalesce(F.col("boro_need"), F.col("_mn_boro_need"))
    score = F.coalesce(0.7 * need_part, F.lit(0.0)) + F.when(F.col("_cap_ok"), 0.3 * F.col("_cap")).otherwise(0.0)
    scored = joined.withColumn("org_priority", score).drop("_mn_boro_need", "_cap", "_cap_ok")
    content = [c for c in orgs.columns if c != "category_set"]
    ranked = running_totals(
        scored, [F.desc("org_priority"), *[F.asc_nulls_first(c) for c in content]], by=["boro"]
    )
    return ranked.select(
        "org_id", "org_name", "boro", "capacity_daily", "boro_need", "org_priority", F.col("_through").cast("int").alias("rank")
    )


def share_surplus(surplus: DataFrame, ranked: DataFrame) -> DataFrame:
    """Shares each date's surplus out among charities, highest priority first, up to their daily capacity.

    ``surplus`` has (forecast_date, surplus) in whole units, a row for each day of the forecast; ``ranked``
    is the ranking of charities, in which one that is registered twice receives once.
    """
    first = Window.partitionBy("org_id").orderBy(F.desc_nulls_last("org_priority"), F.desc("capacity_daily"), "org_name", "boro")
    takers = ranked.where("capacity_daily > 0").withColumn("_row", F.row_number().over(first)).where("_row = 1").drop("_row")
    order = [F.desc_nulls_last("org_priority"), F.asc("org_id")]
    placed = running_sums(takers, order, {"": F.lit(1).cast("long"), "_units": F.col("capacity_daily").cast("long")})
    left = F.col("surplus") - F.col("_units_before")
    return placed.join(F.broadcast(surplus), left > 0).select(
        "forecast_date",
        F.col("_through").cast("int").alias("position"),
        "org_id",
        "org_name",
        "boro",
        F.least(left, F.col("capacity_daily").cast("long")).alias("units"),
        "surplus",
    )
