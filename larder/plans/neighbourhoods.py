"""Neighbourhood, food-programme and charity jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.places import area_borough as area_borough_col
from larder.functions.places import canonical_borough
from larder.operators import access, density
from larder.operators import donation as don
from larder.operators import profile, routes
from larder.session import stored
from larder.sinks.publish import delivers
from larder.sources.tables import read_table

# DuckDB statement: loss observations mentioning the United States or America.
US_LOSS_ROWS_SQL = """
SELECT * FROM loss_obs
WHERE coalesce(regexp_matches(country, '(?i)(United States|America)'), false)
   OR coalesce(regexp_matches(region, '(?i)(United States|America)'), false)
   OR coalesce(regexp_matches(commodity, '(?i)(United States|America)'), false)
   OR coalesce(regexp_matches(loss_percentage_original, '(?i)(United States|America)'), false)
   OR coalesce(regexp_matches(food_supply_stage, '(?i)(United States|America)'), false)
   OR coalesce(regexp_matches(method_data_collection, '(?i)(United States|America)'), false)
"""

# DuckDB statement: median loss percentage per year.
YEARLY_LOSS_MEDIAN_SQL = f"""
SELECT year, median(loss_percentage) AS us_loss_pct, count(*) AS n FROM ({US_LOSS_ROWS_SQL})
WHERE year IS NOT NULL AND loss_percentage IS NOT NULL GROUP BY year
"""

# DuckDB statement: areas with valid coordinates.
VALID_COORDINATES_SQL = """
SELECT * FROM areas WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
  AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

# DuckDB statement: area loss rate by year, else the latest year's.
LOSS_ENRICH_SQL = f"""
WITH y AS ({YEARLY_LOSS_MEDIAN_SQL}), latest AS (SELECT arg_max(us_loss_pct, year) AS v FROM y)
SELECT a.nta, a.year, coalesce(y.us_loss_pct, (SELECT v FROM latest)) AS us_loss_pct
FROM ({VALID_COORDINATES_SQL}) a LEFT JOIN y ON a.year = y.year
"""

# DuckDB statement: borough of each area.
AREA_BOROUGH_SQL = """
SELECT nta, CASE WHEN boro IS NOT NULL AND trim(boro) <> '' THEN trim(boro)
  ELSE coalesce(CASE upper(substr(nta, 1, 2)) WHEN 'BX' THEN 'Bronx' WHEN 'BK' THEN 'Brooklyn'
    WHEN 'MN' THEN 'Manhattan' WHEN 'QN' THEN 'Queens' WHEN 'SI' THEN 'Staten Island' END, 'OTHER') END AS boro
FROM areas
"""

# DuckDB statement: canonical charity borough names.
BOROUGH_NAMES_SQL = """
SELECT org_id, borough, CASE
  WHEN borough IS NULL OR trim(borough) = '' THEN 'OTHER'
  WHEN upper(trim(borough)) IN ('BX', 'BRONX') THEN 'Bronx'
  WHEN upper(trim(borough)) IN ('BK', 'BROOKLYN') THEN 'Brooklyn'
  WHEN upper(trim(borough)) IN ('MN', 'MANHATTAN') THEN 'Manhattan'
  WHEN upper(trim(borough)) IN ('QN', 'QUEENS') THEN 'Queens'
  WHEN upper(trim(borough)) IN ('SI', 'STATEN ISLAND') OR contains(upper(trim(borough)), 'STATEN') THEN 'Staten Island'
  ELSE trim(borough) END AS boro
FROM charities
"""

# DuckDB statement: median-filled area indicators.
IMPUTE_MEDIAN_SQL = """
SELECT nta,
""" + ",\n".join(
    f"  coalesce({c}, (SELECT median({c}) FROM areas), 0) AS {c}" for c in don.AREA_FEATURES
) + "\nFROM areas"

# DuckDB statement: coverage-gap areas.
COVERAGE_GAP_SQL = f"""
WITH v AS ({VALID_COORDINATES_SQL})
SELECT nta, nta_name, latitude, longitude, priority_score FROM v
WHERE service_score < (SELECT median(service_score) FROM v) AND priority_score > (SELECT median(priority_score) FROM v)
  AND nta IS NOT NULL AND nta_name IS NOT NULL
"""

# DuckDB statement: thirty equal-width bins of weekly open hours.
OPEN_HOURS_HISTOGRAM_SQL = """
WITH v AS (SELECT weekly_open_hours AS x FROM food_sites WHERE weekly_open_hours IS NOT NULL),
b AS (SELECT CASE WHEN max(x) > min(x) THEN min(x) ELSE min(x) - 0.5 END AS lo,
             CASE WHEN max(x) > min(x) THEN max(x) ELSE max(x) + 0.5 END AS hi FROM v),
bins AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 30 AS blo, CASE WHEN i = 30 THEN hi ELSE lo + i * (hi - lo) / 30 END AS bhi
         FROM b, range(1, 31) t(i))
SELECT bin, blo AS lo, bhi AS hi,
  (SELECT count(*) FROM v WHERE x >= blo AND (x < bhi OR (bin = 30 AND x <= bhi))) AS n
FROM bins
"""


def loss_rows(spark: SparkSession, root: str) -> DataFrame:
    return don.us_loss_rows(read_table(spark, root, "loss_obs"))


def us_loss_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loss observations that mention the United States or America."""
    return loss_rows(spark, root)


def yearly_loss_median(spark: SparkSession, root: str) -> DataFrame:
    return don.yearly_loss_median(loss_rows(spark, root))


def valid_areas(spark: SparkSession, root: str) -> DataFrame:
    return don.valid_coordinates(read_table(spark, root, "areas"))


def valid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return valid_areas(spark, root)


def areas_with_loss(spark: SparkSession, root: str) -> DataFrame:
    return don.loss_enrich(valid_areas(spark, root), don.yearly_loss_median(loss_rows(spark, root)))


def loss_enrich(spark: SparkSession, root: str) -> DataFrame:
    return areas_with_loss(spark, root).select("nta", F.col("year").cast("int"), "us_loss_pct")


def area_borough(spark: SparkSession, root: str) -> DataFrame:
    areas = read_table(spark, root, "areas")
    return areas.select("nta", area_borough_col(F.col("boro"), F.col("nta")).alias("boro"))


def borough_names(spark: SparkSession, root: str) -> DataFrame:
    orgs = read_table(spark, root, "charities")
    return orgs.select("org_id", "borough", canonical_borough(F.col("borough")).alias("boro"))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    areas = read_table(spark, root, "areas")
    return don.median_fill(areas, don.AREA_FEATURES).select("nta", *don.AREA_FEATURES)


def coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    return don.coverage_gap(valid_areas(spark, root))


@delivers()
def site_schedules(spark: SparkSession, root: str) -> DataFrame:
    return don.site_schedules(read_table(spark, root, "food_sites"))


@delivers(failures=lambda spark, root, table: schedule_failures(don.site_schedules(read_table(spark, root, "food_sites"))))
def schedule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sites counted by whether their schedule text yielded any weekday."""
    parsed = don.site_schedules(read_table(spark, root, "food_sites"))
    return parsed.groupBy((F.size("days_list") > 0).alias("has_days")).agg(F.count(F.lit(1)).alias("n"))


def schedule_failures(parsed: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` sites whose schedule yielded no weekday, lowest site_id first (a report)."""
    return parsed.where(F.size("days_list") == 0).orderBy("site_id").limit(limit).select("site_id", "program", "days")


def org_ingest(spark: SparkSession, root: str) -> DataFrame:
    return don.org_ingest(read_table(spark, root, "charities"))


@delivers()
def column_quality(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_quality(read_table(spark, root, "areas"))


def open_hours_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram(read_table(spark, root, "food_sites"), "weekly_open_hours", bins=30)


def scored_areas(spark: SparkSession, root: str) -> DataFrame:
    areas = don.with_area_borough(areas_with_loss(spark, root))
    return don.donation_priority(areas)


@delivers(
    sites=lambda spark, root, table: site_schedules(spark, root),
    schedule_audit=lambda spark, root, table: schedule_audit(spark, root),
    site_quality=lambda spark, root, table: profile.column_quality(read_table(spark, root, "food_sites")),
    area_quality=lambda spark, root, table: column_quality(spark, root),
    valid_areas=lambda spark, root, table: valid_areas(spark, root),
    areas_with_loss=lambda spark, root, table: areas_with_loss(spark, root),
)
def neighbourhood_priority_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole neighbourhood job: valid areas with borough, loss rate and donation priority."""
    return scored_areas(spark, root).select(
        "nta", "nta_name", "boro", F.col("year").cast("int"), "latitude", "longitude", "need", "service_score",
        "us_loss_pct", "donation_priority_score",
    )


def borough_need(spark: SparkSession, root: str) -> DataFrame:
    return don.borough_need(scored_areas(spark, root))


@delivers(suggestions=lambda spark, root, table: table.orderBy("boro", "rank"))
def charity_ranking_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole charity job: conformed register ranked within borough by donation need and capacity."""
    orgs = don.org_ingest(read_table(spark, root, "charities"))
    return don.org_priority(orgs, don.borough_need(scored_areas(spark, root)))


def area_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled, population-standardised need features per valid area."""
    areas = don.loss_enrich(read_table(spark, root, "areas"), don.yearly_loss_median(loss_rows(spark, root)))
    cols = don.AREA_FEATURES + ["us_loss_pct"]
    # medians are those of all areas, whether or not their coordinates are usable
    filled = don.valid_coordinates(don.median_fill(areas, cols))
    return profile.standardize(filled, cols).select("nta", *cols)


def gap_points(spark: SparkSession, root: str) -> DataFrame:
    return don.coverage_gap(valid_areas(spark, root))


@delivers()
def gap_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-gap clusters within 2 km (haversine DBSCAN, 3 points), NULL outside the gap."""
    labels = density.dbscan_haversine(gap_points(spark, root), "nta", "latitude", "longitude", 2.0, 3)
    return valid_areas(spark, root).select("nta").join(labels.select("nta", "label"), "nta", "left")


@delivers()
def hotspot_sweep(spark: SparkSession, root: str, radii=(1.0, 1.5, 2.0, 2.5, 3.0), min_samples: int = 3) -> DataFrame:
    """Cluster count and noise rate of coverage-gap hotspots per radius in km."""
    pts = stored(gap_points(spark, root).select("nta", "latitude", "longitude"), "gap-points")
    rows = []
    for eps in radii:
        lab = density.dbscan_haversine(pts, "nta", "latitude", "longitude", eps, min_samples)
        found = lab.agg(
            F.lit(float(eps)).alias("eps_km"),
            F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).alias("n_clusters"),
            F.when(F.count(F.lit(1)) > 0, F.avg(F.when(F.col("label") == -1, 1.0).otherwise(0.0))).alias("noise_rate"),
        )
        rows.append(stored(found, "hotspot-counts"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("eps_km", F.col("n_clusters").cast("long"), "noise_rate")


def gap_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean priority, need and service of each coverage-gap hotspot (noise included)."""
    hot = gap_hotspots(spark, root).where(F.col("label").isNotNull())
    areas = read_table(spark, root, "areas")
    return (
        hot.join(areas, "nta")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("priority_score").alias("mean_priority"),
            F.avg("need_score").alias("mean_need"),
            F.avg("service_score").alias("mean_service"),
        )
    )


@delivers()
def pantry_access_run(spark: SparkSession, root: str, reach_km: float = 2.0) -> DataFrame:
    """Whole access job: the food programmes within reach of each area, their service and the nearest one."""
    return access.area_access(valid_areas(spark, root), don.valid_coordinates(read_table(spark, root, "food_sites")), reach_km)


@delivers(
    left_out=lambda spark, root, table: routes.left_out(read_table(spark, root, "food_sites"))
    .where("reason is not null")
    .select("site_id", "program", "reason", "depot_km")
)
def donation_route_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole routing job: short van rounds from the depot to all food programmes, stops in driving order."""
    return routes.plan_rounds(read_table(spark, root, "food_sites"))
