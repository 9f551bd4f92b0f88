"""Clustering jobs over mapped restaurant locations and neighbourhood features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_KM, unit_vector
from larder.operators import clustering as cl
from larder.operators import density
from larder.operators.hierarchy import density_hierarchy as density_clusters
from larder.operators.learning import training_table
from larder.plans.neighbourhoods import area_feature_matrix, gap_hotspots, scored_areas, valid_areas
from larder.session import stored
from larder.sinks.publish import delivers
from larder.sources.tables import read_table

COORDS = ["latitude", "longitude"]


def points(spark: SparkSession, root: str) -> DataFrame:
    """Mapped locations with both coordinates, as raw degrees."""
    loc = read_table(spark, root, "restaurant_locations")
    return loc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("osm_id", *COORDS)


def location_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means clusters of locations (several restarts, lowest within-cluster cost)."""
    return cl.kmeans_labels(points(spark, root), "osm_id", COORDS, k=4, seed=42, restarts=5)


def sampled_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Centres fitted on a repeatable ~10% sample; every location labelled by its nearest centre."""
    return cl.sampled_kmeans(points(spark, root), "osm_id", COORDS, k=4, fraction=0.1, seed=42)


def dbscan(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters with radius 0.02 degrees and at least 10 points in reach."""
    return density.dbscan_euclidean(points(spark, root), "osm_id", COORDS, 0.02, 10)


def density_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Core distance and least reachability within 0.05 degrees, labels from a 0.02 cut."""
    pts = points(spark, root)
    reach = density.reachability(pts, "osm_id", COORDS, 10, 0.05)
    labels = density.dbscan_euclidean(pts, "osm_id", COORDS, 0.02, 10).select("osm_id", "label")
    return reach.join(labels, "osm_id")


def gaussian_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Label of the most probable of four full-covariance Gaussian components."""
    pts = points(spark, root)
    feats = VectorAssembler(inputCols=COORDS, outputCol="features").transform(pts)
    model = GaussianMixture(k=4, seed=42, featuresCol="features", predictionCol="label").fit(feats)
    return cl.renumber(model.transform(feats).select("osm_id", "label"), "osm_id")


def hierarchical_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Four clusters by repeated bisection of the cluster with the largest spread."""
    pts = points(spark, root)
    feats = VectorAssembler(inputCols=COORDS, outputCol="features").transform(pts)
    model = BisectingKMeans(k=4, seed=42, featuresCol="features", predictionCol="label").fit(feats)
    return cl.renumber(model.transform(feats).select("osm_id", "label"), "osm_id")


def area_features(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The need features of all valid areas and their columns, dealt to tasks for dozens of fits at once."""
    feats = training_table(area_feature_matrix(spark, root), ["nta"], "area-features", per_task=20_000)
    return feats, [c for c in feats.columns if c != "nta"]


def segment_profile(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Size and mean standardised features of each segment."""
    means = [F.avg(c).alias(c) for c in features.columns if c != "nta"]
    return segments.join(features, "nta").groupBy("label").agg(F.count("*").alias("areas"), *means)


@delivers(segment_profile=lambda spark, root, table: segment_profile(table, area_feature_matrix(spark, root)))
def area_segments(spark: SparkSession, root: str) -> DataFrame:
    """k-means segments of the standardised need features, k chosen from 3-6 by silhouette."""
    feats, cols = area_features(spark, root)
    found = cl.best_segments(feats, "nta", cols)
    return cl.segment_labels(feats, "nta", cols, found and found[0])


def kmeans_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population spread of the silhouette over repeated k-means runs per k."""
    feats, cols = area_features(spark, root)
    return cl.kmeans_grid(feats, "nta", cols, ks=(3, 4, 5, 6), repeats=5, seed=42)


def cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette, Davies-Bouldin and Calinski-Harabasz of the density clusters."""
    pts = points(spark, root)
    labels = density.dbscan_euclidean(pts, "osm_id", COORDS, 0.02, 10).select("osm_id", "label")
    return cl.cluster_quality(pts.join(labels, "osm_id"), "osm_id", COORDS)


def cluster_stability(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Mean adjusted Rand index of neighbourhood k-means over pairs of 80% subsamples, for the k that
    suits all areas best unless one is given."""
    feats, cols = area_features(spark, root)
    if k is None:
        found = cl.best_segments(feats, "nta", cols)
        k = found[0].k if found else 3
    return cl.bootstrap_stability(feats, "nta", cols, k=k, runs=20, fraction=0.8, seed=42)


def geo_cluster_compare(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of six clusterings of the mapped locations, best silhouette first
    (then lowest Davies-Bouldin); a method that fails yields a row with its error."""
    pts = points(spark, root)
    methods = {
        "kmeans": lambda: location_kmeans(spark, root).select("osm_id", "label"),
        "sampled_kmeans": lambda: sampled_kmeans(spark, root),
        "hierarchical": lambda: hierarchical_clusters(spark, root),
        "gaussian_mixture": lambda: gaussian_mixture(spark, root),
        "dbscan": lambda: dbscan(spark, root).select("osm_id", "label"),
        "mean_shift": lambda: mean_shift(spark, root),
    }
    rows = []
    for name, make in methods.items():
        try:
            q = cl.cluster_quality(pts.join(make(), "osm_id"), "osm_id", COORDS).first()
            rows.append((name, q["n_clusters"], q["n_noise"], q["silhouette"], q["davies_bouldin"],
                         q["calinski_harabasz"], None))
        except Exception as err:  # a failing method is reported, not fatal
            rows.append((name, None, None, None, None, None, f"{type(err).__name__}: {err}"))
    table = spark.createDataFrame(
        rows,
        "method string, n_clusters bigint, n_noise bigint, silhouette double, davies_bouldin double, "
        "calinski_harabasz double, error string",
    )
    return table.orderBy(F.desc_nulls_last("silhouette"), F.asc_nulls_last("davies_bouldin"), "method")


#: Radii in km at which density clusters are looked for.
RADII_KM = (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)


def _hierarchy(points: DataFrame, key: str, min_size: int, min_samples: int) -> DataFrame:
    """Density clusters by distance in km, measured through the earth, which differs little at these radii."""
    place = unit_vector(F.col("latitude"), F.col("longitude"))
    placed = points.select(key, *[(c * EARTH_RADIUS_KM).alias(n) for c, n in zip(place, "xyz")])
    return density_clusters(placed, key, ["x", "y", "z"], RADII_KM, min_size, min_samples)


def area_density(spark: SparkSession, root: str) -> DataFrame:
    """Label, strength and persistence of the density cluster of each valid area."""
    return _hierarchy(valid_areas(spark, root), "nta", 12, 5)


def density_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchical density clusters of mapped restaurants and of areas: kind, id, label, strength, persistence."""
    found = {"restaurant": (_hierarchy(points(spark, root), "osm_id", 10, 10), "osm_id"), "area": (area_density(spark, root), "nta")}
    rows = [df.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), "label", "strength", "persistence") for kind, (df, key) in found.items()]
    return rows[0].unionByName(rows[1])


@dataclass
class AreaModels:
    """Every clustering of the areas, with what the choice between them rests on."""

    density: DataFrame
    segments: DataFrame
    hotspots: DataFrame
    density_clusters: int
    density_persistence: float | None
    density_noise: float
    kmeans_k: int | None
    kmeans_silhouette: float | None
    gap_clusters: int

    @property
    def chosen(self) -> str:
        """The first that is good enough: density clusters, k-means, gap hotspots, any k-means, or none."""
        persistent = self.density_persistence is not None and self.density_persistence >= 0.5
        if self.density_clusters >= 2 and persistent and self.density_noise < 0.6:
            return "density_hierarchy"
        if self.kmeans_silhouette is not None and self.kmeans_silhouette >= 0.45:
            return "kmeans"
        if self.gap_clusters >= 1:
            return "gap_hotspots"
        return "none" if self.kmeans_k is None else "kmeans"


def area_models(spark: SparkSession, root: str) -> AreaModels:
    feats, cols = area_features(spark, root)
    found = cl.best_segments(feats, "nta", cols)
    k, silhouette = (found[0].k, found[1]) if found else (None, None)
    segments = stored(cl.segment_labels(feats, "nta", cols, found and found[0]), "area-segments")
    hotspots = stored(gap_hotspots(spark, root), "gap-hotspots")
    density = stored(area_density(spark, root), "area-density")
    clusters = lambda df: df.where("label >= 0").select("label").distinct().count()
    about = density.agg(F.avg("persistence").alias("persistence"), F.avg((F.col("label") < 0).cast("double")).alias("noise")).first()
    noise = 1.0 if about["noise"] is None else about["noise"]
    return AreaModels(density, segments, hotspots, clusters(density), about["persistence"], noise, k, silhouette, clusters(hotspots))


def cluster_choice(spark: SparkSession, root: str) -> DataFrame:
    """The chosen area model with the figures behind the choice."""
    m = area_models(spark, root)
    return spark.createDataFrame(
        [(m.chosen, m.density_clusters, m.density_persistence, m.density_noise, m.kmeans_k, m.kmeans_silhouette, m.gap_clusters)],
        "chosen_model string, density_clusters long, density_persistence double, density_noise double, kmeans_k int, kmeans_silhouette double, gap_clusters long",
    )


def labelled_areas(spark: SparkSession, root: str, models: AreaModels) -> DataFrame:
    areas = scored_areas(spark, root).select(
        "nta", "nta_name", "boro", "latitude", "longitude", "need_score", "service_score", "priority_score", "donation_priority_score"
    )
    density = models.density.select("nta", F.col("label").alias("density_label"), F.col("strength").alias("density_strength"))
    report = areas.join(density, "nta", "left")
    report = report.join(models.segments.select("nta", F.col("label").alias("kmeans_label")), "nta", "left")
    report = report.join(models.hotspots.select("nta", F.col("label").alias("gap_label")), "nta", "left")
    label = {"density_hierarchy": "density_label", "kmeans": "kmeans_label", "gap_hotspots": "gap_label"}.get(models.chosen)
    return report.select("*", F.lit(models.chosen).alias("chosen_model"), (F.col(label) if label else F.lit(None)).cast("int").alias("chosen_label"))


@delivers(
    hotspots=lambda spark, root, table: table.where("gap_label is not null"),
    model_labels=lambda spark, root, table: table.select("nta", "density_label", "density_strength", "kmeans_label", "gap_label"),
)
def area_report(spark: SparkSession, root: str) -> DataFrame:
    """Per valid area: ids, scores, donation score, every model's label and the chosen one."""
    return labelled_areas(spark, root, area_models(spark, root))


def model_profiles(report: DataFrame) -> DataFrame:
    """Size and mean scores of each cluster of each model in an area report, noise included."""
    labels = report.unpivot(
        ["nta", "need_score", "service_score", "priority_score", "donation_priority_score"],
        ["density_label", "kmeans_label", "gap_label"], "model", "label",
    )
    scores = [F.avg(c).alias(c) for c in ("need_score", "service_score", "priority_score", "donation_priority_score")]
    return labels.where("label is not null").groupBy("model", "label").agg(F.count("*").alias("areas"), *scores)


@delivers(cluster_profiles=lambda spark, root, table: model_profiles(table))
def area_cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole area job: need segments, coverage-gap hotspots and density clusters of all areas, with the
    model that fits best and the figures behind the choice."""
    models = area_models(spark, root)
    figures = {"density_persistence": models.density_persistence, "kmeans_silhouette": models.kmeans_silhouette}
    return labelled_areas(spark, root, models).withColumns({name: F.lit(v).cast("double") for name, v in figures.items()})


def mean_shift(spark: SparkSession, root: str, bandwidth: float | None = None) -> DataFrame:
    """Modes of location density by flat-kernel mean shift; each location labelled by its mode."""
    return cl.mean_shift(points(spark, root), "osm_id", COORDS, bandwidth)
