"""Catalogue jobs over a folder of tables: cleaning, text features, similarity, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import product_groups as groups
from larder.operators import products as prod
from larder.session import stored
from larder.sinks.publish import delivers
from larder.sources.tables import read_table

# DuckDB statement: catalogue rows that have a name, categories and ingredients.
CATALOG_INGEST_SQL = """
SELECT code, product_name, categories, ingredients_text, purchase_places FROM products
WHERE product_name IS NOT NULL AND product_name <> '' AND categories IS NOT NULL AND categories <> ''
  AND ingredients_text IS NOT NULL AND ingredients_text <> ''
"""

# DuckDB statement: New York products.
PLACE_FILTER_SQL = f"""
SELECT * FROM ({CATALOG_INGEST_SQL}) WHERE contains(lower(purchase_places), 'new york')
"""

# DuckDB statement: one item per code.
ITEMS_SQL = f"""
SELECT code, product_name, categories, ingredients_text, purchase_places FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY product_name NULLS FIRST, categories NULLS FIRST,
    ingredients_text NULLS FIRST, purchase_places NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM ({PLACE_FILTER_SQL}))) WHERE rn = 1
"""

# DuckDB statement: diet keyword flags per item.
INGREDIENT_FLAGS_SQL = f"""
SELECT code,
  CAST(coalesce(contains(lower(ingredients_text), 'sugar'), false) AS INTEGER) AS has_sugar,
  CAST(coalesce(contains(lower(ingredients_text), 'lactose'), false) AS INTEGER) AS has_lactose,
  CAST(coalesce(contains(lower(ingredients_text), 'gluten'), false) AS INTEGER) AS has_gluten,
  CAST(coalesce(contains(lower(ingredients_text), 'vegan'), false) AS INTEGER) AS is_vegan,
  CAST(coalesce(contains(lower(ingredients_text), 'vegetarian'), false) AS INTEGER) AS is_vegetarian
FROM ({ITEMS_SQL})
"""


def item_rows(spark: SparkSession, root: str) -> DataFrame:
    return prod.items(prod.place_filter(prod.catalog_ingest(read_table(spark, root, "products"))))


def texts(spark: SparkSession, root: str) -> DataFrame:
    return prod.product_text(item_rows(spark, root))


def weights(spark: SparkSession, root: str) -> DataFrame:
    return prod.tfidf(texts(spark, root))


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    return prod.catalog_ingest(read_table(spark, root, "products"))


def place_filter(spark: SparkSession, root: str) -> DataFrame:
    return prod.place_filter(prod.catalog_ingest(read_table(spark, root, "products")))


def product_text(spark: SparkSession, root: str) -> DataFrame:
    return texts(spark, root)


def ingredient_flags(spark: SparkSession, root: str) -> DataFrame:
    return prod.ingredient_flags(item_rows(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return weights(spark, root)


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    return prod.top_terms(weights(spark, root))


def cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    return prod.cosine_pairs(weights(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    return prod.similar_items(prod.nearest_items(weights(spark, root)), item_rows(spark, root))


def category_sets(spark: SparkSession, root: str) -> DataFrame:
    return prod.category_sets(item_rows(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return prod.frequent_itemsets(prod.category_sets(item_rows(spark, root)))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return prod.association_rules(frequent_itemsets(spark, root))


def top_rules(spark: SparkSession, root: str) -> DataFrame:
    return prod.top_rules(association_rules(spark, root))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    return prod.pca_projection(weights(spark, root), item_rows(spark, root))


def embed_products(spark: SparkSession, root: str) -> DataFrame:
    """A unit vector per New York product from its cleaned text (hashed bag of words by default)."""
    return prod.embed_products(texts(spark, root))


def joint_weights(spark: SparkSession, root: str) -> DataFrame:
    """Vectors whose products are the mean of TF-IDF cosine and embedding cosine."""
    known = groups.usable_embeddings(read_table(spark, root, "product_embeddings"))
    tfidf_weights = weights(spark, root)
    return prod.hybrid_weights(tfidf_weights, known.join(item_rows(spark, root), "code", "left_semi"))


def hybrid_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Top five products by the mean of TF-IDF cosine and embedding cosine.

    Embeddings come from the table product_embeddings; a product without one counts 0 for that part.
    """
    return prod.similar_items(prod.nearest_items(joint_weights(spark, root)), item_rows(spark, root))


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """Each product's similarity to landmark products that lie far apart."""
    vectors = stored(joint_weights(spark, root), "joint-weights")
    return groups.similarity_features(vectors, groups.landmarks(vectors), item_rows(spark, root))


def standardised(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return groups.standardised_vectors(weights(spark, root), read_table(spark, root, "product_embeddings"), item_rows(spark, root))


@delivers(dimensions=lambda spark, root, table: standardised(spark, root)[1])
def hybrid_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Standardised word and embedding vectors of each product, with its similarities to landmarks."""
    return standardised(spark, root)[0].join(product_features(spark, root), "code")


@delivers(settings=lambda spark, root, table: table.select("method", "setting", "silhouette", "best").distinct())
def product_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The label of each product in the best clustering that each of four methods finds."""
    return groups.cluster_search(product_features(spark, root))


@delivers(
    similar_items=lambda spark, root, table: table.select(F.col("code").alias("src"), F.inline("similar")),
    association_rules=lambda spark, root, table: association_rules(spark, root),
    top_rules=lambda spark, root, table: top_rules(spark, root),
    cluster_sizes=lambda spark, root, table: table.groupBy("cluster_method", "cluster").count(),
)
def product_similarity_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole catalogue job: each New York product with its cleaned text, diet flags, strongest terms,
    five most similar products and cluster. Category rules are written beside it."""
    items = stored(item_rows(spark, root), "catalogue-items")
    cleaned = prod.product_text(items)
    words = stored(prod.tfidf(cleaned), "catalogue-weights")
    known = groups.usable_embeddings(read_table(spark, root, "product_embeddings")).join(items, "code", "left_semi")
    joint = stored(prod.hybrid_weights(words, known), "joint-weights")
    clusters = groups.cluster_search(groups.similarity_features(joint, groups.landmarks(joint), items)).where("best")
    ranked = lambda fields: F.array_sort(F.collect_list(F.struct(*fields)))
    similar = prod.similar_items(prod.nearest_items(joint), items).groupBy(F.col("src").alias("code"))
    terms = prod.top_terms(words).groupBy("code").agg(ranked(["rank", "term"])["term"].alias("top_terms"))
    return (
        items.join(cleaned, "code")
        .join(prod.ingredient_flags(items), "code")
        .join(terms, "code", "left")
        .join(similar.agg(ranked(["rank", "dst", "dst_name", "score"]).alias("similar")), "code", "left")
        .join(clusters.select("code", F.col("method").alias("cluster_method"), F.col("label").alias("cluster")), "code", "left")
    )
