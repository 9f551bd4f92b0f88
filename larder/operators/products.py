"""Product catalogue: cleaning, text features, TF-IDF similarity, baskets and rules.

Texts become a sparse (item, term, weight) table. The nearest items come from products of
blocks of vectors, so pairs are never shuffled; only ``cosine_pairs`` returns every pair that
shares a term. The vocabulary (1,000 terms) bounds what travels to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from larder.functions.places import category_set
from larder.session import ship_package, stored

# Diet keywords flagged in ingredient text, with their output columns.
DIET_KEYWORDS = {
    "sugar": "has_sugar",
    "lactose": "has_lactose",
    "gluten": "has_gluten",
    "vegan": "is_vegan",
    "vegetarian": "is_vegetarian",
}

CATALOG_COLUMNS = ["code", "product_name", "categories", "ingredients_text", "purchase_places"]


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def catalog_ingest(products: DataFrame) -> DataFrame:
    """Products that have a name, categories and ingredients (non-empty); rows kept as they are."""
    keep = F.lit(True)
    for c in ("product_name", "categories", "ingredients_text"):
        keep = keep & F.col(c).isNotNull() & (F.col(c) != "")
    return products.where(keep).select(*CATALOG_COLUMNS)


def place_filter(products: DataFrame, place: str = "new york") -> DataFrame:
    """Products whose place list contains ``place``, ignoring case; NULL places never match."""
    return products.where(F.coalesce(F.lower("purchase_places").contains(place.lower()), F.lit(False)))


def items(products: DataFrame) -> DataFrame:
    """One row per code: among distinct rows sharing a code, the smallest
    (product_name, categories, ingredients_text, purchase_places), NULL first."""
    keyed = products.distinct().select(
        "code",
        F.struct(*[F.col(c) for c in CATALOG_COLUMNS[1:]]).alias("_row"),
    )
    best = keyed.groupBy("code").agg(F.min("_row").alias("_row"))
    return best.select("code", "_row.*")


def product_text(item_rows: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Name, categories, ingredients and places joined, lower-cased, stripped of all but
    a-z and white space, split into words with stop words removed."""
    stop = stop_words if stop_words is not None else default_stop_words()
    joined = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in CATALOG_COLUMNS[1:]])
    cleaned = F.regexp_replace(F.lower(joined), r"(?U)[^a-z\s]", "")
    words = F.filter(F.split(cleaned, r"(?U)\s+"), lambda w: (w != "") & ~w.isin(*stop) if stop else w != "")
    return item_rows.select("code", F.array_join(words, " ").alias("clean_text"))


def ingredient_flags(item_rows: DataFrame, keywords: dict[str, str] | None = None) -> DataFrame:
    kw = keywords or DIET_KEYWORDS
    low = F.lower(F.col("ingredients_text"))
    return item_rows.select(
        "code", *[F.coalesce(low.contains(k).cast("int"), F.lit(0)).alias(name) for k, name in kw.items()]
    )


def tfidf(texts: DataFrame, max_features: int = 1000) -> DataFrame:
    """Sparse TF-IDF (smoothed idf + 1, L2-normalised) over the ``max_features`` most
    frequent terms (ties by term). Returns (code, term, weight) for non-zero weights."""
    n_docs = texts.agg(F.count(F.lit(1)).alias("_N"))
    tokens = texts.select("code", F.explode(F.split("clean_text", " ")).alias("term")).where(F.length("term") >= 2)
    tf = tokens.groupBy("code", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_df"))
    vocab = stats.orderBy(F.desc("_total"), "term").limit(max_features)
    weighted = (
        tf.join(F.broadcast(vocab), "term")
        .crossJoin(F.broadcast(n_docs))
        .withColumn("_w", F.col("tf") * (F.log((1 + F.col("_N")) / (1 + F.col("_df"))) + 1))
    )
    norm = Window.partitionBy("code")
    return weighted.select(
        "code", "term", (F.col("_w") / F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(norm))).alias("weight")
    )


def top_terms(weights: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("code").orderBy(F.desc("weight"), "term")
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("code", F.col("rank").cast("int"), "term", "weight")
    )


def _block_pairs(weights: DataFrame, most_blocks: Callable[[int], int], block_items: int) -> GroupedData:
    """Items dealt to blocks, and every pair of blocks once with the vectors of both, grouped by pair.

    Columns: pair, second (whether the item is of the pair's second block), alone (whether both
    blocks are the same; its items then come once), code, places (numbers of terms), weights.
    """
    ship_package(weights.sparkSession)
    vectors = weights.groupBy("code").agg(F.collect_list(F.struct("term", "weight")).alias("_e"))
    vectors = stored(vectors.select("code", F.col("_e.term").alias("terms"), F.col("_e.weight").alias("weights")), "item-vectors")
    terms = pa.array(sorted(r[0] for r in vectors.select(F.explode("terms")).distinct().collect()), pa.string())
    items = vectors.count()
    blocks = max(1, min(-(-items // block_items), most_blocks(items)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch["terms"]
            places = pa.ListArray.from_arrays(named.offsets, pc.index_in(named.values, value_set=terms))
            yield pa.RecordBatch.from_arrays([batch["code"], places, batch["weights"]], ["code", "places", "weights"])

    own, other = F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.mapInArrow(number, "code string, places array<int>, weights array<double>").withColumn("own", own).withColumn("other", other)
    pair = F.least("own", "other") * blocks + F.greatest("own", "other")
    return dealt.select(
        pair.alias("pair"), (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"), "code", "places", "weights"
    ).repartition(blocks * (blocks + 1), "pair").groupBy("pair")


class _Vectors:
    """Some items of a block in the order of their codes; slices of them as dense matrices."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("code").combine_chunks()
        places, weights = (rows[c].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.float64())) for c in ("places", "weights"))
        self.codes = rows["code"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
        self.ends = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.places = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.weights = weights.flatten().to_numpy(zero_copy_only=False)
        self.width = int(self.places.max()) + 1 if len(self.places) else 1

    def __len__(self) -> int:
        return len(self.codes)

    def dense(self, first: int, last: int, width: int) -> np.ndarray:
        ends = self.ends[first : last + 1]
        out = np.zeros((len(ends) - 1, width))
        part = slice(ends[0], ends[-1])
        out[np.repeat(np.arange(len(out)), np.diff(ends)), self.places[part]] = self.weights[part]
        return out


def _both_blocks(batches: Iterable[pa.RecordBatch]) -> tuple[_Vectors, _Vectors, bool]:
    rows = pa.Table.from_batches(batches)
    alone = rows["alone"][0].as_py()
    left = _Vectors(rows.filter(pc.invert(rows["second"])))
    return left, left if alone else _Vectors(rows.filter(rows["second"])), alone


def cosine_pairs(weights: DataFrame, block_items: int = 2000) -> DataFrame:
    """Cosine of every ordered pair of different items sharing a term (score > 0).

    Scores are products of blocks of vectors, so only items are shuffled, never pairs.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, alone = _both_blocks(batches)
        width = max(left.width, right.width)
        others = right.dense(0, len(right), width).T
        for k in range(0, len(left), 250):
            scores = left.dense(k, min(k + 250, len(left)), width) @ others
            if alone:
                scores[np.arange(len(scores)), np.arange(k, k + len(scores))] = 0
            row, at = np.nonzero(scores > 0)
            a, b, found = left.codes.take(pa.array(row + k)), right.codes.take(pa.array(at)), pa.array(scores[row, at])
            for src, dst in [(a, b)] if alone else [(a, b), (b, a)]:
                yield pa.RecordBatch.from_arrays([src, dst, found], ["src", "dst", "score"])

    return _block_pairs(weights, lambda items: items, block_items).applyInArrow(compare, "src string, dst string, score double")


class _Best:
    """The n best scores so far of each item of a block and the places of the items that they belong to."""

    def __init__(self, items: int, n: int):
        self.n, self.scores, self.at = n, np.zeros((items, n)), np.full((items, n), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, at: np.ndarray, scores: np.ndarray) -> None:
        """Of equal scores the lowest places stay."""
        if not len(rows):
            return
        items, place = np.unique(rows, return_inverse=True)
        place = np.concatenate([np.repeat(np.arange(len(items)), self.n), place])
        at, scores = np.concatenate([self.at[items].ravel(), at]), np.concatenate([self.scores[items].ravel(), scores])
        order = np.lexsort((at, -scores, place))
        rank = np.arange(len(order)) - np.searchsorted(place[order], np.arange(len(items)))[place[order]]
        order = order[rank < self.n]
        self.at[items], self.scores[items] = at[order].reshape(-1, self.n), scores[order].reshape(-1, self.n)

    def look(self, rough: np.ndarray, own: np.ndarray, others: np.ndarray, row: int, column: int, slack: float) -> None:
        """Takes in the products of ``own`` (items from ``row`` on) and ``others`` (from ``column`` on).

        ``rough`` has them in single precision, wrong by less than ``slack``. Only those that may be
        among the best are worked out exactly; where too many may be, the item's whole row is.
        """
        least = self.scores[row : row + len(own), -1]
        near = rough > (least - slack)[:, None]
        whole = (least <= 2 * slack) | (np.count_nonzero(near, axis=1) > 8 * self.n)
        near[whole] = False
        r, c = np.nonzero(near)
        exact = np.round(np.einsum("ij,ij->i", own[r], others[c]), 12)
        self.add(r + row, c + column, exact)
        r = np.flatnonzero(whole)
        if not len(r):
            return
        scores = np.round(own[r] @ others.T, 12)
        scores[rough[r] == -np.inf] = 0
        line, found = np.arange(len(r)), []
        for _ in range(min(self.n, len(others))):
            best = scores.argmax(axis=1)  # of equal scores the first, so the smallest code
            found.append((r + row, best + column, scores[line, best]))
            scores[line, best] = 0
        r, c, exact = (np.concatenate(x) for x in zip(*found))
        self.add(r[exact > 0], c[exact > 0], exact[exact > 0])

    def pairs(self, own: pa.Array, others: pa.Array) -> pa.RecordBatch:
        row, k = np.nonzero(self.scores > 0)
        found = [own.take(pa.array(row)), others.take(pa.array(self.at[row, k])), pa.array(self.scores[row, k])]
        return pa.RecordBatch.from_arrays(found, ["src", "dst", "score"])


def nearest_items(weights: DataFrame, n: int = 5, block_items: int = 2000, tile: int = 1000) -> DataFrame:
    """Candidates for the n nearest items of each: (src, dst, score), scores above 0 only.

    Every item is compared with every other, but as products of matrices: items are dealt to
    blocks, and a task that compares two blocks returns only the n best of each for every item of
    the other (ties by dst). So what is shuffled is items, once for each block, and never pairs.
    There are few blocks, of up to 100,000 items; tasks make their vectors dense ``tile`` items at
    a time. Scores are rounded to 12 places, which makes the ties of equal texts real.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, alone = _both_blocks(batches)
        width = max(left.width, right.width)
        of_left, of_right = _Best(len(left), n), _Best(len(right), n)
        for i in range(0, len(left), tile):
            a = left.dense(i, min(i + tile, len(left)), width)
            rough_a, longest = a.astype(np.float32), np.linalg.norm(a, axis=1).max()
            for j in range(0, len(right), tile):
                b = right.dense(j, min(j + tile, len(right)), width)
                slack = 1e-5 * longest * np.linalg.norm(b, axis=1).max()
                rough = rough_a @ b.astype(np.float32).T
                if alone and i == j:
                    np.fill_diagonal(rough, -np.inf)
                of_left.look(rough, a, b, i, j, slack)
                if not alone:
                    of_right.look(rough.T, b, a, j, i, slack)
        yield of_left.pairs(left.codes, right.codes)
        if not alone:
            yield of_right.pairs(right.codes, left.codes)

    few = lambda items: max(12, -(-items // 100_000))
    return _block_pairs(weights, few, block_items).applyInArrow(compare, "src string, dst string, score double")


def similar_items(pairs: DataFrame, item_rows: DataFrame, n: int = 5) -> DataFrame:
    """The n most similar other items per item (ties by dst); items short of n positive
    scores are filled with zero-score items in code order."""
    codes = item_rows.select("code", "product_name")
    w = Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    top = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    # zero-score fill: the 2n smallest codes cover any item's shortfall
    smallest = codes.select(F.col("code").alias("dst")).orderBy("dst").limit(2 * n)
    fill = (
        codes.select(F.col("code").alias("src"))
        .crossJoin(F.broadcast(smallest))
        .where(F.col("src") != F.col("dst"))
        .join(top.select("src", "dst"), ["src", "dst"], "left_anti")
        .withColumn("score", F.lit(0.0))
    )
    both = top.unionByName(fill)
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = codes.select(F.col("code").alias("dst"), F.col("product_name").alias("dst_name"))
    return ranked.join(names, "dst", "left").select("src", F.col("rank").cast("int"), "dst", "dst_name", "score")


def category_sets(item_rows: DataFrame) -> DataFrame:
    return item_rows.select("code", category_set(F.col("categories")).alias("basket"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every non-empty item set contained in at least min_support of all baskets (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    total = baskets.count()
    model = FPGrowth(itemsCol="basket", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        (F.col("freq") / F.lit(total)).alias("support"),
        F.col("freq").cast("long").alias("n_baskets"),
    ).where(F.col("support") >= min_support)


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Every split of every frequent set (2+ items) into antecedent and consequent, lift >= 1."""
    multi = itemsets.where(F.size("items") >= 2)
    masks = multi.select(
        "items",
        "support",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("_mask"),
    )
    idx = F.sequence(F.lit(0), F.size("items") - 1)

    def pick(in_antecedent: bool):
        chosen = F.filter(
            idx,
            lambda i: (F.pmod(F.floor(F.col("_mask") / F.pow(F.lit(2), i)), 2) == (1 if in_antecedent else 0)),
        )
        return F.transform(chosen, lambda i: F.element_at(F.col("items"), i + 1))

    splits = masks.select(pick(True).alias("antecedent"), pick(False).alias("consequent"), "support")
    sup = itemsets.select(F.col("items").alias("_set"), F.col("support").alias("_s"))
    rules = (
        splits.join(sup.withColumnRenamed("_set", "antecedent").withColumnRenamed("_s", "_sa"), "antecedent")
        .join(sup.withColumnRenamed("_set", "consequent").withColumnRenamed("_s", "_sc"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "support",
            (F.col("support") / F.col("_sa")).alias("confidence"),
            (F.col("support") / F.col("_sa") / F.col("_sc")).alias("lift"),
        )
    )
    return rules.where(F.col("lift") >= 1)


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    order = [
        F.desc("lift"),
        F.desc("confidence"),
        F.array_join("antecedent", ","),
        F.array_join("consequent", ","),
    ]
    top = rules.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *rules.columns)


def pca_projection(weights: DataFrame, item_rows: DataFrame, k: int = 2) -> DataFrame:
    """Projection of each item's centred TF-IDF vector on the top-k principal axes.

    The covariance is assembled from per-item term pairs into a vocabulary-sized
    matrix (bounded by the vocabulary, not the items); its eigenvectors come back as a
    small (term, axis) table that is broadcast for the projection.
    """
    spark = weights.sparkSession
    n_items = item_rows.count()
    terms = [r[0] for r in weights.select("term").distinct().orderBy("term").collect()]
    index = {t: i for i, t in enumerate(terms)}
    d = len(terms)
    if d == 0 or n_items < 2:
        return item_rows.select("code", *[F.lit(0.0).alias(f"pc{i + 1}") for i in range(k)])
    a = weights.select("code", F.col("term").alias("ta"), F.col("weight").alias("wa"))
    b = weights.select("code", F.col("term").alias("tb"), F.col("weight").alias("wb"))
    cross = a.join(b, "code").groupBy("ta", "tb").agg(F.sum(F.col("wa") * F.col("wb")).alias("s")).collect()
    sums = {r[0]: r[1] for r in weights.groupBy("term").agg(F.sum("weight")).collect()}
    xtx = np.zeros((d, d))
    for ta, tb, s in cross:
        xtx[index[ta], index[tb]] = s
    mu = np.zeros(d)
    for t, s in sums.items():
        mu[index[t]] = s / n_items
    cov = (xtx - n_items * np.outer(mu, mu)) / (n_items - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    offset = [float(mu @ axes[:, j]) for j in range(k)]
    rows = [(t, *[float(axes[index[t], j]) for j in range(k)]) for t in terms]
    axes_df = spark.createDataFrame(rows, "term string, " + ", ".join(f"a{j} double" for j in range(k)))
    proj = weights.join(F.broadcast(axes_df), "term").groupBy("code").agg(
        *[F.sum(F.col("weight") * F.col(f"a{j}")).alias(f"_p{j}") for j in range(k)]
    )
    return item_rows.select("code").join(proj, "code", "left").select(
        "code", *[(F.coalesce(F.col(f"_p{j}"), F.lit(0.0)) - offset[j]).alias(f"pc{j + 1}") for j in range(k)]
    )


def embed_products(texts: DataFrame, encoder=None, dims: int = 64) -> DataFrame:
    """A dense vector per item from its cleaned text.

    ``encoder`` is a caller-supplied function from a pandas Series of texts to a list of
    float vectors (for example a sentence encoder loaded once per worker); it runs in an
    Arrow-batched pandas UDF. Without one, a hashed bag of words normalised to unit
    length is used, which is deterministic but not semantic.
    """
    if encoder is None:
        from pyspark.ml.feature import HashingTF, Normalizer
        from pyspark.ml.functions import vector_to_array

        words = texts.select("code", F.split("clean_text", " ").alias("_words"))
        hashed = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=dims).transform(words)
        normed = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0).transform(hashed)
        return normed.select("code", vector_to_array("_vec", "float32").alias("embedding"))
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import ArrayType, FloatType

    def encode(batch: pd.Series) -> pd.Series:
        return pd.Series([list(map(float, v)) for v in encoder(batch)])

    udf = pandas_udf(encode, ArrayType(FloatType()))
    return texts.select("code", udf("clean_text").alias("embedding"))


def hybrid_weights(weights: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One vector per item whose products are the mean of the TF-IDF and the embedding cosine.

    Both vectors have unit length; each is divided by the root of 2 and they are put end to end.
    Embedding dimensions are named by number, which no term is. Returns (code, term, weight).
    """
    half = F.sqrt(F.lit(0.5))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    dense = embeddings.select("code", norm.alias("_norm"), F.posexplode("embedding").alias("_dim", "_x")).where("_x != 0")
    return weights.select("code", "term", (F.col("weight") * half).alias("weight")).unionByName(
        dense.select("code", F.col("_dim").cast("string").alias("term"), (F.col("_x") / F.col("_norm") * half).alias("weight"))
    )
