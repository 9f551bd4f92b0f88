"""Joins documents whose sets of word shingles are nearly the same, without comparing all pairs.

Every set is ordered by how rare its shingles are. Two sets that are alike enough must share a
shingle among the rarest few of each, the prefix, so only documents that meet there are
candidates. Their lengths, the place of the shared shingle and how the sets spread over ranges
of hashes rule out most of those; each pair that is left is compared in full, once.

How common a shingle is comes from counts over all documents in a table of fixed size. Where
shingles share a cell the order is less good but still the same for all documents, so no pair
is lost. Documents with equal sets count as one. Groups of near copies are first linked to
their most typical member, and only documents that are still apart are then compared pairwise.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import raw_texts, ready_for_texts, record_batch, shingles
from larder.operators.density import connected_components
from larder.session import broadcast_if_small, passing_tables, stored

CELLS = 1 << 20
SLICE = 1 << 16
STAR_ROUNDS = 1


def _sets(column: pa.Array, words: int):
    for runs, _ in shingles(raw_texts(column), words):
        yield np.unique(runs)


def _survey(docs: DataFrame, words: int) -> DataFrame:
    """For each document the size of its set, those of four parts of it in ``spread``, and a 128-bit key.

    Further rows are slices of the counts by cell.
    """
    columns = "doc_id long, n long, spread long, set_key binary, slice int, counts binary"
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("spread", pa.int64()), ("set_key", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary())])

    def read(batches):
        counts, waiting, size = np.zeros(CELLS, dtype="<i4"), [], 0
        for batch in batches:
            rows = []
            for own in _sets(batch["text"], words):
                # two sums of well-mixed hashes name the set, whatever the order
                key = np.array([own.sum(dtype=np.uint64), (own * (own >> np.uint64(32) | np.uint64(1))).sum(dtype=np.uint64)])
                parts = np.minimum(np.bincount((own >> np.uint64(62)).astype(np.intp), minlength=4), 0x7FFF)
                rows.append((len(own), int(parts @ [1, 1 << 16, 1 << 32, 1 << 48]), key.tobytes()))
                waiting.append((own >> np.uint64(44)).astype(np.int32))
                size += len(own)
                if size > CELLS:
                    counts += np.bincount(np.concatenate(waiting), minlength=CELLS).astype("<i4")
                    waiting, size = [], 0
            if rows:
                yield record_batch(schema, batch["doc_id"], *zip(*rows), [None] * len(rows), [None] * len(rows))
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=CELLS).astype("<i4")
        for k in range(0, CELLS, SLICE):
            if (part := counts[k : k + SLICE]).any():
                yield record_batch(schema, [None], [None], [None], [None], [k // SLICE], [zlib.compress(part.tobytes(), 1)])

    return docs.mapInArrow(read, columns)


def _ranks(survey: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, on a scale of logarithms that fits 16 bits."""

    schema = pa.schema([("slice", pa.int32()), ("total", pa.binary())])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                totals[k] = totals.get(k, 0) + np.frombuffer(zlib.decompress(packed), dtype="<i4").astype("<i8")
        for k, total in totals.items():
            yield record_batch(schema, [k], [total.tobytes()])

    slices = survey.where("slice is not null").select("slice", "counts").repartition("slice")
    ranks = np.zeros(CELLS, dtype=np.uint16)
    for r in slices.mapInArrow(add, "slice int, total binary").collect():
        ranks[r["slice"] * SLICE : (r["slice"] + 1) * SLICE] = np.log2(1.0 + np.frombuffer(r["total"], dtype="<i8")) * 1500
    return ranks


def _prefixes(docs: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """Each document's rarest shingles in order."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # CELLS entries
    schema = pa.schema([("doc_id", pa.int64()), ("prefix", pa.list_(pa.int64()))])

    def read(batches):
        ranks = shared.value
        for batch in batches:
            rows = []
            for own in _sets(batch["text"], words):
                size = len(own) + (-percent * len(own) // 100) + 1 if len(own) else 0
                first = np.argsort(ranks[(own >> np.uint64(44)).astype(np.intp)], kind="stable")[:size]
                rows.append(own[first].view(np.int64))
            if rows:
                yield record_batch(schema, batch["doc_id"], rows)

    return docs.mapInArrow(read, "doc_id long, prefix array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def read(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield record_batch(schema, part["doc_id"], [own.view(np.int64) for own in _sets(part["text"], words)])

    return docs.mapInArrow(read, "doc_id long, shingles array<long>")


def _possible(percent: int) -> Column:
    """Whether documents a and b that share the shingle at places a.at and b.at can be alike enough."""
    needed = F.ceil(percent * (F.col("a.n") + F.col("b.n")) / (100 + percent))
    by_length = (100 * F.col("a.n") >= percent * F.col("b.n")) & (100 * F.col("b.n") >= percent * F.col("a.n"))
    by_place = 1 + F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) - 1 >= needed
    part = lambda side, k: F.shiftright(F.col(f"{side}.spread"), 16 * k).bitwiseAND(0xFFFF)
    apart = sum((F.abs(part("a", k) - part("b", k)) for k in range(1, 4)), F.abs(part("a", 0) - part("b", 0)))
    return by_length & by_place & (apart <= F.col("a.n") + F.col("b.n") - 2 * needed)


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have an intersection of ``percent`` of their union or more."""
    with passing_tables(texts.sparkSession) as keep:
        pairs = keep(pairs, "candidate-pairs")
        wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
        # made for each of the two joins: that costs less than keeping a table of them on disk
        sets = _full_sets(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi"), words)
        a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        compared = pairs.join(a, "a").join(b, "b").select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
        return stored(compared.where(F.col("both") * 100 >= percent * F.col("either")).select("a", "b"), "links")


def _linked(texts: DataFrame, prefixes: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """The group of each document that shares a shingle of its prefix: doc_id and the group's smallest, label."""
    spark = texts.sparkSession
    with passing_tables(spark) as keep:
        postings = prefixes.select("doc_id", F.posexplode("prefix").alias("at", "shingle"))
        met = keep(postings.withColumn("met", F.expr("count(*) over (partition by shingle)")).where("met > 1").drop("met"), "shared-shingles")
        # how much of a document's prefix others share: a text is more typical than its altered copies
        members = keep(met.groupBy("doc_id").agg(F.count("*").alias("typical")).join(sizes, "doc_id"), "members")
        groups = members.withColumn("label", F.col("doc_id"))
        links = spark.createDataFrame([], "a long, b long")
        for last in [False] * STAR_ROUNDS + [True]:
            labelled = met.join(groups, "doc_id")
            apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            open_ = labelled.join(apart.select("shingle"), "shingle", "left_semi")
            if last:
                pairs = open_.alias("a").join(open_.alias("b"), "shingle").where(F.col("a.label") < F.col("b.label")).where(_possible(percent))
                pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
            else:
                centre = open_.groupBy("shingle").agg(
                    F.max_by(F.struct("doc_id", "n", "spread", "at", "label"), F.struct("typical", -F.col("doc_id"))).alias("c")
                )
                pairs = open_.alias("b").join(centre.select("shingle", "c.*").alias("a"), "shingle").where("a.label != b.label").where(_possible(percent))
                # of the typical texts that it meets, each document is compared with the one it meets most
                pairs = pairs.groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).agg(F.count("*").alias("met"))
                pairs = pairs.groupBy("b").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("a")).select("a", "b")
            found = _verified(pairs, texts, words, percent)
            links = links.unionByName(found)
            if not found.isEmpty():
                ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                grouped = connected_components(links, ids).withColumnRenamed("id", "doc_id")
                groups = members.join(grouped, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
        return stored(groups.select("doc_id", "label"), "linked-texts")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each document the size of its shingle set and the smallest doc_id that links lead to.

    Two documents are linked where ``100 * intersection >= percent * union``. Columns: doc_id,
    n_shingles, component_id. Case is ignored for A-Z. A text with fewer words than a shingle has
    one, made of all of them; a null, empty or blank text has none and no links. Rows without a
    doc_id have no component; rows that repeat one, with equal texts, are repeated in the result.
    """
    ready_for_texts(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    survey = stored(_survey(texts, words), "shingle-survey")
    sizes = survey.where("slice is null")
    classes = stored(sizes.where("n > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first")), "equal-sets")

    firsts = classes.select(F.col("first").alias("doc_id"))
    compared = texts.join(broadcast_if_small(firsts), "doc_id", "left_semi")
    if not sizes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        compared = compared.dropDuplicates(["doc_id"])  # shuffles whole texts
    groups = _linked(compared, _prefixes(compared, _ranks(survey), words, percent), sizes.select("doc_id", "n", "spread").dropDuplicates(["doc_id"]), words, percent)
    joined = classes.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select("set_key", F.coalesce("label", "first").alias("component"))
    return sizes.join(joined, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )
