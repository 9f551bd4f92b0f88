"""Each operator over a whole table of a folder (mostly ``documents``), as one named job.

The jobs take (spark, folder) and return a DataFrame. They add nothing but the columns by
which their results can be compared from one run to the next.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    disclosure,
    exact_copies,
    language,
    licences,
    packing,
    repeats,
    search,
    sharding,
    similar_texts,
    vector_codes,
    warc,
)
from larder.session import broadcast_if_small, scratch_path, stored
from larder.sources.tables import read_table

SHARDS = [f"shard-{k:03d}" for k in range(128)]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 128."""
    return sharding.assign_shards(documents(spark, folder), SHARDS).select("doc_id", "slot", "shard")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table."""
    return decontamination.leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence, with its source as its folder: doc_id, licence, similarity, origin."""
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string"))
    found = licences.licences(documents(spark, folder).select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "[^/]*$", 0).cast("long").alias("doc_id"), "licence", "similarity", "origin")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the passages of 50 bytes or more that an earlier one has."""
    return repeats.without_repeats(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_texts.similar_groups(documents(spark, folder), words=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of those with a known one."""
    docs = documents(spark, folder)
    held_out = language.held_out(F.col("doc_id"), 4, 2)
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and of the words that reveal it, per document."""
    found = disclosure.private_spans(documents(spark, folder))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    term = lambda t: F.concat_ws(":", F.lit("term"), t["start"].cast("string"), t["end"].cast("string"))
    base, terms = F.transform("spans", place), F.transform("terms", term)
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in disclosure.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return exact_copies.exact_copies(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each item of the ``benchmark`` table."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("id"), "text")
    return search.top_documents(documents(spark, folder), items).withColumnRenamed("id", "item_id")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 numbers of codebook entries, with its error and that of all with its label."""
    rows = read_table(spark, folder, "embeddings")
    books = vector_codes.fit(rows)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(vector_codes.encode(rows, books), "vector-codes")
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    named = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(named).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archive has it, after writing all ``pages`` to WARC files and reading these."""
    path = scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    found = warc.read_archive(spark, path)
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(warc.payload_digest(F.col("payload")))
    return found.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", warc.page_number("refers_to").alias("refers_to")
    )
