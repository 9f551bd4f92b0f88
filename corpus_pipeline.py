"""Prepares a corpus for training: from raw documents to packed sequences, in five stages.

Each stage reads all that the one before has kept, as Parquet, and all but the last return the
columns of ``documents``:

1. language: drops texts without letters and texts that are like no known language;
2. exact_copies: of texts that are equal but for white space, keeps one;
3. similar_texts: of texts linked by 80 % of their five-word shingles, keeps one;
4. decontamination: drops documents that hold an item of ``benchmark``;
5. packing: gives every token of the rest a place in a training sequence.

    python corpus_pipeline.py FOLDER_OF_TABLES OUTPUT_FOLDER

Intermediate tables go to ``OUTPUT_FOLDER-work``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, exact_copies, language, packing, similar_texts
from larder.session import broadcast_if_small, build_session, stored
from larder.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the doc_ids in ``dropped``; rows without a doc_id stay."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that have no letters or are far from every language in ``lang``."""
    model = language.fit(docs)
    found = language.identify(docs, model)
    return found.where("not rejected").select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the longest of equal texts; rows that repeat a document are kept once."""
    found = stored(exact_copies.exact_copies(docs), "exact-copies")
    left = _without(docs, found.where("not kept"))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    return _without(docs, similar_texts.similar_groups(docs, words=5, percent=80).where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return _without(docs, decontamination.leaks(docs, read_table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_equal),
    ("similar_texts", one_of_similar),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(checkpoints=f"{sys.argv[2]}-work"), sys.argv[1]).write.parquet(sys.argv[2])
