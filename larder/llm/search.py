"""Ranked search: the documents that best match each of a set of queries, scored as BM25 in integers.

Documents are read once, into an index of the terms that some query asks for. Each task then
goes through its documents block by block and, for each query, through one term at a time,
rarest first. A document gets an accumulator when a term first finds it. Once the terms that
are left could not lift a new document to the k-th best score known by then, no accumulators
are added, and the rest of the terms only complete the scores that have been begun. The k best
of each task are merged in two steps.

The queries go to every task, so they are dealt into blocks of bounded size, each with a pass
of its own over the documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.texts import blocks, raw_texts, ready_for_texts, record_batch, word_hashes
from larder.session import stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PARTS_TERMS = np.array([not TERM.match(bytes([b])) for b in range(256)])
QUERY_BYTES = 4 << 20
BLOCK_POSTINGS = 1 << 20
MERGE_PARTS = 64


def _term_hashes(text: bytes) -> list[int]:
    _, hashes = word_hashes(np.frombuffer(text + b"\n", dtype=np.uint8), _PARTS_TERMS)
    return hashes.tolist()


def _index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with terms: how many it has, and which of ``terms`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    whole = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def read(batches):
        terms = shared.value
        for batch in batches:
            for first, joined, starts in blocks(raw_texts(batch["text"])):
                at, hashes = word_hashes(joined, _PARTS_TERMS)
                sizes = np.diff(np.searchsorted(at, starts))
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                of = np.repeat(np.arange(len(sizes)), sizes)[known]
                pairs, counts = np.unique(of * len(terms) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(terms), counts)]
                ids = batch["doc_id"].slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), *lists], schema=whole).filter(pa.array(sizes > 0))

    return docs.mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Ranking:
    """What every task needs: queries as (terms, weights), rarest first, and the size of the corpus."""

    queries: list[tuple[np.ndarray, np.ndarray]]
    documents: int
    words: int
    k: int


class Postings:
    """The documents of a block by term, with each posting's part of a score before the term's weight."""

    def __init__(self, ids, n, lengths, terms, counts, ranking: Ranking):
        damping = 75 + 25 * n * ranking.documents // ranking.words
        of, tf = np.repeat(np.arange(len(ids), dtype=np.int32), lengths), counts.astype(np.int64)
        parts = 1_000_000_000 * tf // (1000 * tf + 12 * damping[of])
        order = np.argsort(terms, kind="stable")
        self.ids, self.docs, self.parts = ids, of[order], parts[order]
        self.terms, self.firsts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.firsts[1:], len(order))
        self.highest = np.maximum.reduceat(self.parts, self.firsts) if len(order) else self.parts


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def ranked_block(postings: Postings, terms: np.ndarray, weights: np.ndarray, k: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's k best documents for one query, less such as stay below ``known``, a k-th best score elsewhere.

    ``terms`` come rarest first. Returns scores and ids.
    """
    at = np.searchsorted(postings.terms, terms)
    here = (at < len(postings.terms)) & (postings.terms[np.minimum(at, len(postings.terms) - 1)] == terms)
    at, weights = at[here], weights[here]
    left = np.cumsum((weights * postings.highest[at])[::-1])[::-1]
    scores, begun, open_ = np.zeros(len(postings.ids), dtype=np.int64), np.zeros(len(postings.ids), dtype=bool), True
    for term, weight, most in zip(at.tolist(), weights.tolist(), left.tolist()):
        if open_ and most < max(known, int(scores.max())):
            kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            open_ = most >= max(known, kth)
        span = slice(postings.firsts[term], postings.ends[term])
        docs, parts = postings.docs[span], postings.parts[span]
        if open_:
            begun[docs] = True
        else:
            going_on = begun[docs]
            docs, parts = docs[going_on], parts[going_on]
        scores[docs] += weight * parts
    found = np.flatnonzero(scores >= max(known, 1))
    return _best(scores[found], postings.ids[found], k)


def _postings(batches, ranking: Ranking):
    """Joins index rows to blocks of about BLOCK_POSTINGS postings."""
    waiting, size = [], 0

    def block():
        table = pa.Table.from_batches(waiting).combine_chunks()
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        if isinstance(terms, pa.ChunkedArray):
            terms, counts = terms.chunk(0), counts.chunk(0)
        lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
        ids, n = (table[c].to_numpy() for c in ("doc_id", "n"))
        return Postings(ids, n, lengths, terms.flatten().to_numpy(), counts.flatten().to_numpy(), ranking)

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += len(batch["terms"].flatten())
        if size >= BLOCK_POSTINGS:
            yield block()
            waiting, size = [], 0
    if waiting:
        yield block()


def _ranked(index: DataFrame, ranking: Ranking) -> DataFrame:
    """The k best documents of each task for each query: query (its number), doc_id, score."""
    shared = index.sparkSession.sparkContext.broadcast(ranking)
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def rank(batches):
        ranking = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(ranking.queries)
        for postings in _postings(batches, ranking):
            for q, (terms, weights) in enumerate(ranking.queries):
                scores, ids = best[q]
                known = int(scores[-1]) if len(scores) == ranking.k else 0
                more, those = ranked_block(postings, terms, weights, ranking.k, known)
                best[q] = _best(np.append(scores, more), np.append(ids, those), ranking.k)
        for q, (scores, ids) in enumerate(best):
            if len(ids):
                yield record_batch(schema, np.full(len(ids), q), ids, scores)

    return index.where("doc_id is not null").mapInArrow(rank, "query int, doc_id long, score long")


def _searched(docs: DataFrame, rows: list, k: int) -> DataFrame | None:
    """The results of one block of queries, given as rows (id, text)."""
    spark = docs.sparkSession
    texts = defaultdict(set)
    for r in rows:
        texts[r["id"]].add(r["text"] or "")
    asked = {q: Counter(h for t in own for h in _term_hashes(t.encode("utf-8", "surrogatepass"))) for q, own in texts.items()}
    asked = {q: terms for q, terms in asked.items() if terms}
    if not asked:
        return None
    vocabulary = np.array(sorted(set().union(*asked.values())), dtype=np.uint64)
    index = stored(_index(docs, vocabulary), "search-index")
    size = index.agg(F.count("*").alias("n"), F.sum("n").alias("words")).first()
    if not size["n"]:
        return None
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each term asked for
        holding[r["term"]] = r["count"]

    queries = []
    for terms in asked.values():
        own = np.searchsorted(vocabulary, np.array(list(terms), dtype=np.uint64))
        weights = [math.floor(1000 * math.log((2 * size["n"] + 2) / (2 * int(holding[t]) + 1))) * c for t, c in zip(own, terms.values())]
        order = np.lexsort((own, holding[own]))
        queries.append((own[order].astype(np.int32), np.array(weights, dtype=np.int64)[order]))
    found = _ranked(index, Ranking(queries, size["n"], size["words"], k))
    numbers = spark.createDataFrame([(q, i) for q, i in enumerate(asked)], "query int, id long")
    for keys in (["query", F.pmod("doc_id", F.lit(MERGE_PARTS))], ["query"]):  # no task gets all tasks' results for a query
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.join(F.broadcast(numbers), "query").select("id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: id, rank (from 1), doc_id, score.

    ``queries`` has the columns id and text. Equal scores are ranked by ascending doc_id;
    documents with a score of 0 are not returned, so a query may have fewer than ``k`` rows, or
    none. A term's weight falls with the number of documents that hold it, its effect levels off
    with repeats and is smaller in long documents. Case is ignored for A-Z.

    A null text has no terms. Queries that share an id (null is one, too) are one query of all their
    different texts. Documents without a doc_id count in the statistics but are never returned; rows
    that repeat a doc_id are ranked one by one. Terms are told apart by 64-bit hashes.
    """
    ready_for_texts(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = queries.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("id"), F.lit(parts))
    found = [_searched(docs, queries.where(block == b).collect(), k) for b in range(parts)]
    found = [f for f in found if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
