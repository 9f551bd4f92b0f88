"""Finds documents that hold items of a benchmark, word for word or nearly so.

A document is read in windows as long as each item. A window's SimHash is a 64-bit fingerprint
that differs in few bits from that of a window with nearly the same words. Fingerprints are cut
into four blocks; of two that differ in up to 15 bits, some block differs in 3 at most. Each item is
looked up under all such blocks, which finds every fingerprint within that radius. What is found is
then compared by its shingles, those that few items have counting more.

A window can only be similar enough if most of its shingles occur in the benchmark, which a table
of fixed size tells beforehand. It may take a foreign shingle for one of the benchmark's, never
the reverse, so it saves work and loses nothing.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import raw_texts, ready_for_texts, record_batch, shingles
from larder.session import stored

CELLS = 1 << 23
#: Bits in which fingerprints may differ. Of windows that are just similar enough, 1 to 2 in 100 differ in more.
RADIUS = 15
_BITS = np.arange(64, dtype=np.uint64)


def simhashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprint of each window, ``sizes`` words from ``starts`` on: each bit as most words have it."""
    marks, first = np.zeros(len(starts), dtype=np.uint64), starts.min()
    near, begin = words[first : (starts + sizes).max()], starts - first
    votes = np.zeros(len(near) + 1, dtype=np.int32)
    for bit in _BITS:  # one at a time, as a long text has many windows
        np.cumsum((near >> bit & np.uint64(1)).astype(np.int32), out=votes[1:])
        marks |= (2 * (votes[begin + sizes] - votes[begin]) > sizes).astype(np.uint64) << bit
    return marks


def _items(benchmark: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("item_id", pa.int64()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def read(batches):
        for batch in batches:
            rows = []
            for item_id, (runs, own) in zip(batch["item_id"].to_pylist(), shingles(raw_texts(batch["text"]), words)):
                if len(own):
                    mark = simhashes(own, np.array([0]), np.array([len(own)])).view(np.int64)[0]
                    rows.append((item_id, len(own), mark, runs.view(np.int64)))
            if rows:
                yield record_batch(schema, *zip(*rows))

    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(read, "item_id long, size int, fingerprint long, shingles array<long>")


def _windows(docs: DataFrame, known: np.ndarray, sizes: list[int], words: int, percent: int) -> DataFrame:
    """Documents with windows that may match: all their shingles, and the windows' places and fingerprints."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known))  # CELLS bits
    lists = {"shingles": pa.int64(), "start": pa.int32(), "size": pa.int32(), "fingerprint": pa.int64()}
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.list_(kind)) for name, kind in lists.items()]])

    def read(batches):
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for doc_id, (runs, own) in zip(batch["doc_id"].to_pylist(), shingles(raw_texts(batch["text"]), words)):
                hits = known[(runs >> np.uint64(41)).astype(np.intp)]
                if not hits.any():
                    continue
                sums, found = np.concatenate([[0], np.cumsum(hits)]), []
                for size in sizes:
                    many = max(size - words + 1, 1)
                    if size > len(own) or (size < words and size != len(own)):
                        continue
                    starts = np.flatnonzero(100 * (sums[many:] - sums[:-many]) >= percent * many)
                    if len(starts):
                        found.append((starts, np.full(len(starts), size)))
                if found:
                    starts, size = (np.concatenate(column) for column in zip(*found))
                    marks = simhashes(own, starts, size).view(np.int64)
                    yield record_batch(schema, [doc_id], [runs.view(np.int64)], [starts], [size], [marks])

    return docs.mapInArrow(read, "doc_id long, shingles array<long>, start array<int>, size array<int>, fingerprint array<long>")


def _blocks(changes: int):
    """A row for each 16-bit block of ``fingerprint``, and for each way to change up to ``changes`` of its bits."""
    masks = [sum(1 << b for b in bits) for k in range(changes + 1) for bits in combinations(range(16), k)]
    block = lambda k: F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))
    changed = lambda k: F.transform(F.lit(masks), lambda m: (block(k).bitwiseXOR(m) + F.lit(k << 16)).cast("int"))
    return F.explode(F.flatten(F.array(*[changed(k) for k in range(4)])))


def leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, start and size (in words), similarity.

    One row per document and item, for the window that is most alike. The similarity is that of
    the shingles of ``words`` words, as multisets and weighted; ``percent`` is the least that
    counts. Case is ignored for A-Z. An item shorter than a shingle is only found where it is the
    whole document, and of windows that are barely similar enough a few are missed (see ``RADIUS``).
    Null and empty texts match nothing, nor do rows without an id.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    items = stored(_items(benchmark.where("item_id is not null"), words), "benchmark-items")
    each = items.select("item_id", F.explode("shingles").alias("shingle"))
    known = np.zeros(CELLS, dtype=bool)
    cells = each.select(F.shiftrightunsigned("shingle", 41).cast("int").alias("cell")).distinct()
    known[[r["cell"] for r in cells.collect()]] = True  # at most CELLS rows
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = stored(_windows(texts, known, sizes, words, percent), "benchmark-windows")

    n = items.count()
    spread = each.distinct().groupBy("shingle").agg(F.log(1 + n / F.count("*")).alias("weight"))
    many = F.greatest(F.col("size") - (words - 1), F.lit(1))
    windows = found.select("doc_id", F.explode(F.arrays_zip("start", "size", "fingerprint")).alias("w")).select("doc_id", "w.*")
    marks = windows.select("size", "fingerprint").distinct().select("size", "fingerprint", _blocks(0).alias("block"))
    looked_up = items.select("item_id", "size", F.col("fingerprint").alias("mark"), _blocks(RADIUS // 4).alias("block"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("mark"))) <= RADIUS
    near = marks.join(looked_up, ["size", "block"]).where(close).select("size", "fingerprint", "item_id").distinct()

    weighted = each.join(spread, "shingle").groupBy("item_id").agg(F.collect_list("shingle").alias("of_item"), F.collect_list("weight").alias("weights"))
    candidates = (
        windows.join(near, ["size", "fingerprint"])
        .join(found.select("doc_id", "shingles"), "doc_id")
        .select("doc_id", "item_id", "start", "size", F.slice("shingles", F.col("start") + 1, many).alias("of_window"))
        .join(weighted, "item_id")
    )
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("similarity", pa.float64())])
    foreign = float(np.log(1 + n))  # as much as a shingle that one item has

    def compare(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                weights, own, window = dict(zip(r["of_item"], r["weights"])), Counter(r["of_item"]), Counter(r["of_window"])
                both = sum(weights[s] * min(c, window[s]) for s, c in own.items())
                either = sum(weights.get(s, foreign) * max(own[s], window[s]) for s in own.keys() | window.keys())
                if 100 * both >= percent * either - 1e-9:
                    rows.append((r["doc_id"], r["item_id"], r["start"], r["size"], both / either))
            if rows:
                yield record_batch(schema, *zip(*rows))

    compared = candidates.mapInArrow(compare, "doc_id long, item_id long, start int, size int, similarity double")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.size", "best.similarity"
    )
