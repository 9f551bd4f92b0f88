"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by walking from entry to entry. For each one there is a list of all
others, nearest first. The walk reads the list of the best entry so far and, when it meets a
better one, goes on with that one's list. It ends where the list is further from the best entry
than twice the vector's own distance: by the triangle inequality, nothing beyond can be as near.
A task walks for all its vectors at once, and never measures an entry twice for a vector.

Components are whole numbers, so sums over all rows come out the same however Spark deals the
rows to tasks. The codebooks, whose size doesn't depend on the number of vectors, are all that
the driver holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import ready_for_texts, record_batch

STEPS = 256
LARGEST = 1 << 26
ROWS = 4096


@dataclass
class Codebooks:
    """``entries``: whole numbers by part, entry and place within the part."""

    entries: np.ndarray

    def __post_init__(self):
        #: for each part, the squared distances between entries, and each entry's list of all, nearest first
        self.apart = np.stack([((own[:, None] - own[None]) ** 2).sum(axis=2) for own in self.entries])
        self.lists = np.argsort(self.apart, axis=2, kind="stable")

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd


def whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray, apart: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry, the first of several, and the squared distance to it."""
    rows = np.arange(len(points))
    at = np.zeros(len(points), dtype=np.int64)
    best = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    while len(rows):
        here = at[rows]
        other = lists[here, place[rows]]
        # squared, twice the distance is four times as much
        near = apart[here, other] <= 4 * best[rows]
        rows, other = rows[near], other[near]
        place[rows] += 1
        new = ~seen[rows, other]
        fresh, other = rows[new], other[new]
        seen[fresh, other] = True
        distance = ((points[fresh] - entries[other]) ** 2).sum(axis=1)
        better = (distance < best[fresh]) | (distance == best[fresh]) & (other < at[fresh])
        moved = fresh[better]
        at[moved], best[moved], place[moved] = other[better], distance[better], 0
        rows = rows[place[rows] < len(entries)]
    return at, best


def _coded(batch: pa.RecordBatch, books: Codebooks):
    """Parts of a batch with their numbers by row, part and place, and the entries and distances found."""
    parts, _, width = books.entries.shape
    for first in range(0, batch.num_rows, ROWS):
        rows = batch.slice(first, ROWS)
        values = whole_numbers(rows["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, parts, width)
        found = [nearest(values[:, p], books.entries[p], books.apart[p], books.lists[p]) for p in range(parts)]
        yield rows, values, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the mean, rounded down, of the parts that are nearest to it; unused ones stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, size, width = books.entries.shape
    schema = pa.schema([("cell", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])

    def add(batches):
        totals, counts = np.zeros((parts * size, width), dtype=np.int64), np.zeros(parts * size, dtype=np.int64)
        for batch in batches:
            for _, values, at, _ in _coded(batch, shared.value):
                cells = (at + np.arange(parts) * size).ravel()
                np.add.at(totals, cells, values.reshape(-1, width))
                counts += np.bincount(cells, minlength=len(counts))
        used = np.repeat(counts > 0, width)
        yield record_batch(schema, np.flatnonzero(used), totals.ravel()[used], np.repeat(counts, width)[used])

    sums = vectors.select("vector").mapInArrow(add, "cell int, total long, n long")
    entries = books.entries.copy()
    for r in sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():  # one row for each number in the codebooks
        entries.reshape(-1)[r["cell"]] = r["total"] // r["n"]
    return Codebooks(entries)


def _vectors(rows: DataFrame, length: int) -> DataFrame:
    return rows.where(usable() & (F.size("embedding") == length)).withColumn("vector", F.col("embedding").cast("array<double>"))


def fit(rows: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of ``size`` entries for each of ``parts`` equal parts of the column ``embedding``.

    They start as the parts of the vectors with the smallest ``vec_id`` and move ``rounds`` times to
    the means of what is nearest to them. All usable vectors take part. The first vector's length
    counts: it must be a multiple of ``parts``, and vectors of another length are left out. Without
    any usable vector the result is None.
    """
    ready_for_texts(rows.sparkSession)
    rows = rows.select("vec_id", "embedding")
    first = rows.where(usable() & F.col("vec_id").isNotNull()).orderBy("vec_id", "embedding").limit(size).collect()
    if not first:
        return None
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    values = whole_numbers(np.array([r["embedding"] for r in first if len(r["embedding"]) == length]))
    books = Codebooks(np.ascontiguousarray(values.reshape(len(values), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _moved(_vectors(rows, length), books)
    return books


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Codes of all usable vectors: vec_id, label, code and error.

    ``code`` has two hexadecimal digits for each part, or as many as the largest entry number needs;
    ``error`` is the squared distance, in steps of 1/256, between the vector and what its code stands
    for. Rows without a usable vector of the codebooks' length are left out; repeated rows are coded
    one by one. A missing ``label`` is null. Components beyond 2^18 count as 2^18.
    """
    shared = rows.sparkSession.sparkContext.broadcast(books)
    digits = max(2, len(f"{books.entries.shape[1] - 1:x}"))
    label = F.col("label").cast("long") if "label" in rows.columns else F.lit(None).cast("long")
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.string()), ("error", pa.int64())])

    def read(batches):
        names = np.array([f"{k:0{digits}x}" for k in range(shared.value.entries.shape[1])], dtype=object)
        for batch in batches:
            for own, _, at, distances in _coded(batch, shared.value):
                yield record_batch(schema, own["vec_id"], own["label"], names[at].sum(axis=1), distances.sum(axis=1))

    vectors = _vectors(rows, books.length).select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), "vector")
    return vectors.mapInArrow(read, "vec_id long, label long, code string, error long")
