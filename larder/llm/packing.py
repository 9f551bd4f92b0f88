"""Packs tokenised documents into training sequences of a fixed length, with little room left.

The plan is made on the driver from one number per length (how many pieces have it), so its
size depends on the sequence length alone. The large lengths are put in groups of equal cardinality and
rounded up to the longest of their group. For these few sizes a linear program finds how often to use each way of filling a sequence (by column generation).
The actual pieces then take the places of the rounded ones, and the rest, mostly short pieces,
go where they fit best, longest first. Spark numbers the pieces of each length and looks each
one's place up.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.texts import ready_for_texts, record_batch
from larder.llm.wordpieces import shared_tokenizer, subword_encoder
from larder.session import stored

#: Pieces of one length are numbered in blocks of about so many rows.
RANKED_TOGETHER = 50_000


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence so that their worth is largest."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        offers = np.full((len(sizes), capacity + 1), -1.0)
        for g, size in enumerate(sizes):
            offers[g, size:] = best[: capacity + 1 - size] + worth[g]
        pick = offers.argmax(axis=0)
        top = offers.max(axis=0)
        picks.append(np.where(top > best + 1e-12, pick, -1))
        best = np.maximum(best, top)
    filling, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            filling[pick[room]] += 1
            room -= sizes[pick[room]]
    return filling


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways of filling a sequence with whole numbers of uses, from the linear program rounded down."""
    columns = np.diag((capacity // sizes).astype(float))
    for _ in range(50 * len(sizes)):
        uses = np.linalg.solve(columns, demand.astype(float))
        worth = np.linalg.solve(columns.T, np.ones(len(sizes)))
        new = _best_filling(sizes, worth, capacity)
        if new @ worth <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, new)
        steps = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(steps.argmin())] = new
    uses = np.linalg.solve(columns, demand.astype(float))
    return [(columns[:, j].astype(int), int(u + 1e-6)) for j, u in enumerate(uses) if u + 1e-6 >= 1]


class _Plan:
    """Places for runs of equally long pieces, and the free room of runs of sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.taken = capacity, 0, defaultdict(int)
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: first sequence, how many
        self.rooms: list[int] = []

    def put(self, length: int, sequence: int, count: int, free: int) -> None:
        self.places.append((length, self.taken[length], sequence, self.capacity - free))
        self.taken[length] += count

    def leave(self, sequence: int, count: int, free: int) -> None:
        if count and free:
            if not self.room[free]:
                insort(self.rooms, free)
            self.room[free].append((sequence, count))

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fit_best(self, length: int, count: int) -> None:
        """Best fit for ``count`` pieces: as long as one fits, the fullest such sequence takes it."""
        while count:
            k = bisect_left(self.rooms, length)
            if k < len(self.rooms):
                free = self.rooms[k]
                first, there = self.room[free].pop()
                if not self.room[free]:
                    self.rooms.pop(k)
            else:
                free, there = self.capacity, -(-count // (self.capacity // length))
                first = self.open(there)
            each = free // length
            full = min(there, count // each)
            for j in range(each if full else 0):
                self.put(length, first, full, free - j * length)
            self.leave(first, full, free - each * length)
            count -= full * each
            first, there = first + full, there - full
            if there and count < each:
                for j in range(count):
                    self.put(length, first, 1, free - j * length)
                self.leave(first, 1, free - count * length)
                first, there, count = first + 1, there - 1, 0
            self.leave(first, there, free)


def plan(counts: dict[int, int], capacity: int, groups: int = 80) -> np.ndarray:
    """Where pieces go: rows of length, first rank, first sequence and offset.

    The piece of that length and rank first + i stands in sequence first + i, up to the next
    row of the same length. Which lengths count as large is tried in three ways; the plan with
    the fewest sequences is returned.
    """
    made = min((_grouped(counts, capacity, groups, share) for share in (2, 3, 4)), key=lambda m: m.sequences)
    return np.array(sorted(made.places), dtype=np.int64).reshape(-1, 4)


def _grouped(counts: dict[int, int], capacity: int, groups: int, share: int) -> _Plan:
    made = _Plan(capacity)
    left = {length: n for length, n in counts.items() if n}
    if capacity in left:
        n = left.pop(capacity)
        made.put(capacity, made.open(n), n, capacity)
    large = sorted((length for length in left if length > capacity // share), reverse=True)
    if large:
        each = -(-sum(left[length] for length in large) // groups)
        members: list[list[int]] = []
        filled = each
        for length in large:  # a length stays whole, so a group may hold somewhat more
            if filled >= each:
                members.append([])
                filled = 0
            members[-1].append(length)
            filled += left[length]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(left[length] for length in m) for m in members])
        for filling, uses in configurations(sizes, demand, capacity):
            runs = [(made.open(uses), uses, capacity)]
            for g in np.repeat(np.arange(len(sizes)), filling):
                after = []
                for first, count, free in runs:
                    while count and members[g]:
                        length = members[g][0]
                        n = min(count, left[length])
                        made.put(length, first, n, free)
                        after.append((first, n, free - length))
                        first, count = first + n, count - n
                        left[length] -= n
                        if not left[length]:
                            members[g].pop(0)
                    if count:
                        after.append((first, count, free))
                runs = after
            for run in runs:
                made.leave(*run)
    for length in sorted(left, reverse=True):
        made.fit_best(length, left[length])
    return made


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """The subword ids of each whole text, then id 0, cut into pieces of ``capacity`` where longer.

    The first piece takes what is left over, so all others are full. A null text counts as
    empty and gives one piece of one token. ``with_ids`` adds the ids themselves.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    shared = shared_tokenizer(spark, tokenizer)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches):
        encode = subword_encoder(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part, rows = batch.slice(k, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array([*encode(text or ""), 0], dtype="<u4")
                    first = (len(ids) - 1) % capacity + 1
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), *[ids[a:b]] * with_ids))
                if rows:
                    yield record_batch(schema, *zip(*rows))

    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, kinds)


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 80) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times, so pass a stored table. Equal lengths are told apart by
    doc_id, piece and start; which of two equal rows comes first makes no difference.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan(lengths, capacity, groups)
    shared = spark.sparkContext.broadcast(places)  # its size depends on the capacity, not on the pieces
    blocks = max(lengths.values(), default=0) // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").agg(F.count("*").alias("n"))
    offsets = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    order = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "start")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(order) - 1)
        .join(offsets, ["length", "block"])
        .withColumn("rank", F.col("rank") + F.col("ranked_before"))
        .select(*pieces.columns, "rank")
    )

    def place(batches):
        table = shared.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 44 | rank, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers), sequence_id and offset. Sequences
    have no gaps. Null and empty texts are one token long, repeated rows are packed as often as
    they come, other columns are left out, and an empty table gives an empty one.
    """
    return pack(stored(token_pieces(docs, capacity, tokenizer, with_ids), "token-pieces"), capacity)
