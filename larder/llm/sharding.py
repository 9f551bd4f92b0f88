"""Deals documents to shards by a small lookup table that hardly changes when a shard goes or comes.

Each shard prefers the table's slots in an order of its own. The shards take turns, each
claiming its favourite slot among those still free, until the table is full. So all shards
have as many slots, give or take one, and without one shard the others keep nearly all of
theirs. A document's hash names its slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. ``slots`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and no more than there are slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is not prime, so a shard would not reach every slot")
    turns = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        start, step = (int.from_bytes(digest[k : k + 8], "big") for k in (0, 8))
        turns.append([start % slots, step % (slots - 1) + 1, shard])
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for turn in turns[:free]:
            while table[turn[0]] is not None:
                turn[0] = (turn[0] + turn[1]) % slots
            table[turn[0]] = turn[2]
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` to every row; columns of these names are replaced.

    Rows with equal ``keys`` share a shard. Where all keys are null the text decides instead,
    so that such rows don't end up in one place. The broadcast table has ``slots`` rows.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    known = F.coalesce(*[F.col(k).isNotNull() for k in keys]) if len(keys) == 1 else F.greatest(*[F.col(k).isNotNull() for k in keys])
    value = F.when(known, F.xxhash64(*keys)).otherwise(F.xxhash64("text"))
    rows = docs.drop("shard").withColumn("slot", F.pmod(value, F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")


def write_shards(assigned: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Writes one folder per shard under ``path``, each with up to ``files_per_shard`` files."""
    part = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    assigned.repartition("shard", part).write.partitionBy("shard").parquet(path)
