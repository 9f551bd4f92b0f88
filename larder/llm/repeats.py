"""Finds passages that repeat anywhere in a corpus, byte by byte, and removes all but the first.

Sorting the suffixes of all texts would take many times their size. So each string of ``length``
bytes first names an anchor: of the 24-byte strings in it, the one with the smallest hash. Equal
strings have equal anchors, and neighbouring strings mostly share one, so a text has few. Where all the
strings of an anchor stand in an earlier document too, a hash of them settles that. Only where
anchors are equal and what surrounds them differs, as at the ends of a passage, do the bytes travel.

There they form an enhanced suffix array: suffixes sorted by their first ``length`` bytes, with
the common prefix of neighbours. Runs of neighbours that share that many bytes are the nodes of
the common-prefix tree at that depth, and each lists all places where a string repeats. A node
whose places follow different bytes starts a maximal repeat; one whose places all follow the same
byte only continues it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import blocks, range_hashes, raw_texts, ready_for_texts, record_batch
from larder.session import stored

GRAM = 24
_PLACE = np.uint64((1 << 28) - 1)
SORTED_TOGETHER = 20_000


def _anchors(joined: np.ndarray, starts: np.ndarray, length: int):
    """Of all strings of ``length`` bytes within a text: first and last with the same anchor.

    Returns the texts' positions, first strings, last strings, anchors (as places in ``joined``)
    and the hashes of the anchors.
    """
    n = len(joined) - GRAM + 1
    if n < length - GRAM + 1:
        return (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=np.uint64),)
    eight = np.ndarray((len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))
    hashes = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += eight[8 : 8 + n]
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(31)
    hashes += eight[16 : 16 + n]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    # the place in the low bits makes the first of equal hashes the smallest
    least, span, window = hashes & ~_PLACE | np.arange(n, dtype=np.uint64), 1, length - GRAM + 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    anchor = (least & _PLACE).astype(np.int64)
    sizes = np.diff(starts) - 1  # without the line feed that follows each text
    strings = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings) + starts[text]
    own = anchor[at]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])])) if len(own) else np.zeros(0, dtype=np.int64)
    last = np.concatenate([new[1:] - 1, [len(own) - 1]]).astype(np.int64) if len(own) else new
    return text[new], at[new], at[last], own[new], hashes[own[new]]


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors that occur in more than one document: doc_id, at and first_doc_id.

    The last is the smallest doc_id where all strings of the anchor are the same, or null where
    the bytes around it have to be compared with those around equal anchors.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ("hashes", "around", "docs", "at")
    packed = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in names]])

    def read(batches):
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), []
            for first, joined, starts in blocks(raw_texts(batch["text"])):
                text, low, high, anchor, hashes = _anchors(joined, starts, length)
                found.append((hashes, range_hashes(joined, low, high + length), ids[first + text], anchor - starts[text]))
            if not found:
                continue
            hashes, around, docs, at = (np.concatenate(x) for x in zip(*found))
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            columns = [hashes[order].astype("<u4"), around[order].astype("<u4"), docs[order], at[order].astype("<i4")]
            rows = [(k, *[c[a:b].tobytes() for c in columns]) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            if rows:
                yield record_batch(packed, *zip(*rows))

    found_schema = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("first_doc_id", pa.int64())])

    def shared(parts):
        hashes, around, docs, at = (np.frombuffer(b"".join(p[k] for p in parts), dtype=t) for k, t in enumerate(("<u4", "<u4", "<i8", "<i4")))
        both = hashes.astype(np.uint64) << np.uint64(32) | around
        order = np.lexsort((docs, both))
        hashes, both, docs, at = hashes[order], both[order], docs[order], at[order]
        new_body = np.concatenate([[True], both[1:] != both[:-1]])
        new_anchor = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        starts, own = np.flatnonzero(new_body), np.cumsum(new_body) - 1
        first, last = docs[starts][own], docs[np.append(starts[1:], len(docs)) - 1][own]
        known = first < last
        bodies = np.add.reduceat(new_body.astype(int), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        unclear = (bodies > 1) & (docs == first)
        nothing = pa.nulls(int(unclear.sum()), pa.int64())
        yield record_batch(found_schema, docs[known], at[known], first[known])
        yield record_batch(found_schema, docs[unclear], at[unclear], nothing)

    def meet(batches):
        parts, current = [], None
        for batch in batches:
            for bucket, *part in zip(*[c.to_pylist() for c in batch.columns]):
                if parts and bucket != current:
                    yield from shared(parts)
                    parts = []
                current = bucket
                parts.append(part)
        if parts:
            yield from shared(parts)

    kinds = ", ".join(f"{name} binary" for name in names)
    by_bucket = texts.mapInArrow(read, f"bucket int, {kinds}").repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(meet, "doc_id long, at int, first_doc_id long")


def _surroundings(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Passages that are known to repeat, and the bytes around anchors where that is unclear.

    Such ``body`` holds all strings that name the anchor, and the byte before them.
    """
    schema = pa.schema(
        [("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("body", pa.binary()), ("size", pa.int64()), ("first_doc_id", pa.int64())]
    )
    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("at", F.coalesce("first_doc_id", F.lit(-(1 << 63))).alias("first"))).alias("p"))

    def read(batches):
        for batch in batches:
            ids, wanted, firsts = batch["doc_id"].to_numpy(), batch["at"].to_pylist(), batch["first"].to_pylist()
            for k, joined, starts in blocks(raw_texts(batch["text"])):
                text, low, high, anchor, hashes = _anchors(joined, starts, length)
                many = len(starts) - 1
                places = np.concatenate([np.array(w, dtype=np.int64) + s for w, s in zip(wanted[k : k + many], starts)])
                first = np.concatenate([np.array(f, dtype=np.int64) for f in firsts[k : k + many]])
                unclear = first == -(1 << 63)

                # neighbouring strings that an anchor after the other finds in the same document are one passage
                order = np.argsort(places[~unclear])
                at, first = places[~unclear][order], first[~unclear][order]
                own = np.searchsorted(anchor, at)
                if len(own):
                    new = np.flatnonzero(np.concatenate([[True], (own[1:] > own[:-1] + 1) | (first[1:] != first[:-1]) | (text[own[1:]] != text[own[:-1]])]))
                    last = own[np.append(new[1:], len(own)) - 1]
                    begin, docs = low[own[new]], ids[k + text[own[new]]]
                    nothing = pa.nulls(len(new), pa.binary())
                    yield record_batch(schema, docs, docs, begin - starts[text[own[new]]], nothing, high[last] + length - begin, first[new])

                kept = np.isin(anchor, places[unclear])
                text, low, high, hashes = text[kept], low[kept], high[kept], hashes[kept]
                data = joined.tobytes()
                # a text's first byte follows nothing, which a zero byte stands for
                bodies = [
                    (data[a - 1 : b + length] if a > s else b"\0" + data[a : b + length])
                    for a, b, s in zip(low.tolist(), high.tolist(), starts[text].tolist())
                ]
                for a in range(0, len(bodies), 20_000):
                    part = slice(a, a + 20_000)
                    nothing = pa.nulls(len(bodies[part]), pa.int64())
                    yield record_batch(
                        schema, hashes[part].view(np.int64), ids[k + text[part]], low[part] - starts[text[part]], bodies[part], nothing, nothing
                    )

    kinds = "anchor long, doc_id long, start long, body binary, size long, first_doc_id long"
    return texts.join(places, "doc_id").select("doc_id", "text", "p.at", "p.first").mapInArrow(read, kinds)


def _nodes(bodies: list[bytes], length: int):
    """The suffix array of all strings in ``bodies``, cut at ``length`` bytes.

    Returns for each string, in sorted order: its body, its place there, the number of its node,
    and whether the node's strings follow different bytes.
    """
    width = 2 * length + 8
    table = np.frombuffer(b"".join(b.ljust(width, b"\0") for b in bodies) + b"\0" * 8, dtype=np.uint8)
    strings = np.array([len(b) - length for b in bodies])
    body = np.repeat(np.arange(len(bodies)), strings)
    place = np.arange(len(body)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = body * width + place + 1
    words = np.ndarray((len(table) - 7,), dtype=">u8", buffer=table, strides=(1,))
    steps = [*range(0, length - 8, 8), length - 8]
    keys = [words[start + k].astype(np.uint64) for k in steps]
    order = np.lexsort(keys[::-1])
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    node = np.concatenate([[0], np.cumsum(~same)]) if len(order) else np.zeros(0, dtype=np.int64)
    before = table[start[order] - 1]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    diverse = (np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first)) | (np.minimum.reduceat(before, first) == 0)
    return body[order], place[order], node, diverse[node], first


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id and text, cast only where needed: equal scans let Spark deal the texts out once for two joins."""
    kinds = dict(docs.dtypes)
    return docs.select(*[c if kinds[c] == kind else F.col(c).cast(kind) for c, kind in (("doc_id", "bigint"), ("text", "string"))])


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every place where a string of ``length`` bytes or more stands that is in another document too.

    Columns: doc_id, start and size (in bytes of UTF-8), first_doc_id (the smallest doc_id with the
    passage) and opens (whether a maximal repeat starts here, false if the row continues one that ends
    in it, null where that was not compared). A long repeat comes in several overlapping rows. Null texts count as empty,
    rows without a doc_id are left out, and rows that repeat a doc_id have to repeat its text.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8} bytes")
    ready_for_texts(docs.sparkSession)
    texts = _texts(docs).where("doc_id is not null")
    shared = stored(_shared_anchors(texts, length), "shared-anchors")
    around = _surroundings(texts, shared, length).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("first_doc_id", pa.int64()), ("opens", pa.bool_())])

    def compare(rows, seen):
        """Passages in ``rows``; ``seen`` has earlier rows with the last anchor, one for each body."""
        _, docs, starts, bodies = zip(*seen, *rows)
        docs, starts = np.array(docs), np.array(starts)
        body, place, node, diverse, first = _nodes(list(bodies), length)
        least, most = np.minimum.reduceat(docs[body], first), np.maximum.reduceat(docs[body], first)
        kept = (least < most)[node] & (body >= len(seen))
        body, place, diverse, least = body[kept], place[kept], diverse[kept], least[node[kept]]
        order = np.lexsort((place, body))
        body, place, diverse, least = body[order], place[order], diverse[order], least[order]
        if not len(body):
            return record_batch(schema, [], [], [], [], [])
        new = np.flatnonzero(np.concatenate([[True], (body[1:] != body[:-1]) | (place[1:] != place[:-1] + 1) | (least[1:] != least[:-1]) | diverse[1:]]))
        many = np.diff(np.append(new, len(body)))
        return record_batch(schema, docs[body[new]], starts[body[new]] + place[new], many + length - 1, least[new], diverse[new])

    def scan(batches):
        rows, seen = [], []
        for batch in batches:
            whole = batch.filter(pc.is_null(batch["body"]))
            yield record_batch(schema, *[whole[c] for c in ("doc_id", "start", "size", "first_doc_id")], pa.nulls(len(whole), pa.bool_()))
            compared = batch.filter(pc.is_valid(batch["body"]))
            for row in zip(*[compared[c].to_pylist() for c in ("anchor", "doc_id", "start", "body")]):
                if len(rows) >= SORTED_TOGETHER and (row[0] != rows[-1][0] or len(rows) >= 2 * SORTED_TOGETHER):
                    yield compare(rows, seen)
                    # of an anchor that goes on, the first document with each body is enough
                    firsts: dict[bytes, tuple] = {}
                    for old in [*seen, *rows]:
                        if old[0] == row[0]:
                            firsts.setdefault(old[3], old)
                    rows, seen = [], list(firsts.values())
                rows.append(row)
        if rows:
            yield compare(rows, seen)

    return around.mapInArrow(scan, "doc_id long, start long, size long, first_doc_id long, opens boolean")


def without_repeats(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Each document less the bytes of passages that a document with a smaller doc_id has too.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the bytes that
    are left). ``with_text`` adds ``kept``, those bytes; a cut may fall inside a character. What
    counts as a repeat is judged on the texts as they come. Without a doc_id nothing is removed.
    """
    passages = repeated_passages(docs, length).where("first_doc_id < doc_id")
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")).select("doc_id", "spans.start", "spans.size")
    texts = _texts(docs)
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept", pa.binary())] * with_text)

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, starts, sizes in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"]), batch["start"].to_pylist(), batch["size"].to_pylist()):
                kept, end, removed, runs = [], 0, 0, 0
                for start, size in sorted(zip(starts or [], sizes or [])):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                    removed += max(0, start + size - max(end, start))
                    end = max(end, start + size)
                left = b"".join(kept) + text[end:]
                rows.append((doc_id, len(text), removed, runs, hashlib.sha256(left).hexdigest(), *[left] * with_text))
            if rows:
                yield record_batch(schema, *zip(*rows))

    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    # read as in repeated_passages, so that Spark deals the texts out only once for both
    named = texts.where("doc_id is not null").join(spans, "doc_id", "left").select("doc_id", "text", "start", "size")
    none = F.lit(None).cast("array<long>")
    unnamed = texts.where("doc_id is null").select("doc_id", "text", none.alias("start"), none.alias("size"))
    return named.unionByName(unnamed).mapInArrow(remove, kinds)
