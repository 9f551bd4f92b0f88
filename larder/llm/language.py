"""Tells a text's language by its nearest centroid among vectors of three-byte runs.

Each text becomes a vector of TF-IDF weights, one for each hashed run of three bytes, scaled to
unit length. Documents with a known language train several centroids for each language,
because prose, lists and capitals differ. A text has the language of the centroid with the
largest cosine, and is rejected where even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import blocks, raw_texts, ready_for_texts, record_batch

BINS = 4096
UNKNOWN = "und"


def _fold(byte: int) -> int:
    """Letters of either case alike, all other ASCII as a space, the rest as it is."""
    c = bytes([byte]).lower()[0]
    return c if 97 <= c <= 122 or c > 127 else 32


_FOLDED = np.array([_fold(b) for b in range(256)], dtype=np.uint32)


def run_counts(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text how often it has a run of three bytes in each of the BINS; all of it counts."""
    for _, joined, starts in blocks(texts):
        folded = _FOLDED[joined]
        runs = folded.copy()
        runs[1:] += folded[:-1] << np.uint32(8)
        runs[2:] += folded[:-2] << np.uint32(16)
        bins = ((runs * np.uint32(2654435761)) >> np.uint32(20)).astype(np.intp)
        blank = runs == 0x202020
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            own = bins[a + 2 : b][~blank[a + 2 : b]]
            yield np.bincount(own, minlength=BINS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def document_counts(docs: DataFrame) -> np.ndarray:
    """In how many of all ``docs`` each bin occurs; the last entry is the number of documents."""
    schema = pa.schema([("bin", pa.int32()), ("n", pa.int64())])

    def count(batches):
        total = np.zeros(BINS + 1, dtype=np.int64)
        for batch in batches:
            for counts in run_counts(raw_texts(batch["text"])):
                total[:-1] += counts > 0
                total[-1] += 1
        yield record_batch(schema, np.arange(BINS + 1), total)

    total = np.zeros(BINS + 1)
    for r in docs.select("text").mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        total[r["bin"]] = r["n"]
    return total


def _clusters(rows: np.ndarray, many: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from spread-out first centroids."""
    centroids = rows[:1]
    while len(centroids) < min(many, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([_unit(rows[own == k].sum(axis=0)) if (own == k).any() else c for k, c in enumerate(centroids)])
    return centroids


def fit(labelled: DataFrame, clusters: int = 4, per_language: int = 800) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, centroids and IDF from ``labelled`` rows (doc_id, text, lang), null languages left out.

    The IDF comes from all rows. The centroids are fitted on about ``per_language`` rows of each
    language, drawn by a hash of doc_id and text. Without a labelled text that has letters, no
    language is learnt.
    """
    ready_for_texts(labelled.sparkSession)
    rows = labelled.where("lang is not null and text is not null").select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    total = document_counts(rows)
    idf = np.log((1 + total[-1]) / (1 + total[:-1])) + 1
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((0, BINS), dtype=np.float32), idf.astype(np.float32)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)
    schema = pa.schema([("lang", pa.string()), ("bins", pa.binary()), ("counts", pa.binary())])

    def sparse(batches):
        for batch in batches:
            found = []
            for counts in run_counts(raw_texts(batch["text"])):
                bins = np.flatnonzero(counts)
                found.append((bins.astype("<u2").tobytes(), counts[bins].astype("<f4").tobytes()))
            if found:
                yield record_batch(schema, batch["lang"].to_pylist(), *zip(*found))

    sample: dict[str, list[np.ndarray]] = {}
    for r in drawn.select("lang", "text").mapInArrow(sparse, "lang string, bins binary, counts binary").orderBy("lang", "bins", "counts").toLocalIterator():
        counts = np.zeros(BINS, dtype=np.float32)
        counts[np.frombuffer(r["bins"], dtype="<u2")] = np.frombuffer(r["counts"], dtype="<f4")
        if counts.any():
            sample.setdefault(r["lang"], []).append(_vectors(counts, idf).astype(np.float32))
    languages, centroids = [], [np.zeros((0, BINS), dtype=np.float32)]
    for lang in sorted(sample):
        own = _clusters(np.array(sample[lang]), clusters)
        languages += [lang] * len(own)
        centroids.append(own)
    return languages, np.vstack(centroids).astype(np.float32), idf.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], least: float = 0.1) -> DataFrame:
    """Adds lang_pred, score (the cosine, 0 to 1) and rejected; columns of these names are replaced.

    A text that is null or has no letter is 'und', with score 0, and rejected. So is every text
    where the model knows no language. Others always get the nearest language, but are rejected
    where the cosine is below ``least``.
    """
    ready_for_texts(docs.sparkSession)
    languages, centroids, idf = model
    shared = docs.sparkSession.sparkContext.broadcast((languages, centroids, idf))  # a few rows per language
    rows = docs.drop("lang_pred", "score", "rejected")
    text = F.col("text").cast("string")
    rows = rows.withColumn("_readable", F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("lang_pred", "score", "rejected").schema)

    def nearest(batches):
        languages, centroids, idf = shared.value
        for batch in batches:
            texts, readable = raw_texts(batch["text"].cast(pa.string())), batch["_readable"].to_pylist()
            found, scores = [], []
            for k in range(0, len(texts), 256):
                vectors = _vectors(np.array(list(run_counts(texts[k : k + 256]))), idf)
                cosines = vectors @ centroids.T if languages else np.zeros((len(vectors), 1), dtype=np.float32)
                best = cosines.argmax(axis=1)
                for i, j in enumerate(best.tolist()):
                    known = readable[k + i] and bool(languages)
                    found.append(languages[j] if known else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(cosines[i, j]))) if known else 0.0)
            rejected = [f == UNKNOWN or s < least for f, s in zip(found, scores)]
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_readable"]
            names = [name for name in batch.schema.names if name != "_readable"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[*names, "lang_pred", "score", "rejected"],
            )

    return rows.mapInArrow(nearest, f"{kinds}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
