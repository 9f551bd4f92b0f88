"""Words, shingles and hashes of many texts at once, as numpy arrays over joined bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from larder.session import ship_package

#: Bytes that part words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: one bit of difference changes about half of the 64 bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES[np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)]
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    factors = np.empty((2, size + 1), dtype=np.uint64)
    factors[:, 0] = 1
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    power, inverse = np.cumprod(factors, axis=1)
    return power, inverse


def ready_for_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Prepares a session for Python work on whole texts.

    Ships this package to the workers and, unless the user has chosen a number of rows for Arrow
    batches, makes it ``rows``: texts are long, and Spark's default holds tens of megabytes.
    """
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Joins neighbouring texts to arrays of about ``size`` bytes, so that memory stays small.

    Yields the position of the first text, the joined bytes, and where in them each text
    starts, with the end as one more entry. A line feed follows each text. A text longer than
    ``size`` comes whole, in an array of its own.
    """
    first = 0
    while first < len(texts):
        last, total = first, 0
        while last < len(texts) and (last == first or total + len(texts[last]) < size):
            total += len(texts[last]) + 1
            last += 1
        part = texts[first:last]
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])]).astype(np.int64)
        yield first, np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8), starts
        first = last


def range_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, wherever they stand in ``joined``."""
    power, inverse = _powers(1 << max(19, int(len(joined)).bit_length()))
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(codes[joined] * power[: len(joined)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(joined: np.ndarray, apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and a 64-bit hash of its bytes with A-Z lower-cased.

    ``apart`` says for each of the 256 bytes whether it parts words; a line feed must.
    """
    space = apart[joined]
    word = ~space
    starts = np.flatnonzero(word & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], word[:-1]]))
    return starts, range_hashes(joined, starts, ends, _LOWER_CODES)


def shingles(texts: list[bytes], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: a hash of each run of ``words`` words in order, and of each word.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    for _, joined, starts in blocks(texts):
        at, hashes = word_hashes(joined)
        bounds = np.searchsorted(at, starts)
        runs = hashes.copy()
        for k in range(1, min(words, len(runs))):
            runs[:-k] = runs[:-k] * np.uint64(_BASE) + hashes[k:]
        runs = mixed(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                yield runs[a : b - words + 1], hashes[a:b]
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for h in hashes[a:b]:
                    whole = mixed(whole * np.uint64(_BASE) + h)
                yield whole, hashes[a:b]
            else:
                yield runs[:0], hashes[:0]


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
