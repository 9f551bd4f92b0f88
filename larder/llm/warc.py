"""Web archives: writes pages as WARC records and reads WARC files in parallel.

A WARC file has no index, and its records say only how long they are. To read a large file with
many tasks, each task must know where in its share of the file the first record starts; text
that looks like the start of a record can also be part of an archived page. So every place that
looks like a record is a candidate, and points to the place where the next one would start.
Following these pointers from the start of the file leads through all true records and nothing
else. Each task shortens the paths within its share, and between shares they are doubled from
round to round, so the number of rounds grows with the logarithm of the shares of one file.

The pages' text is read by Spark's own text reader, cut at each candidate, so archives can lie
wherever Spark can read, and tasks hold a few megabytes or one record at a time.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import ready_for_texts, record_batch
from larder.session import broadcast_if_small, stored

MAGIC = b"WARC/1."
#: What stands between the contents of one record and the version number of the next.
GAP = b"\r\n\r\n" + MAGIC
HEAD_END = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", re.IGNORECASE)
BATCH_BYTES = 4 << 20
EPOCH = "1970-01-01T00:00:00Z"


# --- writing


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers have it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least: int = 0, date: str = EPOCH, compression: str = "none") -> None:
    """Writes a WARC record for each row (page_id, url, html) to files in the new folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest page_id is
    written whole; the others become revisit records that name it and have only the headers. A null
    html counts as empty. Null ids and urls leave their header out, white space in urls becomes %20.
    Where a page_id is repeated with the same payload, each of its rows is written whole.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", payload_digest(F.col("html").cast("binary")))
    shared = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("whole"), F.count("*").alias("pages"))
    shared = stored(shared.where("pages > 1").select("digest", "whole"), "shared-payloads")
    rows = rows.join(broadcast_if_small(shared), "digest", "left")

    again = F.col("whole").isNotNull() & F.coalesce(F.col("page_id") != F.col("whole"), F.lit(True))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("size")), F.lit("\r\n"))
    content = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(again, _header("WARC-Type", F.lit("revisit"))).otherwise(_header("WARC-Type", F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            again,
            F.concat(
                _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                _header("WARC-Refers-To", _record_id(F.col("whole"))),
            ),
        ).otherwise(""),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(content)),
        F.lit("\r\n"),
        content,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


# --- reading


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between places that look like the start of a record, by file and share of the file."""
    rows = spark.read.option("lineSep", GAP.decode()).text(path)
    return rows.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("share"), F.col("value").cast("binary").alias("piece")
    )


def _head(piece: bytes) -> tuple[int, int]:
    """The lengths of a record's head, with the empty line after it, and of its contents; (0, 0) if it is none."""
    end = piece.find(HEAD_END)
    found = LENGTH.search(piece, 0, end + 2) if end >= 0 else None
    return (end + len(HEAD_END), int(found[1])) if found else (0, 0)


def _placed(batches):
    """The pieces of a task in order, as (file, share, place, piece). Places count from the first piece of the share.

    Of the first piece of a file, the magic number is left out, since the others come without it.
    """
    last, place = None, 0
    for batch in batches:
        files, shares = batch["file"].to_numpy(), batch["share"].to_numpy()
        for k in range(batch.num_rows):
            key, piece = (int(files[k]), int(shares[k])), batch["piece"][k].as_py()
            if key != last:
                last, place = key, 0
                if key[1] == 0 and piece.startswith(MAGIC):
                    place, piece = len(MAGIC), piece[len(MAGIC) :]
            yield *key, place, piece
            place += len(piece) + len(GAP)


def _links(pieces: DataFrame) -> DataFrame:
    """For each candidate its place in the share and where its path leaves the share; ``size`` is the share's.

    Where a path ends at something that isn't a record, ``leaves`` is null.
    """
    schema = pa.schema([("file", pa.int64()), ("share", pa.int64()), ("place", pa.int64()), ("leaves", pa.int64()), ("size", pa.int64())])

    def shortened(key, places, follows, size):
        at, leaves = np.array(places), np.array(follows)
        while True:
            to = np.minimum(np.searchsorted(at, leaves), len(at) - 1)
            inside = at[to] == leaves
            if not inside.any():
                break
            leaves = np.where(inside, leaves[to], leaves)
        dead = leaves < size
        return record_batch(schema, np.full(len(at), key[0]), np.full(len(at), key[1]), at, pa.array(leaves, mask=dead), np.full(len(at), size))

    def read(batches):
        last, places, follows, size = None, [], [], 0
        for file, share, place, piece in _placed(batches):
            if (file, share) != last:
                if last:
                    yield shortened(last, places, follows, size)
                last, places, follows = (file, share), [], []
            head, length = _head(piece)
            places.append(place)
            follows.append(place + head + length + len(GAP) if head else -1)
            size = place + len(piece) + len(GAP)
        if last:
            yield shortened(last, places, follows, size)

    return pieces.mapInArrow(read, "file long, share long, place long, leaves long, size long")


def _entries(links: DataFrame) -> DataFrame:
    """Where in each share the first true record starts: file, share, place."""
    shares = links.groupBy("file", "share").agg(F.max("size").alias("size"))
    before = Window.partitionBy("file").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    base = shares.select("file", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = links.join(base, ["file", "share"]).select("file", "share", "place", (F.col("base") + F.col("place")).alias("at"), (F.col("base") + F.col("leaves")).alias("to"))
    entered = placed.select("file", F.col("to").alias("at")).where("at is not null").distinct()
    starts = placed.where((F.col("share") == 0) & (F.col("place") == len(MAGIC)))
    placed = stored(placed.join(entered, ["file", "at"], "left_semi").unionByName(starts.join(entered, ["file", "at"], "left_anti")), "archive-links")

    reached = placed.where((F.col("share") == 0) & (F.col("place") == len(MAGIC))).select("file", "at")
    jumps, known = placed.select("file", "at", "to").where("to is not null"), 0
    while (n := reached.count()) > known:
        known = n
        reached = stored(reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct(), "archive-reached")
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = stored(jumps.join(further, ["file", "to"]).select("file", "at", F.col("further").alias("to")), "archive-jumps")
    return placed.join(reached, ["file", "at"], "left_semi").select("file", "share", "place")


def _fragments(batches, entries: dict[tuple[int, int], int]):
    """The true records of a task, as (file, share, part, record), cut where the share is.

    ``part`` is 0 for whole records, 1 for the end of one from an earlier share and 2 for the last in
    a share, which may go on in the next.
    """
    last, part, held, follows = None, 1, [], -1
    for file, share, place, piece in _placed(batches):
        if (file, share) != last:
            if held:
                yield *last, part, GAP.join(held)
            last, part, held = (file, share), 1, []
            follows = entries.get(last, -1)
        if place == follows:
            if held:
                yield *last, part % 2, GAP.join(held)
            part, held = 2, []
            head, length = _head(piece)
            follows = place + head + length + len(GAP)
        held.append(piece)
    if held:
        yield *last, part, GAP.join(held)


def _records(pieces: DataFrame, entries: DataFrame) -> DataFrame:
    """Each true record in one column. Only the last of each share is shuffled, as it may go on in the next."""
    places = {(r["file"], r["share"]): r["place"] for r in entries.collect()}  # one number for each task's share of a file
    shared = pieces.sparkSession.sparkContext.broadcast(places)
    schema = pa.schema([("file", pa.int64()), ("share", pa.int64()), ("part", pa.int32()), ("record", pa.binary())])

    def read(batches, whole):
        rows, size = [], 0
        for row in _fragments(batches, shared.value):
            if (row[2] == 0) == whole:
                rows.append(row)
                size += len(row[-1])
            if size > BATCH_BYTES:
                yield record_batch(schema, *zip(*rows))
                rows, size = [], 0
        if rows:
            yield record_batch(schema, *zip(*rows))

    # the archives are read once for each, which costs less than a second copy of them would
    columns = "file long, share long, part int, record binary"
    found, cut = (pieces.mapInArrow(partial(read, whole=whole), columns) for whole in (True, False))
    begun = F.sum((F.col("part") == 2).cast("long")).over(Window.partitionBy("file").orderBy("share", "part"))
    parts = F.array_sort(F.collect_list(F.struct("share", "part", F.col("record").cast("string").alias("text"))))
    joined = cut.withColumn("begun", begun).where("begun > 0").groupBy("file", "begun").agg(F.array_join(parts["text"], GAP.decode()).alias("record"))
    return found.select("record").unionByName(joined.select(F.col("record").cast("binary").alias("record")))


def _value(head: str, name: str) -> Column:
    """A header's value, null where it is missing."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, whatever they hold.

    Columns: record_type, record_id, target_uri, refers_to, payload_digest (without the name of its
    method), payload_bytes and payload. Payloads are binary; an HTTP message's is its body. A revisit
    record's payload is empty, while payload_bytes is the length that its HTTP headers give. Values
    that a record lacks are null. A file is read up to its end or to what isn't a record; one cut short
    is left out. Compressed files have one task each.
    """
    ready_for_texts(spark)
    pieces = _pieces(spark, path)
    rows = _records(pieces, _entries(stored(_links(pieces), "archive-candidates")))

    def parted(rows: DataFrame, text: str, head: str, rest: str) -> DataFrame:
        rows = rows.withColumn(head, F.substring_index(F.col(text).cast("string"), "\r\n\r\n", 1))
        return rows.withColumn(rest, F.substring(text, F.octet_length(head) + 5, F.octet_length(text)))

    rows = parted(rows, "record", "head", "rest")
    length = _value("head", "Content-Length").try_cast("int")
    rows = rows.where((length >= 0) & (F.octet_length("rest") >= length)).withColumn("contents", F.substring("rest", F.lit(1), length))
    rows = parted(rows, "contents", "http", "body")
    is_http = F.coalesce(_value("head", "Content-Type").startswith("application/http"), F.lit(False))
    rows = rows.withColumn("payload", F.when(is_http, F.col("body")).otherwise(F.col("contents")))
    revisit = F.coalesce(_value("head", "WARC-Type") == "revisit", F.lit(False))
    told = F.when(is_http & revisit, _value("http", "Content-Length").try_cast("long"))
    return rows.select(
        _value("head", "WARC-Type").alias("record_type"),
        _value("head", "WARC-Record-ID").alias("record_id"),
        _value("head", "WARC-Target-URI").alias("target_uri"),
        _value("head", "WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_value("head", "WARC-Payload-Digest"), "^[^:]*:", "").alias("payload_digest"),
        F.coalesce(told, F.octet_length("payload").cast("long")).alias("payload_bytes"),
        "payload",
    )


def page_number(record_id: str) -> Column:
    """The page_id in a record id that ``write_archive`` gave."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
