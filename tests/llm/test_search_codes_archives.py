"""Ranked search, vector codes and web archives, against brute-force versions and exact round trips.

All rows are made up for the tests.
"""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries, search, vector_codes, warc
from larder.session import scratch_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(docs: list[tuple], asked: dict, k: int) -> set[tuple]:
    """Every document's score for each query, term by term, and the k best."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = set()
    for query, texts in asked.items():
        scores = []
        for i, c in counted:
            damping = 75 + 25 * sum(c.values()) * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping)) for x in texts for t in terms(x) if c[t]
            )
            if score and i is not None:
                scores.append((-score, i))
        found |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def some_texts(count: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["tea", "Rice", "oat", "größe", "été", "x1", "bean", "Fig", "rye", "corn", "kale", "plum", "leek", "yam"]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [(i, ", ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(count)]
    return rows + [(count, rows[0][1]), (count + 1, None), (count + 2, ""), (count + 3, "-- ..."), (None, "tea yam"), (count + 4, "rice " * 20000)]


@pytest.mark.parametrize("postings, query_bytes", [(1 << 20, 4 << 20), (300, 60)])
def test_search_scores_as_brute_force(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rows = some_texts(900)
    asked = {1: ["yam leek tea"], 2: ["RICE rice oat"], 3: ["größe"], 4: ["unknown words"], 5: [None], 6: ["tea", "fig"], None: ["kale"]}
    given = [(i, t) for i, own in asked.items() for t in own] + [(1, "yam leek tea")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    found = search.top_documents(docs, spark.createDataFrame(given, "id long, text string"), k=7)
    assert {tuple(r) for r in found.select("id", "rank", "doc_id", "score").collect()} == ranked(rows, asked, 7)


def test_search_stops_adding_accumulators():
    """A common term that can't lift a new document to the best ones only completes scores that have begun."""
    ids, n = np.arange(6), np.full(6, 10)
    ranking = search.Ranking([], 6, 60, 1)
    held = [[0, 1], [1], [1], [1], [1], [1]]
    postings = search.Postings(ids, n, np.array([len(h) for h in held]), np.concatenate(held), np.ones(7, dtype=np.int64), ranking)
    scores, best = search.ranked_block(postings, np.array([0, 1]), np.array([1000, 1]), 3, 0)
    assert len(best) == 3 and best[0] == 0
    scores, best = search.ranked_block(postings, np.array([0, 1]), np.array([1000, 1]), 1, 0)
    assert best.tolist() == [0] and scores[0] == 1001 * postings.parts[0]


def test_search_without_rows(spark):
    docs, none = spark.createDataFrame([(1, "tea")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "id")
    assert search.top_documents(none, asked).count() == 0
    assert search.top_documents(docs, asked.limit(0)).count() == 0


# --- vector codes


def test_walk_finds_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries, points = rng.integers(-9, 9, (40, 3)), rng.integers(-12, 12, (3000, 3))
    entries[7] = entries[3]
    books = vector_codes.Codebooks(entries[None])
    at, distance = vector_codes.nearest(points, entries, books.apart[0], books.lists[0])
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (at == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_vector_codes_as_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)], i % 3 if i % 5 else None) for i in range(400)]
    odd = [(400, None, 1), (401, [None] + [0.0] * 7, 1), (402, [float("nan")] * 8, 2), (403, [float("-inf")] * 8, 2), (404, [], 0), (405, [1e30] * 8, 0), (406, [1.0] * 4, 0)]
    table = spark.createDataFrame(rows + odd[:5] + odd[6:], "vec_id long, embedding array<double>, label int").repartition(4)

    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(int).reshape(-1, 4, 2)
    entries = whole[:10].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((whole[:, :, None] - entries[None]) ** 2).sum(axis=3)
        at, error = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for p in range(0 if last else 4):
            for k in set(at[:, p]):
                entries[p, k] = whole[at[:, p] == k, p].sum(axis=0) // (at[:, p] == k).sum()
    books = vector_codes.fit(table, parts=4, size=10)
    assert (books.entries == entries).all()
    found = {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.encode(table, books).collect()}
    assert found == {i: ("".join(f"{k:02x}" for k in at[i]), error[i]) for i in range(400)}
    far = vector_codes.encode(spark.createDataFrame(odd[5:6], "vec_id long, embedding array<double>, label int"), books)
    assert far.first()["error"] > 0
    assert vector_codes.fit(table.limit(0)) is None


# --- archives

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://a.example/x y\r\nWARC-Type: none", "<p>Größe 😀</p>"), (4, "u", None), (5, "u", ""),
    (6, "u", "before\r\n\r\n" + RECORD + "after"), (7, "u", "\r\n\r\n" + RECORD), (8, "u", RECORD * 40), (9, "u", "x" * 9000 + "\r\n\r\nWARC/1.0\r\n\r\n"), (10, "u", "<p>one</p>"),
    (11, "u", "\r\n\r\n" * 30), (12, "u", "WARC/1.1\r\nContent-Length: 999999\r\n\r\n"), (13, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5000\r\n\r\n"), (None, "u", "no number"),
] + [(k, "u", f"page {k} " + "\r\n\r\nWARC/1." * (k % 4) + "y" * (k % 50)) for k in range(20, 220)]


@pytest.mark.parametrize("share, compression", [("128m", "none"), ("700", "none"), ("4k", "none"), ("700", "gzip")])
def test_archive_round_trip(spark, share, compression):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = scratch_path(spark, "test-archive")
    warc.write_archive(pages.coalesce(2), path, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", share)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = warc.read_archive(spark, path).withColumn("page", warc.page_number("record_id")).withColumn("whole", warc.page_number("refers_to")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    largest = {}
    for i, _, html in PAGES:
        largest[html or ""] = max(largest.get(html or "", i), i) if i is not None else i
    assert len(found) == len(PAGES)
    by_page = {r["page"]: r for r in found}
    for i, _, html in PAGES:
        payload, whole = (html or "").encode(), largest[html or ""]
        r = by_page[i]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["whole"]) == (("response", None) if whole == i else ("revisit", whole))
        assert bytes(r["payload"]) == (payload if whole == i else b"")
    assert by_page[2]["target_uri"] is None and by_page[3]["target_uri"] == "http://a.example/x%20y%20WARC-Type:%20none"


def test_archive_keeps_small_payloads_whole(spark):
    path = scratch_path(spark, "test-archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string"), path, least=4)
    assert sorted((r["record_type"], r["record_id"]) for r in warc.read_archive(spark, path).collect())[-1] == ("revisit", "<urn:page:3>")


def test_archive_cut_short_and_not_an_archive(spark):
    path = scratch_path(spark, "test-archive")
    record = "WARC/1.0\r\nContent-Type: text/plain\r\nContent-Length: 3\r\n\r\nabc"
    rows = spark.createDataFrame([(record,), (record,), (record.replace(" 3", " 300"),)], "value string").coalesce(1)
    rows.write.option("lineSep", "\r\n\r\n").text(path)
    spark.createDataFrame([("plain\r\n\r\n" + record,)], "value string").write.mode("append").text(path)
    found = warc.read_archive(spark, path).collect()
    assert [bytes(r["payload"]) for r in found] == [b"abc", b"abc"] and found[0]["record_type"] is None


def test_named_jobs(spark, root):
    """The jobs run over their whole tables and keep the columns that others rely on."""
    codes = queries.embedding_codes(spark, root)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    by_label = codes.groupBy("codebooks_sha256").agg(F.sum("error").alias("all"), F.sum_distinct("label_error").alias("labels")).collect()
    assert len(by_label) == 1 and by_label[0]["all"] == by_label[0]["labels"]
    pages = queries.archived_pages(spark, root)
    assert pages.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pages.where("(record_type = 'revisit') != (refers_to is not null)").count() == 0
    found = queries.benchmark_search(spark, root)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.groupBy("item_id").count().where("count > 20").count() == 0
