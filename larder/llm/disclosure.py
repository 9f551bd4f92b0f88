"""Finds personal data, and the words in the same texts that give it away, and writes texts without them.

Email addresses, IP addresses, payment cards and phone numbers have forms that patterns find.
Other words can reveal them as well: a name that always comes with the same address tells as
much as the address itself, wherever in the text it stands. How much a word tells of an entity is the pointwise mutual
information of the two over the corpus, as a share of all there is to know of the entity. Words
above a first threshold are generalised, words above a second one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import broadcast_if_small, stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look-behind leave the matches as they are: they only keep very
# long runs of letters or digits from being tried again from each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}++(?:['’-]\p{L}++)*+"
# an email address is one token, so that its parts don't count as words
TOKEN = f"{PATTERNS['email']}|{WORD}"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as an array of start, end and value; places count code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    place = lambda done, gap, hit: F.struct(
        (done["at"] + gap + F.length(hit)).alias("at"),
        F.array_append(
            done["found"],
            F.struct((done["at"] + gap).alias("start"), (done["at"] + gap + F.length(hit)).alias("end"), hit.alias("value")),
        ).alias("found"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, empty, lambda done, pair: place(done, pair["gap"], pair["hit"]), lambda done: done["found"])


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    backwards = F.reverse(digits)
    digit = lambda k: F.substr(backwards, k, F.lit(1)).cast("int")
    double = lambda k: digit(k) * 2 - F.when(digit(k) > 4, 9).otherwise(0)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, k: s + F.when(k % 2 == 0, double(k)).otherwise(digit(k))
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3
        return F.forall(F.split(value, r"\."), lambda p: part(p) & (F.try_to_number(F.right(p, F.lit(3)), F.lit("999")) <= 255))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``spans``: the kind, start, end and value of each match; a null text counts as empty."""
    text = F.col("text")

    def of_kind(kind: str) -> Column:
        spans = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    digit = text.rlike("[0-9]")
    needed = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    found = [F.when(needed[kind], of_kind(kind)).otherwise(F.array().cast(SPANS)) for kind in KINDS]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.select("doc_id", "text", F.concat(*found).cast(SPANS).alias("spans"))


def _copy(text: Column) -> Column:
    """The same number for texts that are equal but for case and the width of white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(text)), r"\s+", " "))


def _terms(text: Column) -> Column:
    """The distinct words of a text in lower case, without those inside email addresses."""
    found = F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return F.array_distinct(F.transform(F.filter(found, lambda w: ~w.contains("@")), F.lower))


def _places(texts: DataFrame) -> DataFrame:
    """Every word of ``texts`` (row, doc_id, copy, text) with its start: doc_id, copy, start, word."""
    # running sums over rows stay linear in the length of a text, which growing an array would not
    tokens = F.arrays_zip(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)).alias("word"), F.transform(F.split("text", TOKEN, -1), F.length).alias("gap"))
    each = texts.select("row", "doc_id", "copy", F.posexplode(tokens).alias("k", "t")).select("row", "doc_id", "copy", "k", "t.word", "t.gap").where("word is not null")
    so_far = F.sum(F.col("gap") + F.length("word")).over(Window.partitionBy("row").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    return each.select("doc_id", "copy", (so_far - F.length("word")).cast("int").alias("start"), "word").where(~F.col("word").contains("@"))


def disclosing_words(docs: DataFrame, found: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Words that reveal personal data of their document: doc_id, start, end, word, disclosure (up to 1).

    ``found`` has row, doc_id, copy, spans, and the text where there are spans. Every word of a
    document counts as standing with every entity in it, and each of its places is returned.
    Copies of a text count once. How likely a word is beside an entity is estimated as if one more
    text had the entity and held the word as often as texts do on average, so an entity that
    only one text has gets words too, with a lower disclosure than one that many texts confirm.
    """
    holding = found.where(F.size("spans") > 0)
    entity = F.concat_ws(":", "s.kind", "s.value").alias("entity")
    held = holding.select("copy", F.explode("spans").alias("s")).select("copy", entity).distinct()
    # entities that the same texts hold have the same counts, so they are counted as one
    alike = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("copy")), F.min("copy"), F.max("copy")).alias("holders")
    by_entity = held.groupBy("entity").agg(alike, F.count("*").alias("n_entity"))
    holders = held.join(by_entity, "entity").select("copy", "holders", "n_entity").distinct()
    terms = holding.select("copy", "text").dropDuplicates(["copy"]).select("copy", F.explode(_terms(F.col("text"))).alias("term"))
    pairs = stored(terms.join(holders, "copy"), "words-with-entities")
    together = pairs.groupBy("holders", "n_entity", "term").agg(F.count("*").alias("n_both"))

    again = stored(found.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    once = docs.select(_copy(text).alias("copy"), text.alias("text")).join(broadcast_if_small(again), "copy", "left")
    words = once.select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(_terms(F.col("text"))).alias("term"))
    with_term = words.groupBy("term").agg(F.round(F.sum("part")).alias("n_term"))
    n = found.select("copy").distinct().count()
    usual = F.greatest("n_term", "n_both") / F.lit(float(n))
    mutual = F.log((F.col("n_both") + usual) / (F.col("n_entity") + 1) / usual)
    whole = F.log(F.greatest(F.lit(float(n)) / F.col("n_entity"), F.lit(1.0 + 1e-9)))
    telling = (
        together.join(with_term, "term")
        .select("holders", "term", F.round(F.least(mutual / whole, F.lit(1.0)), 6).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )
    revealing = pairs.join(telling, ["holders", "term"]).groupBy("copy", "term").agg(F.max("disclosure").alias("disclosure"))
    return (
        _places(holding)
        .withColumn("term", F.lower("word"))
        .join(revealing, ["copy", "term"])
        .select("doc_id", "start", (F.col("start") + F.length("word")).alias("end"), "word", "disclosure")
    )


def private_spans(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """All that is to be hidden: doc_id, ``spans`` (personal data) and ``terms`` (words that reveal it).

    One row per document, with empty arrays where there is nothing; null texts count as empty.
    Terms are arrays of start, end, word and disclosure. Rows that repeat a doc_id share its terms.
    """
    text = F.when(F.size("spans") > 0, F.col("text")).alias("text")
    found = personal_data(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", _copy(F.col("text")).alias("copy"), "spans", text)
    found = stored(found, "personal-data")
    words = disclosing_words(docs, found, threshold)
    terms = words.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "word", "disclosure"))).alias("terms"))
    none = F.array().cast("array<struct<start:int,end:int,word:string,disclosure:double>>")
    return found.select("doc_id", "spans").join(terms, "doc_id", "left").withColumn("terms", F.coalesce("terms", none))


def sanitised(docs: DataFrame, spans: DataFrame, remove_from: float = 0.9) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets, such as [email].

    Of the revealing words, those with a disclosure of ``remove_from`` or more are taken out and
    the others replaced by [word]. ``spans`` comes from ``private_spans``.
    """
    label = lambda t: F.when(t["disclosure"] >= remove_from, F.lit("")).otherwise(F.lit("[word]"))
    edits = F.sort_array(
        F.concat(
            F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("to"))),
            F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), label(t).alias("to"))),
        )
    )
    step = lambda done, e: F.when(
        e["start"] >= done["at"],
        F.struct(e["end"].alias("at"), F.concat(done["out"], F.substr("text", done["at"] + 1, e["start"] - done["at"]), e["to"]).alias("out")),
    ).otherwise(F.struct(F.greatest(e["end"], done["at"]).alias("at"), done["out"].alias("out")))
    whole = F.aggregate(
        "edits",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substr("text", done["at"] + 1, F.length("text"))),
    )
    todo = spans.where("size(spans) + size(terms) > 0").select("doc_id", edits.alias("edits")).dropDuplicates(["doc_id"])
    return docs.join(todo, "doc_id", "left").withColumn("text", F.when(F.col("edits").isNull(), F.col("text")).otherwise(whole)).select(*docs.columns)
