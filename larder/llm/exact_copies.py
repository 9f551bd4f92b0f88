"""Finds documents whose texts are the same but for white space, without relying on hashes.

Every text is cut into blocks of a fixed size. All distinct blocks are sorted and numbered: a
block's number is its name. Neighbouring names are then paired and the distinct pairs sorted and
numbered in turn, until each text has a single name. Equal names mean equal texts.

Blocks are sorted by a hash first, then by their characters, so that only the hash has to travel
back to the texts. Where different blocks have the same hash, the block travels with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import stored

BLOCK = 4096


def without_spaces(text: Column) -> Column:
    """``text`` less every space, tab, line feed, vertical tab, form feed and carriage return."""
    for space in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _cut(block: int) -> Column:
    """The blocks of ``squeezed``. An empty text has none, so it is given one that no other text can have."""
    cut = F.regexp_extract_all("squeezed", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    return F.when(F.col("squeezed") == "", F.array(F.lit(""))).otherwise(cut)


def _hash(block: Column) -> Column:
    return F.xxhash64(block)


def _numbered(distinct: DataFrame) -> DataFrame:
    """Distinct rows in order within their partitions, with an integer ``name`` for each."""
    ordered = distinct.sortWithinPartitions(*distinct.columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(texts: DataFrame, block: int) -> DataFrame:
    """hash and name of each distinct block, and the block itself where others have its hash."""
    blocks = texts.select(F.explode(_cut(block)).alias("block"))
    equal = blocks.groupBy(_hash(F.col("block")).alias("hash")).agg(F.collect_set("block").alias("blocks"))
    alone = F.array(F.lit(None).cast("string"))
    return _numbered(equal.select("hash", F.explode(F.when(F.size("blocks") > 1, F.col("blocks")).otherwise(alone)).alias("block")))


def text_names(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every row of ``docs`` with the name of its text: doc_id, points, text_sha256, level and name.

    Two rows have the same level and name if and only if their texts are equal without white
    space. ``points`` counts the code points of the whole text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.length(text).alias("points"), without_spaces(text).alias("squeezed"))
    names = _block_names(texts, block)
    clashes = [r["hash"] for r in names.where("block is not null").select("hash").distinct().collect()]  # hardly ever any
    piece = lambda b: F.struct(_hash(b).alias("hash"), F.when(_hash(b).isin(clashes), b).alias("block"))
    light = texts.select("doc_id", "points", F.sha2("squeezed", 256).alias("text_sha256"), F.transform(_cut(block), piece).alias("pieces"))
    light = stored(light.withColumn("row", F.monotonically_increasing_id()), "text-blocks")

    pieces = light.select("row", F.size("pieces").alias("many"), F.posexplode("pieces").alias("at", "piece")).select("row", "many", "at", "piece.*")
    same = (F.col("p.hash") == F.col("n.hash")) & F.col("p.block").eqNullSafe(F.col("n.block"))
    named = pieces.alias("p").join(names.alias("n"), same).select("row", "many", "at", "name")
    most, level, whole = light.agg(F.max(F.size("pieces"))).first()[0] or 1, 0, None
    while True:
        named = stored(named, "named-blocks")
        ready = named.where("many = 1").select("row", F.lit(level).alias("level"), "name")
        whole = whole.unionByName(ready) if whole else ready
        if most == 1:
            return light.drop("pieces").join(whole, "row").drop("row")
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        half = lambda n: F.floor(n).cast("int")
        pairs = named.where("many > 1").groupBy("row", half((F.col("many") + 1) / 2).alias("many"), half(F.col("at") / 2).alias("at"))
        pairs = pairs.agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        named = pairs.join(_numbered(pairs.select("left", "right").distinct()), ["left", "right"]).select("row", "many", "at", "name")
        most, level = (most + 1) // 2, level + 1


def exact_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each row its group of equal texts and the document of the group that stays.

    Texts are compared without white space; null counts as empty. Of equal texts the one with
    the most code points stays, then the one with the smallest doc_id. Columns: doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space). Repeated rows count as
    often as they come and are all kept or all dropped. An empty table gives an empty one.
    """
    named = text_names(docs, block)
    first = F.min(F.struct(-F.col("points"), "doc_id")).getField("doc_id")
    groups = named.groupBy("level", "name").agg(first.alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
