"""Finds the licence of each file: from its own notice, or from the nearest folder above it.

A notice is a line that speaks of a licence, a licence file, or one of its paragraphs. Its words,
weighted by how few templates have them, are compared by cosine with those of templates of its
own kind: short notices for lines, full licence texts for files, their paragraphs for paragraphs.
A file without a notice has the licence of the licence file in its own folder or the nearest
one above.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices as their licences' authors or common use give them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "Dedicated to the public domain under Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
#: Licences whose full text is in the folder licence_texts.
TEXTS = [
    "Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
    "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unicode-3.0", "Unlicense",
]
CUES = r"(?i)licen[cs]e|permission|redistribution|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"
PARAGRAPH = r"\n[ \t\r]*\n"
TERM = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"


def full_texts() -> list[tuple[str, str]]:
    """Each licence with its full text."""
    texts = [(name, pkgutil.get_data(__package__, f"licence_texts/{name}.txt").decode()) for name in TEXTS]
    # the Affero licence is the GPL 3 under its own name, but for one section
    affero = re.sub(r"(?i)GNU\s+General", "GNU Affero General", dict(texts)["GPL-3.0"])
    return [*texts, ("AGPL-3.0", affero)]


def own_paragraphs(texts: list[tuple[str, str]], least: int = 20) -> list[tuple[str, str]]:
    """The paragraphs of at least ``least`` words that only one of the licences has."""
    found = {(name, " ".join(re.findall(TERM, part.lower()))) for name, text in texts for part in re.split(PARAGRAPH, text)}
    licences = Counter(part for _, part in found)
    return sorted((name, part) for name, part in found if licences[part] == 1 and len(part.split()) >= least)


def template_weights(templates: list[tuple[str, str]], usual: float = 1.0) -> list[tuple[int, str, str, float, float]]:
    """For each template and word: the word's share in the template's unit vector, and its IDF.

    ``usual`` is the IDF of a word that all templates have.
    """
    words = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    spread = Counter(w for counts in words for w in counts)
    idf = {w: math.log((1 + len(templates)) / (1 + n)) + usual for w, n in spread.items()}
    rows = []
    for k, ((licence, _), counts) in enumerate(zip(templates, words)):
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in counts.items()))
        rows += [(k, licence, w, n * idf[w] / norm, idf[w]) for w, n in counts.items()]
    return rows


def notices(files: DataFrame, similarity: float = 0.7) -> DataFrame:
    """The best licence and its cosine for each distinct notice of each file: path, is_file, whole, licence, similarity.

    Licence files are compared as a ``whole`` and by paragraph, other files by line. Words that no
    template has don't count, so a notice may stand amid other words.
    """
    is_file = F.col("path").rlike(LICENCE_FILE)
    of_kind = lambda kind, texts: F.transform(texts, lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("notice")))
    text = F.array("text")
    parts = F.split("text", PARAGRAPH)
    of_file = F.concat(of_kind("text", text), of_kind("line", text), of_kind("paragraph", parts), of_kind("part", parts))
    lines = F.when(is_file, of_file).otherwise(of_kind("line", F.filter(F.split("text", r"\n"), lambda line: line.rlike(CUES))))
    # each distinct notice is compared once, however many files have it
    found = files.where(is_file | F.col("text").rlike(CUES)).select("path", is_file.alias("is_file"), F.explode(lines).alias("n")).select("path", "is_file", "n.*")
    full = full_texts()
    weights = {"line": template_weights(TEMPLATES), "text": template_weights(full, 0.01), "paragraph": template_weights(own_paragraphs(full), 0.01)}
    weights["part"] = weights["line"]  # a paragraph may also be a short notice
    rows = [(kind, *row) for kind, table in weights.items() for row in table]
    table = files.sparkSession.createDataFrame(rows, "kind string, template int, licence string, word string, share double, idf double")
    words = found.select("kind", "notice").distinct().select("kind", "notice", F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0))).alias("word"))
    counts = words.groupBy("kind", "notice", "word").agg(F.count("*").alias("n"))
    idf = F.broadcast(table.select("kind", "word", "idf").distinct())
    weighted = counts.join(idf, ["kind", "word"]).withColumn("weight", F.col("n") * F.col("idf"))
    norms = weighted.groupBy("kind", "notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighted.join(F.broadcast(table.drop("idf")), ["kind", "word"]).groupBy("kind", "notice", "template", "licence").agg(
        F.sum(F.col("weight") * F.col("share")).alias("dot")
    )
    scored = dots.join(norms, ["kind", "notice"]).withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 6))
    best = scored.groupBy("kind", "notice").agg(F.max(F.struct("similarity", -F.col("template"), "licence")).alias("best"))
    kept = best.where(F.col("best.similarity") >= similarity)
    whole = F.col("kind").isin("text", "line").alias("whole")
    return found.join(kept, ["kind", "notice"]).select("path", "is_file", whole, "best.licence", "best.similarity")


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def licences(files: DataFrame, similarity: float = 0.7) -> DataFrame:
    """The licence of each row of ``files`` (path, text): columns path, licence, similarity, origin.

    ``origin`` is 'notice' for a file's own notice, of which the most similar counts, or the
    licence file that it takes it from; without either, all three are null. So it is where the
    path is null. Rows with equal paths are one file, and an empty table gives an empty one.
    """
    rows = files.select(F.col("path").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    best = F.max(F.struct("whole", "similarity", "licence", "is_file")).alias("own")  # paragraphs count where no whole is known
    own = notices(rows, similarity).groupBy("path").agg(best).select("path", "own.similarity", "own.licence", "own.is_file")
    paths = rows.select("path").distinct().join(own, "path", "left")
    folders = own.where("is_file").groupBy(_folder(F.col("path")).alias("folder")).agg(
        F.max(F.struct("similarity", "licence", F.col("path").alias("origin"))).alias("given")
    )
    # a/b/c.txt looks in a/b, in a and at the top; only paths travel here, not texts
    parts = F.split(_folder(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    seeking = paths.where("licence is null and path is not null").select("path", F.posexplode(F.array_distinct(above)).alias("depth", "folder"))
    near = seeking.join(folders, "folder").groupBy("path").agg(F.max_by("given", "depth").alias("given"))
    return paths.join(near, "path", "left").select(
        "path",
        F.coalesce("licence", "given.licence").alias("licence"),
        F.coalesce("similarity", "given.similarity").alias("similarity"),
        F.when(F.col("licence").isNotNull(), "notice").otherwise(F.col("given.origin")).alias("origin"),
    )
