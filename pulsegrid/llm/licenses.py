"""Licences of files: from their own headers, else from the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise, row_key
from pulsegrid.llm.licence_texts import TEXTS

#: Usual one-paragraph notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                    "following conditions are met.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
WORD = r"[\p{L}\p{N}]"
#: Files whose licence holds for their directory and all below.
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
LEAST_SIMILARITY = 0.8
#: Comments at the top of a file, up to its first code.
HEADER = (r"\A(?:\s|/\*[\s\S]*?(?:\*/|\z)|<!--[\s\S]*?(?:-->|\z)|\"\"\"[\s\S]*?(?:\"\"\"|\z)|'''[\s\S]*?(?:'''|\z)"
          r"|(?:#|//|--|;|%)[^\r\n]*)++")
#: A line without words, as in comments, where only the comment's marks stand.
PARAGRAPH_END = r"(?:\n|\r(?!\n))[^\p{L}\p{N}]*(?:\n|\r(?!\n))"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), f"[^{WORD[1:-1]}]+")


def _passages(text: Column, whole: Column) -> Column:
    """What can be a notice: the whole text if it is a licence file's, the comment at its top, paragraphs and lines.

    The first two have ``rank`` 0, as they tell licences apart that share paragraphs.
    """
    header = F.regexp_extract(text, HEADER, 0)
    paragraphs = F.filter(F.concat(F.split(header, PARAGRAPH_END), F.split(text, PARAGRAPH_END)), lambda p: F.regexp_like(F.trim(p), F.lit("[\r\n]")))
    ranked = lambda texts, rank: F.transform(texts, lambda t: F.struct(F.lit(rank).alias("rank"), t.alias("text")))
    return F.concat(ranked(F.array(F.when(whole, text).otherwise(""), header), 0), ranked(F.concat(paragraphs, F.split(text, "[\r\n]+")), 1))


def telling_words(shares: dict[str, float], files_with: dict[str, int], least: float) -> set[str]:
    """Words of a notice of which every text that is similar enough holds at least one.

    ``shares`` are the weights of its words as a vector of length one. By the
    Cauchy-Schwarz inequality the words that a text shares with the notice bound their
    cosine: their squared shares add up to its square at least. The rarest words that
    leave less than that to all others are taken, however frequent they are.
    """
    taken, left = set(), 1.0
    for word in sorted(shares, key=lambda w: (files_with.get(w, 0), -shares[w], w)):
        if left < least * least - 1e-9:
            break
        taken.add(word)
        left -= shares[word] ** 2
    return taken


def header_licences(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """The licence of each file that holds a notice: ``file_key``, ``licence``, ``similarity``.

    ``files`` has ``file_key``, ``text`` and ``whole`` (true for licence files);
    ``notices`` are licences and texts. Every passage that can be similar enough is
    compared with all notices, by the cosine of term frequencies weighted by inverse
    document frequency over all files. Words that no notice has weigh as the rarest.
    Whole texts and headers decide before paragraphs and lines, then the best
    passage, ties by the name of the licence.
    """
    counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for _, text in notices]
    vocabulary = sorted({w for words in counts for w in words})
    n = files.count()
    spark = files.sparkSession
    held = (files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
            .join(F.broadcast(spark.createDataFrame([(w,) for w in vocabulary], "word string")), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    files_with = {r.word: r.files for r in held.collect()}  # one row per word of the notices at most
    rarest = math.log(n + 1) + 1
    weight = {w: rarest - math.log(files_with.get(w, 0) + 1) for w in vocabulary}
    known, telling = [], set()
    for number, words in enumerate(counts):
        norm = math.sqrt(sum((c * weight[w]) ** 2 for w, c in words.items()))
        shares = {w: c * weight[w] / norm for w, c in words.items()}
        known += [(number, notices[number][0], w, share) for w, share in shares.items()]
        telling |= telling_words(shares, files_with, least)
    known = spark.createDataFrame(known, "notice int, licence string, word string, share double")
    tells = lambda text: F.arrays_overlap(_words(text), F.array(*map(F.lit, sorted(telling))))
    passages = (files.where(tells(F.col("text"))).select("file_key", F.posexplode(_passages(F.col("text"), F.col("whole"))).alias("passage", "p"))
                .select("file_key", "passage", "p.rank", "p.text").where(tells(F.col("text"))))
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "word string, weight double"))
    words = (passages.select("file_key", "passage", "rank", F.explode(_words(F.col("text"))).alias("word")).where("word <> ''")
             .groupBy("file_key", "passage", "rank", "word").agg(F.count(F.lit(1)).alias("n"))
             .join(weights, "word", "left").withColumn("value", F.col("n") * F.coalesce("weight", F.lit(rarest))))
    length = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("file_key", "passage")))
    return (words.withColumn("length", length).join(F.broadcast(known), "word")
            .groupBy("file_key", "passage", "rank", "notice", "licence").agg(F.sum(F.col("value") * F.col("share") / F.col("length")).alias("similarity"))
            .where(F.col("similarity") >= least)
            .groupBy("file_key").agg(F.min(F.struct("rank", (-F.round("similarity", 9)).alias("less"), "licence")).alias("best"))
            .select("file_key", "best.licence", (-F.col("best.less")).alias("similarity")))


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", notices: dict[str, str] = NOTICES,
                  least: float = LEAST_SIMILARITY, texts: Sequence[tuple[str, str]] = TEXTS) -> DataFrame:
    """Find the licence of every file.

    ``notices`` and ``texts`` are what licences look like: short notices, and longer
    texts and headers. A notice in the file itself comes first. Other files take the licence of the
    nearest directory above that has a licence file with a notice; of several such
    files in a directory, the first licence by name holds. Returns one row per input
    row: ``path``, ``file_key``, ``licence`` (null if none), ``similarity`` and
    ``found_in`` ("file", the directory's path, or null). Null texts are empty, and a
    null path has no directory above. No rows give no rows.
    """
    rows = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        row_key(F.col(path_col), F.col(text_col)).alias("file_key"))
    parts = F.split("path", "/")
    named = F.coalesce(F.regexp_like(F.element_at(parts, -1), F.lit(LICENCE_FILES)), F.lit(False))
    own = materialise(header_licences(rows.select("file_key", "text", named.alias("whole")), [*notices.items(), *texts], least), "header-licences")
    rows = rows.select("path", "file_key").join(own, "file_key", "left")
    above = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    directories = (rows.where(F.col("licence").isNotNull() & named)
                   .groupBy(above.alias("directory")).agg(F.min("licence").alias("inherited")))
    levels = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Directories are far fewer than files: each looks up its ancestors once.
    places = rows.where("licence is null and path is not null").select(above.alias("place"), F.slice(levels, 1, F.size(parts)).alias("levels")).distinct()
    nearest = (places.select("place", F.posexplode("levels").alias("depth", "directory")).join(directories, "directory")
               .groupBy("place").agg(F.max(F.struct("depth", "directory", "inherited")).alias("nearest")))
    return (rows.withColumn("place", F.when(F.col("licence").isNull(), above)).join(nearest, "place", "left")
            .select("path", "file_key", F.coalesce("licence", "nearest.inherited").alias("licence"), "similarity",
                    F.when(F.col("licence").isNotNull(), F.lit("file")).otherwise(F.col("nearest.directory")).alias("found_in")))
