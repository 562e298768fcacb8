"""License scan: license names in a text, and text blocks that contain a known license notice.

Blocks and notices are compared by their pairs of neighbouring words, so that words must stand in order,
with an exact similarity join. A block is a run of words across lines that is long
enough for any notice. Pairs are ordered by how rare they are in the corpus. A block
that holds enough of a notice must hold one of the notice's rarest pairs, so
only these prefixes are joined; length and position filters thin out the
candidates, and the rest is compared in full. Words that tell licenses apart, such as a version, can't be missing.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written

# License names and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
CONTAINMENT = 0.8  # share of a notice's word pairs that a block must hold


def _notices() -> list[tuple[str, str, tuple[str, ...]]]:
    """(label, notice, phrases in it that can't be missing) of common licenses."""
    found = [
        ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ()),
        ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ()),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ()),
        ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public", "v 2")),
        ("unlicense", "this is free and unencumbered software released into the public domain", ()),
        ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", ()),
    ]
    conditions = {
        "": "", "-sa": " sharealike", "-nd": " noderivatives", "-nc": " noncommercial",
        "-nc-sa": " noncommercial sharealike", "-nc-nd": " noncommercial noderivatives",
    }
    for short, words in conditions.items():
        for version in ("4 0 international", "3 0 unported"):
            named = f"attribution{words} {version[0]}"
            notice = f"licensed under a creative commons attribution{words} {version} license"
            found.append((f"cc-by{short}", notice, ("creative commons", named)))
            brief = f"cc by{short.replace('-', ' ')} {version[:3]}"
            found.append((f"cc-by{short}", brief, (brief,)))
    kinds = {"gpl": ("general", "2", "3"), "lgpl": ("lesser general", "2 1", "3"), "agpl": ("affero general", "3")}
    for family, (kind, *versions) in kinds.items():
        named = f"gnu {kind} public license"
        found.append((family, f"under the terms of the {named}", (named,)))
        for version in versions:
            label = f"{family}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"
            granted = f"redistribute it and or modify it under the terms of the {named} as published by the free software foundation"
            found += [
                (label, f"{granted} either version {version} of the license", (named, f"version {version}")),
                (label, f"licensed under the {named} version {version}", (f"{named} version {version}",)),
                (label, f"licensed under the {named} v{version}", (f"{named} v{version}",)),
            ]
    return found


def word_pairs(sentence: str) -> list[str]:
    """Neighbouring words, each pair once, in order."""
    words = sentence.split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in pairwise(words)))


NOTICES = _notices()

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words


def _count_words(spaced: Column) -> Column:
    """Words of a text in which single spaces separate them and none is at either end."""
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1)


def find_names(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Per row: word count, places of license names, and the blocks that may hold a license notice.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels (array)
    and blocks, for overlapping runs of words the word pairs that occur in notices, where they are
    as many as the shortest needed overlap. Null texts count as empty.
    """
    phrases = phrases or PHRASES
    spaced = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), GAPS, " "))
    # Each word of a name needs a space on both sides, which neighbours may share.
    any_name = "(?<= )(?:" + "|".join(phrases) + ")(?= )"
    padded = F.concat(F.lit(" "), F.col("spaced"), F.lit(" "))
    has_name = F.lit(False)
    for phrase in phrases:
        has_name = has_name | F.contains("spaced", F.lit(phrase))
    names = F.when(has_name, F.regexp_extract_all(padded, F.lit(any_name), F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )
    between = F.split(padded, any_name)
    label_of = F.create_map(*(F.lit(x) for pair in phrases.items() for x in pair))
    vocabulary = F.array(*map(F.lit, sorted({p for _, notice, _ in NOTICES for p in word_pairs(notice)})))
    least = min(ceil(CONTAINMENT * len(word_pairs(notice)) - 1e-9) for _, notice, _ in NOTICES)
    # Runs start every half notice, so that the longest one fits into a run wherever it begins.
    longest = max(len(notice.split()) for _, notice, _ in NOTICES)
    step = longest // 2
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("pairs"), F.lit(step)),
        lambda at: F.array_intersect(F.slice("pairs", at, F.lit(longest + step)), vocabulary),
    )
    # Only texts with a phrase that can't be missing, or enough words of some notice, can have a run that matches.
    possible = F.lit(False)
    for phrase in sorted({" ".join(needed[0].split()[:2]) for _, _, needed in NOTICES if needed}):
        possible = possible | F.contains("spaced", F.lit(phrase))
    for _, notice, needed in NOTICES:
        if not needed:
            words = sorted(set(notice.split()))
            held = F.size(F.array_intersect("held", F.array(*map(F.lit, words))))
            # Each missing word breaks a pair at least.
            may_miss = int((1 - CONTAINMENT) * len(word_pairs(notice)) + 1e-9)
            possible = possible | (held >= len(words) - may_miss)
    open_words = F.array(*map(F.lit, sorted({w for _, notice, needed in NOTICES if not needed for w in notice.split()})))
    found = F.size("names") > 0
    return (
        documents.select("doc_id", spaced.alias("spaced"))
        .withColumn("names", names)
        .withColumn("words", F.split("spaced", " "))
        .withColumn("held", F.array_intersect("words", open_words))
        .withColumn("pairs", F.when(possible, pairs).otherwise(F.array().cast("array<string>")))
        .select(
            "doc_id",
            _count_words(F.col("spaced")).cast("long").alias("n_words"),
            F.size("names").cast("long").alias("n_base"),
            F.when(found, _count_words(F.trim(between[0]))).cast("long").alias("first_word"),
            F.when(
                found,
                _count_words(F.col("spaced"))
                - _count_words(F.trim(F.element_at(between, -1)))
                - _count_words(F.element_at("names", -1)),
            )
            .cast("long")
            .alias("last_word"),
            F.array_sort(F.array_distinct(F.transform("names", lambda n: label_of[n]))).alias("base_labels"),
            F.when(F.size("pairs") > 0, F.filter(runs, lambda run: F.size(run) >= least))
            .otherwise(F.array().cast("array<array<string>>"))
            .alias("blocks"),
        )
    )


def match_notices(blocks: DataFrame) -> DataFrame:
    """(doc_id, label, containment) of every block that holds enough of a notice.

    ``blocks`` has doc_id and pairs, the block's set of word pairs.
    """
    spark = blocks.sparkSession
    # Notices are a fixed short list, so their pairs and what is joined to them stay small.
    listed = spark.createDataFrame(
        [
            (i, label, word_pairs(notice), [p for phrase in needed for p in word_pairs(phrase)])
            for i, (label, notice, needed) in enumerate(NOTICES)
        ],
        "notice int, label string, pairs array<string>, needed array<string>",
    )
    rarity = blocks.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("uses"))
    ordered = (
        listed.select("notice", "label", "needed", F.explode("pairs").alias("pair"))
        .join(rarity, "pair", "left")
        .groupBy("notice", "label", "needed")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "pair"))).alias("order"))
        .select("notice", "label", "needed", F.transform("order", lambda w: w["pair"]).alias("wanted"))
        .withColumn("least", F.ceil(F.size("wanted") * F.lit(CONTAINMENT) - 1e-9).cast("int"))
    )
    prefixes = ordered.select(
        "*", F.posexplode(F.slice("wanted", F.lit(1), F.size("wanted") - F.col("least") + 1)).alias("place", "pair")
    )
    candidates = blocks.select("doc_id", "pairs", F.explode("pairs").alias("pair")).join(F.broadcast(prefixes), "pair")
    overlap = F.size(F.array_intersect("pairs", "wanted"))
    return (
        candidates.filter(F.size("pairs") >= F.col("least"))  # length
        .filter(F.size("wanted") - F.col("place") >= F.col("least"))  # what can still match from this place on
        .filter(F.size(F.array_except("needed", "pairs")) == 0)
        .withColumn("overlap", overlap)
        .filter(F.col("overlap") >= F.col("least"))
        .groupBy("doc_id", "label")
        .agg(F.max(F.col("overlap") / F.size("wanted")).alias("containment"))
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its license names, labels and a score.

    ``labels`` adds what notices show to the names' labels. ``score`` is 1 for a
    document that names a license, else the largest share of a notice found.
    Rows that share a doc_id share their labels; with a null doc_id, only names count.
    """
    found = written(find_names(documents), "license-names")
    matched = (
        match_notices(found.select("doc_id", F.explode("blocks").alias("pairs")))
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    )
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return found.join(matched, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
