"""License scans: find notices in text by an exact set-similarity join with templates.

A text block (a paragraph) matches a template when it contains at least a given
share of the template's distinct words.  Words are ordered from rare to frequent
over the whole corpus.  If a block reaches the needed overlap, it must share one
of the template's few rarest words (prefix filter), have enough template words at
all (length filter), and have enough of them left after the first shared one
(positional filter); only then is the overlap counted.  The join is exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from murmuration.session import cut_lineage

# Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by label: the sentences that license texts and their usual short forms consist of.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("proprietary", "all rights reserved"),
]
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text):
    return F.array_remove(F.split(text, SEPARATORS), "")


def scan_blocks(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Word count, phrase places and each paragraph's template words of every row.

    Words are runs of digits, letters and non-ASCII characters after lower-casing.
    Paragraphs with too few template words for any template at ``threshold`` are left out.
    """
    vocabulary = F.array(*(F.lit(word) for word in sorted({w for _, text in templates for w in text.split()})))
    text = F.lower(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", text.alias("_text")).withColumn("_words", _words("_text"))
    last_words = sorted({phrase.split()[-1] for phrase in PHRASES})
    ends = F.filter(F.sequence(F.lit(0), F.size("_words")), lambda i: F.get("_words", i).isin(last_words))
    docs = docs.withColumn("_ends", F.when(reduce(lambda a, b: a | b, (F.contains("_text", F.lit(w)) for w in last_words)), ends)
                           .otherwise(F.array().cast("array<int>")))

    def places(phrase: str):
        parts = phrase.split()
        return F.transform(F.filter("_ends", lambda i: reduce(lambda a, b: a & b, (
            F.coalesce(F.when(i >= back, F.get("_words", i - back)) == part, F.lit(False))
            for back, part in enumerate(reversed(parts))))), lambda i: (i - (len(parts) - 1)).cast("long"))

    docs = docs.withColumn("_places", F.struct(*(places(p).alias(label) for p, label in PHRASES.items())))
    every = F.concat(*(F.col(f"_places.{label}") for label in PHRASES.values()))
    blocks = F.transform(F.split("_text", "\n\\s*\n"), lambda b: F.array_intersect(_words(b), vocabulary))
    least = max(1, min(math.ceil(len(set(text.split())) * threshold - 1e-9) for _, text in templates))
    return docs.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), F.size(every).cast("long").alias("n_base"),
        F.array_min(every).alias("first_word"), F.array_max(every).alias("last_word"),
        F.array_compact(F.array(*(F.when(F.size(f"_places.{x}") > 0, F.lit(x)) for x in PHRASES.values()))).alias("base"),
        F.filter(blocks, lambda b: F.size(b) >= least).alias("blocks"))


def similar_templates(blocks: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """block_id, label and containment of every block and template that meet ``threshold``.

    ``blocks`` has block_id and words, the distinct template words in the block.
    """
    spark = blocks.sparkSession
    rows = [(i, label, word) for i, (label, text) in enumerate(templates) for word in sorted(set(text.split()))]
    words = spark.createDataFrame(rows, "template int, label string, word string")
    # The template words are a fixed list, so this table and its order are small for any corpus.
    frequency = blocks.select(F.explode_outer("words").alias("word")).groupBy("word").count()
    order = (words.select("word").distinct().join(frequency, "word", "left")
             .select("word", F.row_number().over(W.orderBy(F.coalesce("count", F.lit(0)), "word")).alias("rank")))
    order = order.withColumn("_all", F.lit(1))
    ranks = order.groupBy("_all").agg(F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("ranks"))
    sets = words.join(order, "word").groupBy("template", "label").agg(F.sort_array(F.collect_list("rank")).alias("t"))
    sets = sets.withColumn("need", F.ceil(F.size("t") * F.lit(threshold) - 1e-9).cast("int"))
    prefixes = sets.select("template", "label", "t", "need", F.posexplode(
        F.slice("t", F.lit(1), F.size("t") - F.col("need") + 1)).alias("t_at", "rank"))

    ranked = blocks.crossJoin(F.broadcast(ranks.select("ranks"))).select("block_id", F.sort_array(
        F.transform("words", lambda w: F.element_at("ranks", w))).alias("b"))  # one row on the other side
    hits = ranked.select("block_id", "b", F.posexplode("b").alias("b_at", "rank")).join(F.broadcast(prefixes), "rank")
    left = F.least(F.size("t") - F.col("t_at"), F.size("b") - F.col("b_at"))
    first = F.element_at(F.array_intersect("t", "b"), 1) == F.col("rank")  # each pair once, at its first shared word
    return (hits.where((F.size("b") >= F.col("need")) & (left >= F.col("need")) & first)
            .withColumn("overlap", F.size(F.array_intersect("t", "b"))).where("overlap >= need")
            .select("block_id", "label", (F.col("overlap") / F.size("t")).alias("containment")))


def scan_licenses(docs: DataFrame, threshold: float = 0.9,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License evidence of every row of ``docs``.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (their smallest and largest start, or null), base_labels, labels
    (with those of matched templates) and score: the best containment, 1 for a
    base phrase, 0 without evidence.  A null text counts as empty.
    """
    stored = cut_lineage(scan_blocks(docs, templates, threshold).withColumn("_row", F.expr("uuid()")))
    blocks = stored.where(F.size("blocks") > 0).select("_row", F.posexplode("blocks").alias("_at", "words"))
    found = similar_templates(blocks.select(F.struct("_row", "_at").alias("block_id"), "words"), templates, threshold)
    found = found.groupBy(F.col("block_id._row").alias("_row")).agg(
        F.collect_set("label").alias("_found"), F.max("containment").alias("_best"))  # labels are a fixed list
    joined = stored.join(found, "_row", "left")
    labels = F.array_union("base", F.coalesce("_found", F.array().cast("array<string>")))
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                         F.array_join(F.sort_array("base"), ",").alias("base_labels"),
                         F.array_join(F.sort_array(labels), ",").alias("labels"),
                         F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0))).alias("score"))
