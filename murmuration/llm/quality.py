"""Quality rules: documents whose text statistics are outliers for their language and source.

Each document's counts are turned into a short vector.  For every language and
source (or more, where these are small) a minimum-covariance-determinant estimate is found by concentration
steps: keep the share of documents nearest to the current centre, estimate
centre and covariance from them, repeat while the determinant falls.  Bad text
thus can't hide itself by stretching the estimate.  Documents whose Mahalanobis
distance lies beyond a chi-square limit are rejected.  All of it is column
expressions and grouped aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage

SPACE = "[ \\t-\\r]+"
SYMBOLS = "[^#*$%&|<>]+"

# The vector's parts, each with the least spread that one is taken to have: parts that are zero in
# almost all good documents would otherwise have no spread at all.
PARTS = {"word_length": 0.08, "symbol_share": 0.05, "duplicate_lines": 0.15, "repeated_words": 0.15}
# Share of a group's documents that its estimate rests on.
CORE_SHARE = 0.75
# Sources with fewer documents are judged by their whole language, languages with fewer by all documents.
LEAST_GROUP = 200
# Squared distance that a chi-square variable with 4 degrees of freedom passes once in ten million.
LIMIT = 38.2
# A determinant has to fall by this share for another step.
LEAST_GAIN = 1e-3


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of whole texts.

    Words are runs of other characters than space and tab to carriage return.  A
    null text has no words.  Three-word windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", *keep, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("_words") - 2),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)))
    ).otherwise(F.array().cast("array<bigint>"))
    docs = docs.select("doc_id", *keep, F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                       F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long").alias("n_symbols"),
                       lines.alias("_lines"), windows.alias("_windows"))
    docs = docs.withColumn("_once", F.size(F.array_distinct("_windows")) == F.size("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(~F.col("_once"), placed))
    twice = F.filter("_placed", lambda x, i: (F.get("_placed", i - 1)["h"] == x["h"]) | (F.get("_placed", i + 1)["h"] == x["h"]))
    docs = docs.withColumn("_starts", F.transform(twice, lambda x: x["i"]))
    covered = F.array_distinct(F.concat("_starts", F.transform("_starts", lambda i: i + 1), F.transform("_starts", lambda i: i + 2)))
    return docs.select(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_once"), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"))


def _vector() -> dict[str, Column]:
    words, share = F.greatest("n_words", F.lit(1)), lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return {"word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
            "symbol_share": share("n_symbols", "word_chars"),
            "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words")}


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre, Cholesky factor of the covariance and log determinant of each group."""
    names = list(PARTS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    found = rows.groupBy("_group").agg(*(F.avg(a).alias(f"m_{a}") for a in names),
                                       *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs))
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            known = reduce(lambda x, c: x - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}"), names[:j], F.col(f"c_{a}_{b}"))
            factor = F.sqrt(known + PARTS[a] ** 2) if a == b else known / F.col(f"l_{b}_{b}")
            found = found.withColumn(f"l_{a}_{b}", factor)
    size = reduce(lambda x, y: x + y, (2 * F.log(f"l_{a}_{a}") for a in names))
    return found.select("_group", *(f"m_{a}" for a in names), *(f"l_{a}_{b}" for a, b in pairs), size.alias("log_det"))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    names = list(PARTS)
    rows = rows.join(estimates, "_group", "left")
    for i, a in enumerate(names):  # forward substitution
        known = reduce(lambda x, b: x - F.col(f"l_{a}_{b}") * F.col(f"z_{b}"), names[:i], F.col(a) - F.col(f"m_{a}"))
        rows = rows.withColumn(f"z_{a}", known / F.col(f"l_{a}_{a}"))
    total = reduce(lambda x, y: x + y, (F.col(f"z_{a}") ** 2 for a in names))
    return rows.withColumn("distance", total)


def _grouped(rows: DataFrame) -> DataFrame:
    """Give each row the ``_group`` that judges it and ``_groups``, all whose estimates it is part of.

    A row is judged by its language and source, by its whole language where that is
    too small, and by all rows where the language is too small as well.
    """
    key = lambda *names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    sizes = rows.groupBy(key("lang", "source").alias("_key"), key("lang").alias("_lang")).count()
    langs = sizes.groupBy("_lang").agg(F.sum("count").alias("_in_lang"), F.min("count").alias("_least"))
    least = langs.agg(F.min("_in_lang").alias("_least_lang"))  # one row
    own, whole, every = F.col("count") >= LEAST_GROUP, F.col("_in_lang") >= LEAST_GROUP, F.lit("all")
    groups = sizes.join(langs, "_lang").crossJoin(F.broadcast(least)).select(
        "_key", F.when(own, F.col("_key")).when(whole, F.col("_lang")).otherwise(every).alias("_group"),
        F.array_compact(F.array(F.when(own, F.col("_key")),
                                F.when(whole & (F.col("_least") < LEAST_GROUP), F.col("_lang")),
                                F.when(F.col("_least_lang") < LEAST_GROUP, every))).alias("_groups"))
    return rows.withColumn("_key", key("lang", "source")).join(groups, "_key").drop("_key")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group of stored rows.

    The core of a group is cut at an approximate quantile of the distances, so no
    group is ever gathered in one task.  Ends when no group's determinant falls.
    """
    start = F.greatest(*(F.col(a) / spread for a, spread in PARTS.items() if a != "word_length"))
    middle = rows.groupBy("_group").agg(F.percentile_approx("word_length", 0.5, 1000).alias("_middle"))
    scored = rows.join(middle, "_group").withColumn(
        "distance", start + F.abs(F.col("word_length") - F.col("_middle")) / PARTS["word_length"])
    best = None
    while True:
        cuts = scored.groupBy("_group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("_cut"))
        core = scored.select("_group", "distance", *PARTS).join(cuts, "_group").where("distance <= _cut")
        found = cut_lineage(_estimates(core))
        if best is not None:
            change = found.join(best.select("_group", F.col("log_det").alias("_before")), "_group")
            if change.where(F.col("_before") - F.col("log_det") > LEAST_GAIN).isEmpty():
                return best
        best, scored = found, _distances(rows, found)


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Statistics and verdict of every row: doc_id, the counts, base_failed, distance, kept.

    ``base_failed`` marks texts with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of words in repeated three-word windows.  They are
    rejected and have no part in the estimates; their distance is null.  Null
    languages and sources form groups of their own.
    """
    rows = text_statistics(docs, "lang", "source").withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    rows = cut_lineage(rows.withColumns(_vector()))
    good = cut_lineage(_grouped(rows.where(~F.col("base_failed"))))
    estimates = robust_estimates(good.select(F.explode("_groups").alias("_group"), *PARTS))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = _distances(good, estimates).select(*columns, "distance")
    return (judged.unionByName(rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT)))
