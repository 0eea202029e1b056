"""Vocabulary, TF-IDF and term scores.

Terms are lower-cased runs of two or more word characters, minus a stop-word
list (by default Spark's English list).  The terms of a whole batch of posts are
numbered and counted at once, so per-post TF-IDF needs no shuffle once the
vocabulary is known, and sums by term or account reach the shuffle already added up
for each batch.  The whole document of a prolific account is never built for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from murmuration.functions.text import lowered, repeats
from murmuration.session import cut_lineage

VOCABULARY_SIZE = 500
TOP_TERMS = 10
CLOUD_TERMS = 200


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def term_sums(posts: DataFrame, key: str, text_col: str = "cleaned_text", stop_words: list[str] | None = None) -> DataFrame:
    """(key, term, n, posts): occurrences of each term and posts with it, summed by key within each batch of posts.

    A key and term have a row for every batch they occur in.
    """
    stops = pa.array(default_stop_words() if stop_words is None else stop_words, pa.string())
    schema = StructType([StructField(key, posts.schema[key].dataType), *(
        StructField(name, kind) for name, kind in (("term", StringType()), ("n", LongType()), ("posts", LongType())))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, n, terms = repeats(batch.column("text"))
            kept = ~pc.is_in(terms, stops).to_numpy(zero_copy_only=False)[words]
            rows, words, n = rows[kept], words[kept], n[kept]
            owners = batch.column(key).dictionary_encode(null_encoding="encode")
            pairs, place, posts_with = np.unique(
                owners.indices.to_numpy()[rows].astype(np.int64) * max(len(terms), 1) + words, return_inverse=True, return_counts=True)
            yield pa.record_batch([
                owners.dictionary.take(pa.array(pairs // max(len(terms), 1))), terms.take(pa.array(pairs % max(len(terms), 1))),
                pa.array(np.bincount(place, n, len(pairs)).astype(np.int64)), pa.array(posts_with.astype(np.int64))], names=schema.names)

    return posts.select(key, lowered(text_col).alias("text")).mapInArrow(summed, schema)


def _idf(n_docs: Column, df: Column) -> Column:
    return F.log((1.0 + n_docs) / (1.0 + df)) + 1.0


def post_vocabulary(posts: DataFrame, size: int = VOCABULARY_SIZE, stop_words: list[str] | None = None,
                    text_col: str = "cleaned_text") -> DataFrame:
    """The ``size`` terms with the greatest total count (ties by term), with df and idf."""
    counts = term_sums(posts.select(text_col, F.lit(0).alias("all")), "all", text_col, stop_words)
    per_term = counts.groupBy("term").agg(F.sum("n").alias("total_count"), F.sum("posts").alias("df"))
    top = per_term.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    n_docs = posts.agg(F.count(F.lit(1)).alias("N"))
    by_term = Window.orderBy("term")
    return top.join(F.broadcast(n_docs), how="inner", on=F.lit(True)).select(
        "term",
        (F.row_number().over(by_term) - 1).cast("int").alias("term_index"),
        F.col("total_count").cast("long").alias("total_count"),
        F.col("df").cast("long").alias("df"),
        _idf(F.col("N").cast("double"), F.col("df").cast("double")).alias("idf"),
    )


def post_weights(texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit-length TF-IDF of every lower-case text over the vocabulary: row, place in the vocabulary and weight."""
    rows, words, n, distinct = repeats(texts)
    places = pc.fill_null(pc.index_in(distinct, vocabulary), -1).to_numpy()[words]
    known = np.lexsort((places, rows))  # a post's norm is the same in every batch
    known = known[places[known] >= 0]
    rows, places = rows[known], places[known]
    raw = n[known] * idf[places]
    return rows, places, raw / np.sqrt(np.bincount(rows, raw * raw, len(texts)))[rows]


def vocabulary_rows(vocabulary: DataFrame) -> list:
    """The vocabulary on the driver, in term_index order (bounded by its size)."""
    return vocabulary.select("term", "term_index", "idf").orderBy("term_index").collect()


def post_tfidf(posts: DataFrame, vocabulary: DataFrame, stop_words: list[str] | None = None,
               text_col: str = "cleaned_text") -> DataFrame:
    """Unit-length TF-IDF weights of each post over the vocabulary (rows with weight > 0)."""
    stops = set(default_stop_words() if stop_words is None else stop_words)
    vocab = [r for r in vocabulary_rows(vocabulary) if r["term"] not in stops]
    words, idf = pa.array([r["term"] for r in vocab], pa.string()), np.array([r["idf"] for r in vocab], float)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, weights = post_weights(batch.column("text"), words, idf)
            yield pa.record_batch([batch.column("tweet_id").take(pa.array(rows)), words.take(pa.array(places)), pa.array(weights)],
                                  names=["tweet_id", "term", "weight"])

    return posts.select("tweet_id", lowered(text_col).alias("text")).mapInArrow(weighted, "tweet_id long, term string, weight double")


def cluster_term_weights(tfidf: DataFrame, vocabulary: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum of TF-IDF per (cluster, vocabulary term), zeros included.

    ``labels`` is (tweet_id, cluster) with clusters present among posts.
    """
    labelled = labels.where(F.col("cluster").isNotNull())
    sums = tfidf.join(labelled, "tweet_id").groupBy("cluster", "term").agg(F.sum("weight").alias("score"))
    clusters = labelled.select("cluster").distinct()
    grid = clusters.join(F.broadcast(vocabulary.select("term")), how="inner", on=F.lit(True))
    return grid.join(sums, ["cluster", "term"], "left").select(
        F.col("cluster").cast("int").alias("cluster"), "term",
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
    )


def top_cluster_terms(scores: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    w = Window.partitionBy("cluster").orderBy(F.desc("score"), F.asc("term"))
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "cluster", F.col("rank").cast("int").alias("rank"), "term", "score"
    )


def cloud_weights(scores: DataFrame, k: int = CLOUD_TERMS) -> DataFrame:
    """Top ``k`` positive-score terms per cluster, scaled by the cluster's top score."""
    pos = scores.where(F.col("score") > 0)
    w = Window.partitionBy("cluster").orderBy(F.desc("score"), F.asc("term"))
    top = pos.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    best = Window.partitionBy("cluster")
    return top.select("cluster", "term", (F.col("score") / F.max("score").over(best)).alias("weight"))


def account_documents(posts: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """One document per account: cleaned texts in ascending tweet_id order, space-joined.

    The document of an account is one value by definition, so the account's
    posts meet in one task; scoring jobs use ``account_term_counts`` instead.
    """
    return posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sort_array(F.collect_list(F.struct("tweet_id", F.coalesce(F.col(text_col), F.lit("")).alias("t")))).alias("_p"),
    ).select("user_id", "n_posts", F.array_join(F.transform("_p", lambda x: x["t"]), " ").alias("doc"))


def account_term_counts(posts: DataFrame, text_col: str = "cleaned_text",
                        stop_words: list[str] | None = None) -> DataFrame:
    """(user_id, term, n): term counts of each account's document, summed from its posts.

    Joining texts with spaces never merges two terms, so summing per-post counts
    equals counting in the joined document.
    """
    return term_sums(posts, "user_id", text_col, stop_words).groupBy("user_id", "term").agg(F.sum("n").alias("n"))


def account_tfidf(posts: DataFrame, text_col: str = "cleaned_text",
                  stop_words: list[str] | None = None) -> DataFrame:
    """Unit-length TF-IDF of each account's document over its full vocabulary."""
    counts = cut_lineage(account_term_counts(posts, text_col, stop_words))  # three steps read them
    n_docs = posts.agg(F.count_distinct("user_id").alias("N"))
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    dfs = dfs.join(F.broadcast(n_docs), how="inner", on=F.lit(True)).select(
        "term", _idf(F.col("N").cast("double"), F.col("df").cast("double")).alias("idf")
    )
    raw = counts.join(dfs, "term").select("user_id", "term", (F.col("n") * F.col("idf")).alias("raw"))
    norms = raw.groupBy("user_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "user_id").select("user_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def narrative_terms(posts: DataFrame, roles: DataFrame, text_col: str = "cleaned_text",
                    stop_words: list[str] | None = None) -> DataFrame:
    """Raw term counts of each role's posts (farm against organic accounts)."""
    tagged = posts.select("user_id", text_col).join(roles.select("user_id", "role"), "user_id")
    return term_sums(tagged, "role", text_col, stop_words).groupBy("role", "term").agg(F.sum("n").alias("n"))
