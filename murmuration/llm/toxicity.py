"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text contains is a feature, scaled by its naive Bayes log-count
ratio: how much more often toxic training texts contain it than others.  A
logistic regression is fitted on the scaled features.  Only n-grams whose ratio is
clearly not chance take part, so long texts don't gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.session import cut_lineage

SIZES = (3, 4, 5)
BUCKETS = 1 << 20
# Labelled rows that the classifier is fitted on, at most.
TRAINING_ROWS = 12_000
# Tasks that read them.
TRAINING_TASKS = 6
# Parts in which the counts of all n-grams are added up.
PARTS = 64
# Fitting ends when the mean error of the training rows' scores is below this.
LEAST_ERROR = 0.01
# Standard errors by which a log-count ratio has to differ from zero.
LEAST_EVIDENCE = 3.5


def text_ngrams(text: str | None) -> np.ndarray:
    """Hashed character n-grams of the lower-cased text, in order, with repeats."""
    letters = np.frombuffer(" ".join(["", *(text or "").lower().split(), ""]).encode("utf-32-le"), np.uint32)
    letters = letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found, rolling = [], np.zeros(len(letters), np.uint64)
    for size in range(1, max(SIZES) + 1):
        if len(letters) < size:
            break
        rolling = rolling[:len(letters) - size + 1] * np.uint64(0xD6E8FEB86659FD93) + letters[size - 1:]
        if size in SIZES:
            found.append(((rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


@dataclass
class ToxicityModel:
    """``weights`` by n-gram bucket, zero for those left out, and the ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        grams = text_ngrams(text)
        grams = np.unique(grams[self.weights[grams] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[grams].sum(dtype=np.float64), -30, 30))))


def log_count_ratios(ones: np.ndarray, zeros: np.ndarray, toxic: int, others: int) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and other texts with each n-gram; 0 where it may be chance."""
    ones, zeros = ones + 1.0, zeros + 1.0
    ratio = np.log(ones / (toxic + 2)) - np.log(zeros / (others + 2))
    return np.where(np.abs(ratio) >= LEAST_EVIDENCE * np.sqrt(1 / ones + 1 / zeros), ratio, 0.0)


def fit(rows: list[tuple[np.ndarray, int]], ratio: np.ndarray, penalty: float = 1e-4, rounds: int = 500) -> ToxicityModel:
    """Logistic regression on (distinct n-grams with a ratio, label) rows.

    With one label only, every text gets that label.
    """
    labels = np.array([label for _, label in rows], np.float64)
    toxic, weights = labels.sum(), np.zeros(BUCKETS, np.float32)
    if toxic in (0, len(labels)):
        return ToxicityModel(weights, 20.0 if toxic else -20.0)
    chosen = ratio != 0
    feature, scale = np.cumsum(chosen) - 1, ratio[chosen]
    # In blocks of rows, so that only one block is ever expanded.
    blocks = []
    for start in range(0, len(rows), 500):
        part = [feature[grams].astype(np.int32) for grams, _ in rows[start:start + 500]]
        blocks.append((slice(start, start + len(part)), np.array([len(x) for x in part]), np.concatenate(part)))

    def row_sums(by_feature: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(np.repeat(np.arange(len(n)), n), by_feature[column], len(n))
                               for _, n, column in blocks])

    def feature_sums(by_row: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, np.repeat(by_row[part], n), len(scale)) for part, n, column in blocks)

    # Gradient descent with momentum; the step follows the size of the rows' feature vectors.
    value, speed, bias, bias_speed = np.zeros(len(scale)), np.zeros(len(scale)), np.log(toxic / (len(labels) - toxic)), 0.0
    step = 4 / (row_sums(scale ** 2).mean() + 1)
    for _ in range(rounds):
        margin = bias + row_sums(value * scale)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
        if np.abs(error).sum() < LEAST_ERROR:
            break
        speed = 0.95 * speed - step * (feature_sums(error) * scale + penalty * value)
        bias_speed = 0.95 * bias_speed - step * error.sum()
        value, bias = value + speed, bias + bias_speed
    weights[chosen] = value * scale
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, training: Column, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled rows that ``training`` allows, spread evenly by a hash.

    Rows with a null label, and labels without a document, are left out.
    """
    spark = docs.sparkSession
    chosen = (labels.where(training & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .select("text", F.col("toxic").cast("int").alias("toxic")).repartition(TRAINING_TASKS))

    totals = dict(rows.groupBy("toxic").count().collect())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[label, np.unique(text_ngrams(text))] += 1
        parts = [part.tobytes() for part in np.split(found, PARTS, axis=1)]
        yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "found"])

    def evident(table: pa.Table) -> pa.Table:
        others, toxic = sum(np.frombuffer(part.as_py(), np.int32).reshape(2, -1) for part in table.column("found"))
        ratio = log_count_ratios(toxic, others, totals.get(1, 0), totals.get(0, 0))
        chosen = np.flatnonzero(ratio)
        return pa.table({"gram": (chosen + table.column("part")[0].as_py() * len(ratio)).astype(np.int32), "ratio": ratio[chosen]})

    # The tasks add up the counts part by part, so only n-grams with a ratio reach the driver.
    ratio = np.zeros(BUCKETS)
    evidence = rows.mapInArrow(counts, "part int, found binary").groupBy("part").applyInArrow(evident, "gram int, ratio double").toArrow()
    ratio[evidence.column("gram").to_numpy()] = evidence.column("ratio").to_numpy()
    shared = spark.sparkContext.broadcast(ratio != 0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = (text_ngrams(text) for text in batch.column("text").to_pylist())
            yield pa.record_batch([pa.array([np.unique(g[shared.value[g]]).astype("<i4").tobytes() for g in grams], pa.binary()),
                                   batch.column("toxic")], names=["grams", "toxic"])

    return fit([(np.frombuffer(row["grams"], "<i4"), row["toxic"])
                for row in rows.mapInArrow(features, "grams binary, toxic int").collect()], ratio)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from 0.5) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()),
                                   pa.array([int(s >= 0.5) for s in scores], pa.int32())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)
