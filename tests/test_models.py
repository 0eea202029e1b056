"""Scaling, clustering, forests and account evidence on small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.operators import models, terms


@pytest.fixture(scope="module")
def planted(spark):
    """Posts of three weeks in two well separated groups, the smaller one a quarter; some undated."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(240):
        centre = np.array([4.0, 0, 0, 0, 0]) if i % 4 == 0 else np.zeros(5)
        day = 2 + i % 21
        rows.append((i, f"2026-03-{day:02d} 12:00:00" if i % 10 else None, (centre + rng.normal(scale=0.3, size=5)).tolist()))
    return spark.createDataFrame(rows, "tweet_id long, at string, features array<double>").withColumn("created_ts", F.to_timestamp("at")).cache()


def test_scaling_fills_nulls_and_keeps_constants_at_zero(spark):
    rows = [(1, None, 5.0), (2, 2.0, 5.0), (3, -2.0, 5.0)]
    found = models.minmax_scale(spark.createDataFrame(rows, "id long, x double, y double"), ["x", "y"], ["id"]).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 0.5, 0.0), (2, 1.0, 0.0), (3, 0.0, 0.0)]


def test_assembled_vectors_hold_features_then_term_weights(spark):
    posts = [(1, "apple pear pear", 1.0), (2, "apple", 3.0), (3, None, None)]
    table = spark.createDataFrame(posts, "tweet_id long, cleaned_text string, entropy double").withColumns(
        {"sentiment": F.lit(0.0), "infiltration_ratio": F.lit(1.0), "log_retwc": F.col("entropy"), "cleaned_text": F.coalesce("cleaned_text", F.lit(""))})
    vocabulary = terms.post_vocabulary(table)
    idf = {r["term"]: r["idf"] for r in vocabulary.collect()}
    order = [r["term"] for r in models.vocabulary_rows(vocabulary)]
    found = {r.tweet_id: r.features for r in models.assemble_features(table, vocabulary).collect()}
    raw = {"apple": idf["apple"], "pear": 2 * idf["pear"]}
    norm = math.hypot(*raw.values())
    assert found[1] == pytest.approx([1 / 3, 0, 0, 1 / 3, *(raw[t] / norm for t in order)])
    assert found[2] == pytest.approx([1, 0, 0, 1, *(float(t == "apple") for t in order)])
    assert found[3] == [0.0] * 6


def test_post_clusters_are_a_stable_point(planted):
    rows = {r.tweet_id: np.array(r.features) for r in planted.collect()}
    found = {r.tweet_id: (r.cluster, r.distance) for r in models.post_clusters(planted.select("tweet_id", "features")).collect()}
    centres = [np.mean([rows[i] for i in rows if found[i][0] == k], axis=0) for k in (0, 1)]
    for i, x in rows.items():
        away = [np.linalg.norm(x - c) for c in centres]
        assert found[i] == (int(np.argmin(away)), pytest.approx(min(away)))
        assert found[i][0] == int(i % 4 == 0)


def test_projection_equals_principal_axes(planted):
    vectors = np.array([r.features for r in planted.orderBy("tweet_id").collect()])
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    axes *= np.sign(axes[np.arange(2), np.abs(axes).argmax(axis=1)])[:, None]
    found = models.pca_projection(planted.select("tweet_id", "features")).orderBy("tweet_id").toPandas()
    np.testing.assert_allclose(found[["pc1", "pc2"]], centred @ axes.T, atol=1e-8)


def test_model_selection_prefers_the_planted_number(planted):
    found = {r.k: r for r in models.kmeans_model_selection(planted.select("features"), ks=(2, 3, 4)).collect()}
    assert max(found, key=lambda k: found[k].silhouette) == 2 and found[2].cost > found[4].cost


@pytest.fixture(scope="module")
def evidence(spark):
    """Accounts whose bots post steadily; every third is unreviewed, and some have nothing but an id."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(150):
        bot = i % 4 == 0
        rows.append((i, 3.0 + rng.random(), (0.5 if bot else 60.0) + rng.random(), 100 + i, None if i % 3 == 0 else bot))
    rows += [(900, None, None, None, None), (901, None, None, None, None)]
    return spark.createDataFrame(rows, "user_id long, mean_entropy double, iat_std double, first_followers long, is_bot boolean").repartition(4).cache()


def test_review_queue_puts_planted_bots_first(evidence):
    queue = models.bot_review_queue(evidence).orderBy("queue_rank").collect()
    assert [r.queue_rank for r in queue] == list(range(1, 53))
    bots = {r.user_id for r in queue if r.user_id < 150 and r.user_id % 4 == 0}
    lowest = min(r.bot_score for r in queue if r.user_id in bots)
    assert all(r.bot_score < lowest for r in queue if r.user_id < 150 and r.user_id not in bots)
    assert [(-r.bot_score, r.user_id) for r in queue] == sorted((-r.bot_score, r.user_id) for r in queue)


def test_reviewed_accounts_of_one_kind(evidence):
    humans = evidence.where("is_bot is null or not is_bot")
    queue = models.bot_review_queue(humans).orderBy("queue_rank").collect()
    assert all(r.bot_score is None for r in queue) and [r.user_id for r in queue] == sorted(r.user_id for r in queue)
    row = models.bot_classifier_holdout(humans).first()
    assert row.auc is None and row.accuracy == 1.0


def test_importance_names_the_telling_feature(evidence):
    found = models.feature_importance(evidence).orderBy("rank").collect()
    assert found[0].feature == "iat_std" and sum(r.importance for r in found) == pytest.approx(1)
    assert models.bot_classifier_holdout(evidence).first().auc == 1.0
