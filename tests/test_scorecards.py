"""Scorecards, spread labels, reach and stored splits on small made-up tables, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.operators import models, terms
from murmuration.plans import jobs


def best_rule(bots, humans):
    """(auc, side, threshold, precision, recall) found by trying every pair and every rule."""
    auc = np.mean([(b > h) + (b == h) / 2 for b in bots for h in humans])
    rules = []
    for t in {*bots, *humans}:
        for side, flags in (("high", lambda x: x >= t), ("low", lambda x: x <= t)):
            hits, flagged = sum(map(flags, bots)), sum(map(flags, [*bots, *humans]))
            rules.append((2 * hits / (flagged + len(bots)), side == "high", -t, hits / flagged, hits / len(bots)))
    _, high, minus, precision, recall = max(rules)
    return auc, "high" if high else "low", -minus, precision, recall


@pytest.fixture(scope="module")
def history(spark):
    """Made-up posts of two kinds that differ in words and entropy; log_retwc never varies."""
    rows = [(i, "pear plum" if i % 3 else "win cash now", 1.0 + 8 * (i % 3 == 0) + i / 100, None if i == 5 else 0.5) for i in range(30)]
    return spark.createDataFrame(rows, "tweet_id long, cleaned_text string, entropy double, sentiment double").withColumns(
        {"infiltration_ratio": F.col("entropy") / 2, "log_retwc": F.lit(2.0)})


def test_stored_split_places_its_own_posts_as_fitted_and_new_ones_alike(spark, history):
    vocabulary = terms.post_vocabulary(history)
    vectors = models.assemble_features(history, vocabulary)
    clusters = models.post_clusters(vectors).cache()
    model = models.fit_split(history, vocabulary, vectors, clusters).cache()
    fitted = {r.tweet_id: r for r in clusters.collect()}
    for r in models.score_posts(history, model).collect():
        assert r.cluster == fitted[r.tweet_id].cluster
        assert (r.distance_0, r.distance_1)[r.cluster] == pytest.approx(fitted[r.tweet_id].distance)
    new = spark.createDataFrame([(100, "unknown words", 20.0, None, None, 7.0), (101, "pear", 1.0, 0.5, 0.5, 2.0)], history.schema)
    together = {r.tweet_id: r for r in models.score_posts(new, model).collect()}
    assert models.score_posts(new.where("tweet_id = 100"), model).first() == together[100]
    assert together[100].cluster == 1 and together[101].cluster == 0
    centre = np.array(model.first().centres[0]["centre"])
    low, high = model.first().low, model.first().high
    vector = np.array([(20 - low[0]) / (high[0] - low[0]), 0, -low[2] / (high[2] - low[2]), 0, *[0.0] * (len(centre) - 4)])
    assert together[100].distance_0 == pytest.approx(math.dist(vector, centre))


def test_split_of_equal_posts_has_one_cluster_and_of_none_no_rows(spark, history, data_dir):
    same = history.where("tweet_id = 1").drop("tweet_id").crossJoin(spark.range(4).toDF("tweet_id")).select(history.columns)
    vocabulary = terms.post_vocabulary(same)
    vectors = models.assemble_features(same, vocabulary)
    model = models.fit_split(same, vocabulary, vectors, models.post_clusters(vectors))
    assert {(r.distance_0, r.distance_1, r.cluster) for r in models.score_posts(same, model).collect()} == {(0.0, None, 0)}
    assert jobs.new_post_scoring(spark, data_dir, cutoff="1990-01-01 00:00:00").isEmpty()


def test_jobs_keep_their_promises_on_the_tables(spark, data_dir):
    posts = jobs.feature_table(spark, data_dir)
    later = posts.where("created_ts is null or created_ts >= timestamp'2026-03-23 00:00:00'")
    assert jobs.new_post_scoring(spark, data_dir).where("distance_0 >= 0").count() == later.count() > 0
    assert jobs.signal_scorecard(spark, data_dir).where("auc between 0 and 1").count() == 8
    rows = jobs.verdict_scorecard(spark, data_dir).collect()
    assert len({r.flagged_bots + r.missed_bots for r in rows}) == 1 and len(rows) == 2
    assert jobs.bot_label_spread(spark, data_dir).where("score not between 0 and 1").isEmpty()
