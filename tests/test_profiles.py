"""Grouped profiles, distributions and timelines against pandas, on a small made-up feature table."""

import math

import numpy as np
import pandas as pd
import pytest

from murmuration.functions.features import ENGAGEMENT_LEVELS
from murmuration.operators import correlations, distributions, profiles

TYPES = ["Simple Text", "Has Links", "Excited"]


@pytest.fixture(scope="module")
def posts():
    rng = np.random.default_rng(4)
    n = 400
    ts = pd.Timestamp("2026-03-02") + pd.to_timedelta(rng.integers(0, 14 * 24 * 60, n) // 7 * 7, unit="min")
    table = pd.DataFrame({
        "tweet_id": np.arange(n), "created_ts": ts.where(rng.random(n) > 0.05),
        "content_type": rng.choice(TYPES, n), "engagement_level": rng.choice([*ENGAGEMENT_LEVELS[:3], None], n),
        "entropy": rng.normal(3, 1, n), "sentiment": rng.uniform(-1, 1, n), "infiltration_ratio": rng.lognormal(1, 1, n),
        "log_retwc": np.log1p(rng.integers(0, 50, n)), "retwc": rng.integers(0, 50, n), "retweet_per_follower": rng.random(n),
        "text_length": rng.integers(0, 140, n), "hashtag_count": rng.integers(0, 4, n), "mention_count": rng.integers(0, 3, n),
        "followers": rng.integers(0, 900, n), "friends": rng.integers(0, 900, n), "label": rng.choice([0.0, 1.0, np.nan], n, p=[0.5, 0.2, 0.3]),
    })
    for name in ("infiltration_ratio", "retweet_per_follower"):
        table.loc[rng.random(n) < 0.1, name] = np.nan
    dated = table.created_ts.notna()
    table["hour"] = table.created_ts.dt.hour.where(dated)
    table["minute"] = table.created_ts.dt.minute.where(dated)
    table["minute_ts"] = table.created_ts
    table["is_weekend"] = (table.created_ts.dt.dayofweek >= 5).astype(int)
    table["has_text"] = rng.random(n) > 0.1
    return table


@pytest.fixture(scope="module")
def features(spark, posts):
    kinds = {"tweet_id": "long", "created_ts": "timestamp", "minute_ts": "timestamp", "content_type": "string", "engagement_level": "string",
             "has_text": "boolean", "label": "int", "hour": "int", "minute": "int", "is_weekend": "int", "retwc": "long", "followers": "long",
             "friends": "long", "text_length": "int", "hashtag_count": "int", "mention_count": "int"}
    rows = [tuple(None if x is None or x is pd.NaT or (isinstance(x, float) and math.isnan(x)) else
                  int(x) if kinds.get(c) in ("int", "long") else x.to_pydatetime() if isinstance(x, pd.Timestamp) else
                  bool(x) if c == "has_text" else x for c, x in zip(posts.columns, row)) for row in posts.itertuples(index=False)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in posts.columns)).repartition(3).cache()


def compare(found, expected: pd.DataFrame, keys: list[str]) -> None:
    """Equal rows by ``keys``, and equal columns of ``expected`` up to rounding."""
    found = found.toPandas().sort_values(keys).reset_index(drop=True)
    expected = expected.reset_index().sort_values(keys).reset_index(drop=True)
    assert len(found) == len(expected)
    for name in expected.columns.drop("index", errors="ignore"):
        if expected[name].dtype.kind in "if":
            np.testing.assert_allclose(found[name].astype(float), expected[name].astype(float), rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert found[name].tolist() == expected[name].tolist()


def test_hour_and_weekend_profiles(features, posts):
    dated = posts[posts.created_ts.notna()]
    for profile, key in ((profiles.hourly_profile, "hour"), (profiles.weekend_profile, "is_weekend")):
        means = {"mean_entropy": "entropy", "mean_sentiment": "sentiment", "mean_infiltration": "infiltration_ratio", "mean_length": "text_length",
                 "flagged_share": "label"}
        expected = dated.groupby(key).agg(n_posts=("tweet_id", "size"), **{name: (column, "mean") for name, column in means.items()})
        if key == "hour":
            expected["total_retwc"] = dated.groupby(key).retwc.sum()
        compare(profile(features), expected, [key])
    compare(profiles.hourly_volume(features), dated.groupby("hour").agg(tweet_count=("tweet_id", "size")), ["hour"])


def test_content_profiles(features, posts):
    by_type = posts.groupby("content_type")
    compare(profiles.content_profile(features), by_type.agg(
        n_posts=("tweet_id", "size"), infiltration_mean=("infiltration_ratio", "mean"), infiltration_median=("infiltration_ratio", "median"),
        infiltration_std=("infiltration_ratio", "std"), entropy_median=("entropy", "median"), mean_retwc=("retwc", "mean"),
        flagged_share=("label", "mean")), ["content_type"])
    compare(profiles.hashtag_profile(features), by_type.hashtag_count.agg(mean_hashtags="mean", median_hashtags="median").round(2), ["content_type"])
    means = by_type[["infiltration_ratio", "entropy", "sentiment", "retwc"]].mean()
    compare(profiles.content_signature(features), (means - means.min()) / (means.max() - means.min()), ["content_type"])


def test_engagement_profile_has_all_levels(features, posts):
    expected = posts.groupby("engagement_level").agg(
        n_posts=("tweet_id", "size"), mean_entropy=("entropy", "mean"), median_followers=("followers", "median"), median_friends=("friends", "median"),
    ).reindex(ENGAGEMENT_LEVELS)
    expected["n_posts"] = expected.n_posts.fillna(0)
    expected["level_rank"] = range(4)
    compare(profiles.engagement_profile(features), expected.rename_axis("engagement_level"), ["engagement_level"])


def test_counts_and_shares(features, posts):
    cells = pd.crosstab(posts.content_type, posts.engagement_level).stack().rename("n").to_frame()
    compare(profiles.content_engagement_counts(features), cells, ["content_type", "engagement_level"])
    labelled = posts[posts.label.notna()].assign(cluster=lambda t: t.label.astype(int))
    shares = (100 * pd.crosstab(labelled.content_type, labelled.cluster, normalize="index")).stack().rename("pct").to_frame()
    compare(profiles.content_cluster_share(features), shares, ["content_type", "cluster"])
    sizes = labelled.groupby("cluster").agg(n_posts=("tweet_id", "size"))
    compare(profiles.cluster_sizes(features), sizes.assign(pct=100 * sizes.n_posts / len(labelled)), ["cluster"])
    means = labelled.groupby("cluster")[profiles.CORE_FEATURES].mean()
    compare(profiles.cluster_means(features), means, ["cluster"])
    compare(profiles.cluster_signature(profiles.cluster_means(features)), (means - means.min()) / (means.max() - means.min()), ["cluster"])
    compare(profiles.cluster_engagement(features), labelled.groupby("cluster").agg(
        mean_retwc=("retwc", "mean"), mean_followers=("followers", "mean"), mean_friends=("friends", "mean")), ["cluster"])
    one = profiles.dataset_counts(features).first()
    assert tuple(one) == (400, 2, 3, 3)


def test_minority_counts(features, posts):
    found = {(r.grouping, r.group_value): (r.n_posts, r.minority_posts) for r in profiles.minority_counts(features, "label").collect()}
    dated = posts[posts.created_ts.notna()]
    expected = {(name, str(int(value) if name in ("hour", "is_weekend") else value)): (len(part), int((part.label == 1).sum()))
                for name, table in (("hour", dated), ("is_weekend", dated), ("content_type", posts), ("engagement_level", posts))
                for value, part in table.groupby(name)}
    assert found == expected


def test_summaries(features, posts):
    names = ["entropy", "sentiment", "infiltration_ratio"]
    expected = posts[names].describe().T.rename(columns={"25%": "q25", "50%": "q50", "75%": "q75"}).rename_axis("feature")
    compare(distributions.describe_features(features), expected, ["feature"])
    cap = distributions.quantile_cap(features).first()
    for name in ("infiltration_ratio", "retwc", "retweet_per_follower"):
        assert cap[f"p95_{name}"] == pytest.approx(posts[name].quantile(0.95))


def shown(posts, name):
    values = posts[name].dropna()
    return (values[values < 10] if name == "infiltration_ratio" else values).to_numpy()


def test_histograms_and_densities(features, posts):
    bins = distributions.feature_histogram(features).toPandas().sort_values("bin")
    curves = distributions.density_curve(features).toPandas().sort_values("j")
    for name in ("entropy", "sentiment", "log_retwc", "infiltration_ratio"):
        values = shown(posts, name)
        n, span = len(values), np.ptp(values)
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
        width = min(max(2 * iqr / n ** (1 / 3), span / n**0.5 / 2), span / (np.log2(n) + 1))
        counts, edges = np.histogram(values, bins=math.ceil(span / width))
        part = bins[bins.feature == name]
        assert part.n.tolist() == counts.tolist()
        np.testing.assert_allclose(part.lo, edges[:-1])
        np.testing.assert_allclose(part.hi, edges[1:])
        h, x = values.std(ddof=1) * n**-0.2, np.linspace(values.min(), values.max(), 200)
        density = np.exp(-(((x[:, None] - values) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        part = curves[curves.feature == name]
        np.testing.assert_allclose(part.x, x)
        np.testing.assert_allclose(part.density, density, rtol=1e-6)


def test_timeline(features, posts):
    dated = posts[posts.created_ts.notna()]
    per_minute = dated.groupby("minute_ts").size()
    found = distributions.posts_per_minute(features)
    assert {r.minute_ts: r.n_posts for r in found.collect()} == {k.to_pydatetime(): v for k, v in per_minute.items()}
    assert tuple(distributions.activity_summary(found).first()) == (len(per_minute), pytest.approx(per_minute.mean()), per_minute.max())
    grid = dated.groupby(["hour", "minute"]).has_text.sum().unstack(fill_value=0).stack().rename("n").to_frame()
    compare(distributions.schedule_grid(features), grid, ["hour", "minute"])


def test_timer_minutes_tell_timers_from_bursts(spark):
    grid = spark.createDataFrame([(10, 0, 3), (10, 7, 1), (11, 0, 1), (11, 7, 0)], "hour int, minute int, n long")
    found = {r.minute: tuple(r)[1:] for r in distributions.timer_minutes(grid).collect()}
    assert len(found) == 60 and found[0] == (4, 48.0, 2) and found[7] == (1, 12.0, 1) and found[8] == (0, 0.0, 0)
    assert distributions.timer_minutes(grid.where("false")).count() == 0
    assert distributions.timer_minutes(grid.withColumn("n", grid.n * 0)).first().lift is None


def test_strong_correlations_keep_ordered_pairs(spark):
    names = ["x", "y", "z"]
    values = {("x", "y"): (0.4, -0.7004), ("x", "z"): (0.5, 0.1), ("y", "z"): (0.9, None)}
    def matrix(i):
        return spark.createDataFrame([(*pair, r[i]) for p, r in values.items() for pair in (p, p[::-1])] + [(n, n, 1.0) for n in names], "a string, b string, r double")
    found = [tuple(r) for r in correlations.strong_correlations(matrix(0), matrix(1), names=names).orderBy("a").collect()]
    assert found == [("x", "y", 0, 1, 0.4, -0.7), ("y", "z", 1, 2, 0.9, None)]
