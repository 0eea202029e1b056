"""Distributions of post features: summaries, histograms, densities, box plots,
timelines and the posting schedule.

Values are unpivoted into ``(feature, value)`` rows so one aggregate serves all
features.  Quantiles are exact and distributed (``exact_quantiles``) unless a
function says otherwise; per-feature parameters (bounds, bandwidths) are a few
rows and are broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.stats import approx_quantiles, exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot(df: DataFrame, features: dict[str, object], keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``(keys..., feature, value)`` for the named value expressions."""
    pairs = [
        F.struct(F.lit(name).alias("feature"), (F.col(e) if isinstance(e, str) else e).cast("double").alias("value"))
        for name, e in features.items()
    ]
    return df.select(*keys, F.explode(F.array(*pairs)).alias("kv")).select(*keys, "kv.feature", "kv.value")


def feature_names(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, _ord int")


def describe_features(features: DataFrame, names=("entropy", "sentiment", "infiltration_ratio")) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per feature."""
    long = unpivot(features, {n: n for n in names})
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, ["feature"], "value", QUARTILES).drop("n")
    base = F.broadcast(feature_names(features.sparkSession, list(names)))
    return (
        base.join(basic, "feature", "left").join(quart, "feature", "left")
        .select(
            "feature", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )


def quantile_cap(features: DataFrame, q: float = 0.95) -> DataFrame:
    """One row: the q-quantile of infiltration ratio, reposts and reposts per follower."""
    names = {"infiltration_ratio": "infiltration_ratio", "retwc": "retwc",
             "retweet_per_follower": "retweet_per_follower"}
    qs = exact_quantiles(unpivot(features, names), ["feature"], "value", {"p": q})
    one = qs.agg(*[F.max(F.when(F.col("feature") == n, F.col("p"))).alias(f"p95_{n}") for n in names])
    return one


def histogram_features(features: DataFrame) -> DataFrame:
    """The four value sets behind the histograms (infiltration cut below 10)."""
    return unpivot(features, {
        "entropy": "entropy",
        "sentiment": "sentiment",
        "log_retwc": "log_retwc",
        "infiltration_ratio": F.when(F.col("infiltration_ratio") < 10, F.col("infiltration_ratio")),
    }).where(F.col("value").isNotNull())


def feature_histogram(features: DataFrame) -> DataFrame:
    """Equal-width histograms with an automatic bin width; empty bins kept.

    width = min(max(fd, sqrt_rule / 2), sturges); bins = ceil(range / width).
    Bin parameters are one row per feature and broadcast; counts are a
    grouped aggregate, and the full bin grid is generated per feature.
    """
    long = histogram_features(features)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    quart = exact_quantiles(long, ["feature"], "value", {"q1": 0.25, "q3": 0.75}).drop("n")
    p = stats.join(quart, "feature")
    r = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    fd = 2.0 * (F.col("q3") - F.col("q1")) / F.pow(n, 1.0 / 3.0)
    sq = r / F.sqrt(n)
    st = r / (F.log2(n) + 1.0)
    width = F.least(F.greatest(fd, sq / 2.0), st)
    p = p.withColumn(
        "bins",
        F.when(r > 0, F.greatest(F.lit(1), F.ceil(r / width).cast("int"))).otherwise(F.lit(1)),
    ).withColumn("r", r)
    params = F.broadcast(p.select("feature", "lo", "hi", "r", "bins"))

    raw_idx = F.floor((F.col("value") - F.col("lo")) * F.col("bins") / F.col("r")).cast("int")
    idx = F.least(F.greatest(raw_idx, F.lit(0)), F.col("bins") - 1)

    def edge(i):
        return F.col("lo") + i * F.col("r") / F.col("bins")

    idx = (
        F.when(F.col("r") == 0, F.lit(0))
        .when(F.col("value") < edge(idx), F.greatest(idx - 1, F.lit(0)))
        .when((idx < F.col("bins") - 1) & (F.col("value") >= edge(idx + 1)), idx + 1)
        .otherwise(idx)
    )
    counts = long.join(params, "feature").groupBy("feature", idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = params.select(
        "feature", "lo", "r", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    ).select(
        "feature", "bin",
        F.when(F.col("r") == 0, F.col("lo") - 0.5).otherwise(edge(F.col("bin"))).alias("lo"),
        F.when(F.col("r") == 0, F.col("lo") + 0.5).otherwise(
            edge(F.col("bin") + 1)).alias("hi"),
    )
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


GRID_POINTS = 200


def density_curve(features: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of each histogram feature on an evenly spaced grid.

    Bandwidth is Scott's rule, s * n^(-1/5).  Values are first reduced to
    (value, count) pairs; each task then adds the kernel contributions of its
    pairs to all grid points with NumPy and emits one partial sum per grid
    point, which a grouped sum combines.
    """
    long = histogram_features(features)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    params = {
        r["feature"]: (int(r["n"]), float(r["s"]), float(r["lo"]), float(r["hi"]))
        for r in stats.collect()
    }
    spark = features.sparkSession
    if not params:
        return spark.createDataFrame([], "feature string, j int, x double, density double")
    grids = {
        f: (np.linspace(lo, hi, points) if points > 1 else np.array([lo]), s * n ** (-0.2))
        for f, (n, s, lo, hi) in params.items()
    }
    weighted = long.where(F.col("feature").isin(list(params))).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("c")
    )

    def partial_sums(batches):
        acc = {f: np.zeros(points) for f in grids}
        for pdf in batches:
            for f, part in pdf.groupby("feature"):
                xs, h = grids[f]
                v = part["value"].to_numpy()
                c = part["c"].to_numpy().astype(float)
                for start in range(0, len(v), 2048):
                    z = (xs[None, :] - v[start:start + 2048, None]) / h
                    acc[f] += (c[start:start + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        rows = [(f, j, float(a[j])) for f, a in acc.items() for j in range(points)]
        yield pd.DataFrame(rows, columns=["feature", "j", "k"])

    sums = weighted.mapInPandas(partial_sums, "feature string, j int, k double").groupBy(
        "feature", "j").agg(F.sum("k").alias("k"))
    norm = spark.createDataFrame(
        [(f, j, float(grids[f][0][j]), 1.0 / (params[f][0] * grids[f][1] * math.sqrt(2 * math.pi)))
         for f in grids for j in range(points)],
        "feature string, j int, x double, scale double",
    )
    return F.broadcast(norm).join(sums, ["feature", "j"]).select(
        "feature", "j", "x", (F.col("k") * F.col("scale")).alias("density")
    )


BOX_CONTENT_FEATURES = ["infiltration_ratio", "entropy", "sentiment", "text_length", "retwc"]


def box_stats(features: DataFrame, cluster: str = "label") -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier counts.

    Key features by content type, and reposts per follower by cluster label.
    """
    by_type = unpivot(features, {f: f for f in BOX_CONTENT_FEATURES}, ("content_type",)).select(
        F.lit("content_type").alias("group_by"), F.col("content_type").alias("group_value"), "feature", "value"
    )
    by_label = features.where(F.col(cluster).isNotNull()).select(
        F.lit("label").alias("group_by"), F.col(cluster).cast("int").cast("string").alias("group_value"),
        F.lit("retweet_per_follower").alias("feature"), F.col("retweet_per_follower").cast("double").alias("value"),
    )
    long = by_type.unionByName(by_label).where(F.col("value").isNotNull())
    keys = ["group_by", "group_value", "feature"]
    q = exact_quantiles(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    limits = q.select(*keys, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("lo_lim"), (F.col("q3") + 1.5 * iqr).alias("hi_lim"))
    tails = long.join(F.broadcast(limits.select(*keys, "lo_lim", "hi_lim")), keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("lo_lim"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("hi_lim"), F.col("value"))).alias("whisker_hi"),
        F.count_if((F.col("value") < F.col("lo_lim")) | (F.col("value") > F.col("hi_lim"))).alias("n_outliers"),
    )
    return limits.join(tails, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def approx_feature_quantiles(features: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Quartiles and 95th percentile within ``rank_error * n`` ranks, in one sketch pass."""
    names = ["entropy", "sentiment", "infiltration_ratio", "log_retwc"]
    long = unpivot(features, {n: n for n in names})
    qs = approx_quantiles(long, ["feature"], "value",
                          {"q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}, rank_error)
    base = F.broadcast(feature_names(features.sparkSession, names))
    return base.join(qs, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "q25", "q50", "q75", "p95"
    )


def infiltration_entropy_points(features: DataFrame, limit: float = 20.0, cluster: str = "label") -> DataFrame:
    return features.where((F.col("infiltration_ratio") < limit) & F.col("entropy").isNotNull()).select(
        "tweet_id", "infiltration_ratio", "entropy", F.col(cluster).cast("int").alias("label")
    )


# --- timeline ------------------------------------------------------------------


def posts_per_minute(features: DataFrame) -> DataFrame:
    """Posts per clock minute; minutes without posts are absent."""
    return features.where(F.col("minute_ts").isNotNull()).groupBy("minute_ts").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def activity_summary(per_minute: DataFrame) -> DataFrame:
    return per_minute.agg(
        F.count(F.lit(1)).alias("active_minutes"),
        F.avg("n_posts").alias("mean_per_minute"),
        F.max("n_posts").cast("long").alias("peak_per_minute"),
    )


def timer_minutes(grid: DataFrame) -> DataFrame:
    """Per minute of the hour, how far its posts stand out, from (hour, minute, n) counts.

    ``lift`` is its share of all posts against an even spread; ``hours_above`` counts the
    hours in which it beats the hour's average.  A timer that runs for long shows in
    both, a single burst only in the first.  An empty grid gives no rows.
    """
    hours = grid.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    minutes = grid.join(hours, "hour").groupBy("minute").agg(
        F.sum("n").alias("n"), F.count_if(60 * F.col("n") > F.col("in_hour")).alias("above"))
    total = hours.agg(F.sum("in_hour").alias("total")).where("total is not null")
    every = total.select("total", F.explode(F.sequence(F.lit(0), F.lit(59))).alias("minute"))
    n = F.coalesce("n", F.lit(0))
    return every.join(minutes, "minute", "left").select(
        "minute", n.alias("n_posts"), F.when(F.col("total") > 0, 60.0 * n / F.col("total")).alias("lift"),
        F.coalesce("above", F.lit(0)).cast("int").alias("hours_above"))


def schedule_grid(features: DataFrame) -> DataFrame:
    """Posts with text by hour and minute of hour, over observed hours x observed minutes."""
    dated = features.where(F.col("created_ts").isNotNull())
    counts = dated.groupBy("hour", "minute").agg(F.count_if(F.col("has_text")).alias("n"))
    sets = counts.agg(F.collect_set("hour").alias("_h"), F.collect_set("minute").alias("_m"))
    grid = sets.select(F.explode("_h").alias("hour"), "_m").select("hour", F.explode("_m").alias("minute"))
    return grid.join(counts, ["hour", "minute"], "left").select(
        "hour", "minute", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
