"""Grouped profiles of the post feature table.

Each profile is a single-level grouping that Spark runs as a partial and a
final aggregate, so a hot group (one busy hour, one content type) is combined
map-side before the shuffle.  Medians use the distributed exact quantile of
``murmuration.functions.stats``.  Label-based profiles take any 0/1 column as
``cluster`` (the reviewed label by default, or a k-means cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.features import ENGAGEMENT_LEVELS
from murmuration.functions.stats import exact_quantiles
from murmuration.sources.posts import CURRENT_POSTS_SQL, DATED_POSTS_SQL

MEDIAN = {"median": 0.5}


def _flagged_share(cluster: str = "label"):
    """Fraction of rows with a non-null cluster that are in cluster 1."""
    return F.avg(F.when(F.col(cluster).isNotNull(), (F.col(cluster) == 1).cast("double")))


def _dated(features: DataFrame) -> DataFrame:
    return features.where(F.col("created_ts").isNotNull())


def _long_medians(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Median per (key, feature) as a wide table ``key, <feature>_median``."""
    long = df.select(
        key,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
        ])).alias("kv"),
    ).select(key, "kv.feature", "kv.value")
    med = exact_quantiles(long, [key, "feature"], "value", MEDIAN)
    return med.groupBy(key).agg(*[
        F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"{f}_median") for f in features
    ])


def dataset_counts(features: DataFrame, cluster: str = "label") -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct(cluster).alias("n_labels"),
        F.count_distinct("content_type").alias("n_content_types"),
        F.count_distinct("engagement_level").alias("n_engagement_levels"),
    )


def hourly_profile(features: DataFrame, cluster: str = "label") -> DataFrame:
    """Per hour of day: counts, mean behaviour, total reposts, flagged share."""
    return _dated(features).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("entropy").alias("mean_entropy"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg("infiltration_ratio").alias("mean_infiltration"),
        F.avg("text_length").alias("mean_length"),
        F.avg("hashtag_count").alias("mean_hashtags"),
        F.avg("mention_count").alias("mean_mentions"),
        F.sum("retwc").alias("total_retwc"),
        _flagged_share(cluster).alias("flagged_share"),
    )


def hourly_volume(features: DataFrame) -> DataFrame:
    return _dated(features).groupBy("hour").agg(F.count(F.lit(1)).alias("tweet_count"))


def weekend_profile(features: DataFrame, cluster: str = "label") -> DataFrame:
    return _dated(features).groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("entropy").alias("mean_entropy"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg("infiltration_ratio").alias("mean_infiltration"),
        F.avg("retwc").alias("mean_retwc"),
        F.avg("text_length").alias("mean_length"),
        _flagged_share(cluster).alias("flagged_share"),
    )


def content_profile(features: DataFrame, cluster: str = "label") -> DataFrame:
    """Per content type: spread of infiltration and entropy, means, flagged share."""
    stats = features.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("infiltration_ratio").alias("infiltration_mean"),
        F.stddev_samp("infiltration_ratio").alias("infiltration_std"),
        F.avg("entropy").alias("entropy_mean"),
        F.stddev_samp("entropy").alias("entropy_std"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg("retwc").alias("mean_retwc"),
        F.avg("text_length").alias("mean_length"),
        _flagged_share(cluster).alias("flagged_share"),
    )
    med = _long_medians(features, "content_type", ["infiltration_ratio", "entropy"])
    return stats.join(med, "content_type", "left").select(
        "content_type", "n_posts", "infiltration_mean",
        F.col("infiltration_ratio_median").alias("infiltration_median"),
        "infiltration_std", "entropy_mean",
        F.col("entropy_median").alias("entropy_median"),
        "entropy_std", "mean_sentiment", "mean_retwc", "mean_length", "flagged_share",
    )


def minority_counts(features: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Posts and posts of cluster 1 per hour, weekend flag, content type and engagement level.

    Posts with a null value are left out of that grouping, undated ones also of the weekend flag.
    """
    weekend = F.when(F.col("created_ts").isNotNull(), F.col("is_weekend"))
    groupings = {"hour": F.col("hour"), "is_weekend": weekend, "content_type": F.col("content_type"), "engagement_level": F.col("engagement_level")}
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("grouping"), value.cast("string").alias("group_value")) for name, value in groupings.items())))
    counts = features.select(values.alias("g"), cluster).where("g.group_value is not null").groupBy("g.grouping", "g.group_value").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col(cluster) == 1).alias("minority_posts"))
    return counts.withColumn("minority_share", F.col("minority_posts") / F.col("n_posts"))


def hashtag_profile(features: DataFrame) -> DataFrame:
    means = features.groupBy("content_type").agg(F.avg("hashtag_count").alias("m"))
    med = _long_medians(features, "content_type", ["hashtag_count"])
    return means.join(med, "content_type", "left").select(
        "content_type",
        F.bround("m", 2).alias("mean_hashtags"),
        F.bround("hashtag_count_median", 2).alias("median_hashtags"),
    )


def engagement_levels(spark) -> DataFrame:
    """The four engagement levels with their rank."""
    return spark.createDataFrame(
        [(name, i) for i, name in enumerate(ENGAGEMENT_LEVELS)], "engagement_level string, level_rank int"
    )


def engagement_profile(features: DataFrame, cluster: str = "label") -> DataFrame:
    """Per engagement level (all four, even when empty)."""
    levelled = features.where(F.col("engagement_level").isNotNull())
    stats = levelled.groupBy("engagement_level").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("infiltration_ratio").alias("mean_infiltration"),
        F.avg("entropy").alias("mean_entropy"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg("text_length").alias("mean_length"),
        F.avg("hashtag_count").alias("mean_hashtags"),
        F.avg("mention_count").alias("mean_mentions"),
        _flagged_share(cluster).alias("flagged_share"),
    )
    med = _long_medians(levelled, "engagement_level", ["followers", "friends"])
    levels = F.broadcast(engagement_levels(features.sparkSession))
    return levels.join(stats, "engagement_level", "left").join(med, "engagement_level", "left").select(
        "engagement_level", "level_rank",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        "mean_infiltration", "mean_entropy", "mean_sentiment", "mean_length",
        "mean_hashtags", "mean_mentions",
        F.col("followers_median").alias("median_followers"),
        F.col("friends_median").alias("median_friends"),
        "flagged_share",
    )


def _grid(values: DataFrame, a: str, b: str) -> DataFrame:
    """All pairs of the distinct values of two low-cardinality columns."""
    sets = values.agg(F.collect_set(a).alias("_a"), F.collect_set(b).alias("_b"))
    return sets.select(F.explode("_a").alias(a), "_b").select(a, F.explode("_b").alias(b))


def content_engagement_counts(features: DataFrame) -> DataFrame:
    """Contingency counts of content type by engagement level, empty cells 0."""
    levelled = features.where(F.col("engagement_level").isNotNull())
    counts = levelled.groupBy("content_type", "engagement_level").agg(F.count(F.lit(1)).alias("n"))
    grid = _grid(counts, "content_type", "engagement_level")
    return grid.join(counts, ["content_type", "engagement_level"], "left").select(
        "content_type", "engagement_level", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def content_cluster_share(features: DataFrame, cluster: str = "label") -> DataFrame:
    """Percent of each content type's posts in each cluster; each type sums to 100."""
    labelled = features.where(F.col(cluster).isNotNull())
    counts = labelled.groupBy("content_type", F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = _grid(counts, "content_type", "cluster")
    per_type = Window.partitionBy("content_type")
    return (
        grid.join(counts, ["content_type", "cluster"], "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
        .select(
            "content_type", F.col("cluster").cast("int").alias("cluster"),
            (100.0 * F.col("n") / F.sum("n").over(per_type)).alias("pct"),
        )
    )


def cluster_sizes(features: DataFrame, cluster: str = "label") -> DataFrame:
    counts = features.where(F.col(cluster).isNotNull()).groupBy(
        F.col(cluster).cast("int").alias("cluster")
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    everything = Window.partitionBy()
    return counts.select(
        "cluster", "n_posts", (100.0 * F.col("n_posts") / F.sum("n_posts").over(everything)).alias("pct")
    )


CORE_FEATURES = ["entropy", "sentiment", "infiltration_ratio", "log_retwc"]


def cluster_means(features: DataFrame, cluster: str = "label") -> DataFrame:
    return features.where(F.col(cluster).isNotNull()).groupBy(
        F.col(cluster).cast("int").alias("cluster")
    ).agg(*[F.avg(c).alias(c) for c in CORE_FEATURES])


def scale_across_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Min-max scale each column across the (few) rows of ``df``; null when constant."""
    everything = Window.partitionBy()
    out = df
    for c in cols:
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        out = out.withColumn(c, F.when(hi != lo, (F.col(c) - lo) / (hi - lo)))
    return out


def cluster_signature(means: DataFrame) -> DataFrame:
    """Cluster means min-max scaled across clusters; null for a constant feature."""
    return scale_across_rows(means, CORE_FEATURES).select("cluster", *CORE_FEATURES)


def cluster_engagement(features: DataFrame, cluster: str = "label") -> DataFrame:
    return features.where(F.col(cluster).isNotNull()).groupBy(
        F.col(cluster).cast("int").alias("cluster")
    ).agg(
        F.avg("retwc").alias("mean_retwc"),
        F.avg("followers").alias("mean_followers"),
        F.avg("friends").alias("mean_friends"),
    )


def content_signature(features: DataFrame) -> DataFrame:
    """Per content type means, min-max scaled across types; 0 for a constant feature."""
    cols = ["infiltration_ratio", "entropy", "sentiment", "retwc"]
    means = features.groupBy("content_type").agg(*[F.avg(c).alias(c) for c in cols])
    everything = Window.partitionBy()
    out = means
    for c in cols:
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        out = out.withColumn(
            c, F.when(F.col(c).isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise(
                (F.col(c) - lo) / (hi - lo)
            ).cast("double"),
        )
    return out.select("content_type", *cols)


# Reference SQL (DuckDB) stating what hourly_volume and cluster_sizes return
# over the input tables; tests compare.
HOURLY_VOLUME_SQL = f"""
SELECT CAST(hour(created_ts) AS INTEGER) AS hour, count(*) AS tweet_count
FROM ({DATED_POSTS_SQL})
WHERE created_ts IS NOT NULL
GROUP BY 1
"""

CLUSTER_SIZES_SQL = f"""
WITH labelled AS (
  SELECT CAST(a.is_bot AS INTEGER) AS cluster
  FROM ({CURRENT_POSTS_SQL}) AS p JOIN accounts AS a ON a.user_id = p.user_id
  WHERE a.is_bot IS NOT NULL
)
SELECT cluster, count(*) AS n_posts, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM labelled
GROUP BY cluster
"""
