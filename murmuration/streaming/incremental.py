"""Incremental maintenance of the post feature table.

Each run reads only raw rows fetched after the last finished run's high-water mark.
It appends them to the table of arrived posts, computes features for just the posts
that had new rows, and appends these with the run's mark.  A post's current features
are those of the newest run.  The mark itself is recorded last, so a run that stopped
midway is simply run again, and what it had written already does no harm.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.plans.features import post_features
from murmuration.plans.store import path_exists
from murmuration.streaming.posts import append_posts, current_posts


def high_water_mark(spark: SparkSession, root: str) -> int | None:
    """Fetch time, in microseconds since 1970, up to which runs have finished."""
    marks = f"{root}/marks"
    return spark.read.parquet(marks).agg(F.max("mark")).first()[0] if path_exists(spark, f"{marks}/_SUCCESS") else None


def run_increment(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, accounts: DataFrame, root: str, upto: datetime) -> None:
    """Bring the feature table at ``root`` up to the raw rows fetched until ``upto``."""
    fetched, last = F.unix_micros("fetched_at"), high_water_mark(spark, root)
    limit = spark.range(1).select(F.unix_micros(F.lit(upto).cast("timestamp"))).first()[0]
    new = raw.where(fetched <= limit)
    if last is not None:
        new = new.where(fetched > last)
    append_posts(new, f"{root}/posts")
    touched = current_posts(spark, f"{root}/posts").join(new.select("tweet_id").distinct(), "tweet_id", "left_semi")
    post_features(touched, lexicon, accounts).withColumn("_run", F.lit(limit)).write.mode("append").parquet(f"{root}/features")
    spark.range(1).select(F.lit(limit).alias("mark")).write.mode("append").parquet(f"{root}/marks")


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The current feature row of every post."""
    rows = spark.read.parquet(f"{root}/features")
    columns = [c for c in rows.columns if c not in ("tweet_id", "_run")]
    newest = rows.groupBy("tweet_id").agg(F.max_by(F.struct(*columns), "_run").alias("row"))
    return newest.select("tweet_id", "row.*")
