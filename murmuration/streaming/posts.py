"""Streaming jobs over raw post fetches.

Raw fetches arrive in any order and split, with refetches and days-late rows.
Each micro-batch appends its newest row per post to a plain Parquet table, and the
current posts are the newest rows of that table, chosen as ``latest_posts`` does.
So a replayed batch changes nothing, a late row still counts, and a post counts once
however often it is fetched.  Posts per minute and hourly windows are counted from
the current posts.  ``compact`` keeps the table small over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.functions.features import parse_created
from murmuration.operators.graph import label_group
from murmuration.plans.store import path_exists
from murmuration.sources.posts import POST_COLUMNS, newest_version

POSTS_SCHEMA = (
    "tweet_id bigint, user_id bigint, created string, text string, retwc bigint, hashtag string, "
    "followers bigint, friends bigint, fetched_at timestamp"
)


def pick_current(rows: DataFrame) -> DataFrame:
    """One row per tweet_id: latest fetch, then larger repost count (null lowest)."""
    payload = F.struct(*[F.col(c) for c in POST_COLUMNS if c != "tweet_id"])
    best = rows.groupBy("tweet_id").agg(newest_version(payload).alias("p"))
    return best.select("tweet_id", *[F.col(f"p.{c}").alias(c) for c in POST_COLUMNS if c != "tweet_id"])


def normalise(raw: DataFrame) -> DataFrame:
    """Raw fetch rows in the current-posts shape (the string None in hashtag is null)."""
    return raw.select(*POST_COLUMNS).withColumn(
        "hashtag", F.when(F.col("hashtag") != "None", F.col("hashtag"))
    )


def append_posts(batch: DataFrame, root: str) -> None:
    """Add the newest row of each post in ``batch`` to the table at ``root``."""
    pick_current(normalise(batch)).write.mode("append").parquet(root)


def start_post_stream(raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``root`` current; ``checkpoint`` makes it restartable."""
    writer = raw_stream.writeStream.foreachBatch(lambda batch, _: append_posts(batch, root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of every post that has arrived."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], POSTS_SCHEMA)
    return pick_current(spark.read.schema(POSTS_SCHEMA).parquet(root))


def compact(spark: SparkSession, root: str, target: str) -> None:
    """Write the current posts of ``root`` to a new table, from which a stream can go on."""
    current_posts(spark, root).write.parquet(target)


def minute_counts(posts: DataFrame) -> DataFrame:
    """Posts per clock minute; undated posts are left out."""
    minute = F.date_trunc("minute", parse_created(F.col("created"))).alias("minute_ts")
    return posts.select(minute).where("minute_ts is not null").groupBy("minute_ts").agg(F.count("*").alias("n_posts"))


def campaign_windows(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Hourly posts and distinct authors by the authors' reviewed label; undated posts are left out."""
    labels = accounts.select("user_id", "is_bot")
    rows = posts.join(labels, "user_id", "left").select(
        F.date_trunc("hour", parse_created(F.col("created"))).alias("window_start"),
        label_group(F.col("is_bot")).alias("grp"), "user_id",
    ).where(F.col("window_start").isNotNull())
    return rows.groupBy("window_start", "grp").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"), F.count_distinct("user_id").cast("long").alias("n_authors"))
