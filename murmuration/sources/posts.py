"""Current posts from raw fetches, and checks on the raw fetch table.

A post may be fetched many times as its repost and follower counts grow, and
some rows repeat exactly.  ``latest_posts`` keeps, per ``tweet_id``, the most
recently fetched row; every other post analysis reads its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.features import parse_created

POST_COLUMNS = [
    "tweet_id", "user_id", "created", "text", "retwc", "hashtag", "followers", "friends", "fetched_at",
]


def fetch_order(fetched_at="fetched_at", retwc="retwc"):
    """Ordering key of competing versions: later fetch, then larger count (null lowest)."""
    r = F.col(retwc)
    return F.struct(F.col(fetched_at).alias("f"), r.isNotNull().alias("has_r"), r.alias("r"))


def newest_version(payload):
    """Aggregate picking the payload of the current version of a key.

    Versions are ordered by ``fetch_order``; versions tied on it (conflicting
    rows fetched at the same instant) are ordered by the payload itself, so the
    batch, streaming and incremental paths all choose the same row.
    """
    return F.max(F.struct(fetch_order().alias("o"), payload.alias("p")))["p"]


def latest_posts(raw: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: the version with the greatest ``fetched_at``.

    Ties on ``fetched_at`` go to the greater repost count.  The string ``None``
    in ``hashtag`` becomes null; ``n_fetches`` counts every row of the post,
    exact repeats included.  One shuffle on ``tweet_id`` with map-side partial
    aggregation; groups are small (a post's refetches).
    """
    payload = F.struct(*[F.col(c) for c in POST_COLUMNS if c != "tweet_id"])
    best = raw.groupBy("tweet_id").agg(
        newest_version(payload).alias("p"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return best.select(
        "tweet_id",
        *[F.col(f"p.{c}").alias(c) for c in POST_COLUMNS if c not in ("tweet_id", "hashtag", "fetched_at")],
        F.when(F.col("p.hashtag") != "None", F.col("p.hashtag")).alias("hashtag"),
        *[F.col(f"p.{c}").alias(c) for c in ("fetched_at",)],
        "n_fetches",
    ).select(*POST_COLUMNS, "n_fetches")


def fetch_quality_report(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """One-row validation summary of the raw fetch table.

    ``raw`` is the fetch table and ``posts`` its ``latest_posts``.  Every count is
    an aggregate with partial aggregation; the only shuffles are by ``tweet_id``
    and by full row (for exact repeats).
    """
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_post = raw.groupBy("tweet_id").agg(
        F.count_distinct("fetched_at").alias("n_fetch_times"),
        F.min("fetched_at").alias("first_fetch"),
        # created of the earliest-fetched version decides lateness
        F.min_by("created", fetch_order()).alias("first_created"),
    )
    first_ts = parse_created(F.col("first_created"))
    post_stats = per_post.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("n_fetch_times") >= 2).alias("refetched_posts"),
        F.count_if(
            F.unix_micros("first_fetch") - F.unix_micros(first_ts) > 86_400_000_000
        ).alias("late_posts"),
    )
    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    current = posts.agg(
        F.count_if(parse_created(F.col("created")).isNull()).alias("bad_created"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(
            F.col("retwc").isNull() | (F.col("retwc") < 0)
            | F.col("followers").isNull() | F.col("friends").isNull()
        ).alias("bad_counts"),
    )
    return (
        raw_stats.crossJoin(post_stats).crossJoin(distinct_rows).crossJoin(current)
        .select(
            "raw_rows", "posts",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "refetched_posts", "late_posts", "bad_created", "null_text", "bad_counts",
        )
    )


# Checks of quarantine_posts, in order; the first that fails names the reason.
QUARANTINE_CHECKS = ["bad_created", "null_text", "bad_retwc", "bad_followers", "bad_friends"]


def quarantine_reason():
    return (
        F.when(parse_created(F.col("created")).isNull(), F.lit("bad_created"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("retwc").isNull() | (F.col("retwc") < 0), F.lit("bad_retwc"))
        .when(F.col("followers").isNull(), F.lit("bad_followers"))
        .when(F.col("friends").isNull(), F.lit("bad_friends"))
    )


def split_quarantine(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean posts unchanged, quarantined posts with the first failing check)."""
    tagged = posts.withColumn("_reason", quarantine_reason())
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "tweet_id", "user_id", F.col("_reason").alias("reason")
    )
    return clean, bad


# Reference SQL (DuckDB) for the current posts' fixed fields and their parsed
# post time; the SQL of other queries builds on these two steps.
CURRENT_POSTS_SQL = """
SELECT tweet_id, user_id, created
FROM (
  SELECT tweet_id, user_id, created,
         row_number() OVER (
           PARTITION BY tweet_id
           ORDER BY fetched_at DESC, retwc DESC NULLS LAST, user_id DESC NULLS LAST, created DESC NULLS LAST,
                    text DESC NULLS LAST, hashtag DESC NULLS LAST, followers DESC NULLS LAST,
                    friends DESC NULLS LAST) AS pick
  FROM tweets_raw
)
WHERE pick = 1
"""

DATED_POSTS_SQL = f"""
SELECT tweet_id, user_id,
       CASE WHEN regexp_full_match(created, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts
FROM ({CURRENT_POSTS_SQL})
"""
