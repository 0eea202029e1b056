"""The per-post feature table every post analysis reads.

One pass over the current posts derives cleaned text, entropy, sentiment, the
structural counts, content type, engagement level, reach ratios and time parts;
the only shuffles are the ``tweet_id`` reduction of ``latest_posts`` and the
label join on ``user_id`` (a hot author is split by adaptive skew handling, and
the profile table is broadcast only when the planner sees it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import features as feat
from murmuration.functions import text as tx
from murmuration.functions.sentiment import with_sentiment

# Columns of the published feature table, in order.
FEATURE_COLUMNS = [
    "tweet_id", "user_id", "cleaned_text", "entropy", "sentiment", "text_length", "word_count",
    "hashtag_count", "mention_count", "url_count", "question_count", "exclamation_count",
    "content_type", "engagement_level", "infiltration_ratio", "log_retwc",
    "follower_friend_ratio", "retweet_per_follower", "created_ts", "hour", "day_of_week",
    "is_weekend", "label",
]

# Extra columns kept in the stored table for analyses that need raw counts or
# finer time parts; ``retwc`` there is already null when unknown (negative).
EXTRA_COLUMNS = ["retwc", "followers", "friends", "minute_ts", "minute", "has_text", "fetched_at"]

TEXT_COUNT_COLUMNS = [
    "text_length", "word_count", "hashtag_count", "mention_count", "url_count",
    "question_count", "exclamation_count",
]


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("cleaned_text", tx.clean_text("text"))


def with_text_counts(df: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    return df.withColumns({
        "text_length": tx.text_length(text_col),
        "word_count": tx.word_count(text_col),
        "hashtag_count": tx.hashtag_count(text_col),
        "mention_count": tx.mention_count(text_col),
        "url_count": tx.url_count(text_col),
        "question_count": tx.question_count(text_col),
        "exclamation_count": tx.exclamation_count(text_col),
    })


def with_ratio_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "infiltration_ratio": feat.infiltration_ratio("friends", "followers"),
        "log_retwc": feat.log_retwc("retwc"),
        "follower_friend_ratio": feat.follower_friend_ratio("followers", "friends"),
        "retweet_per_follower": feat.retweet_per_follower("retwc", "followers"),
    })


def with_time_parts(df: DataFrame, created_col: str = "created") -> DataFrame:
    df = df.withColumn("created_ts", feat.parse_created(created_col))
    return df.withColumns(feat.time_parts("created_ts"))


def with_labels(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the author's reviewed label as 1/0, null when unreviewed or missing."""
    labels = accounts.select("user_id", F.col("is_bot").cast("int").alias("label"))
    return df.join(labels, "user_id", "left")


def post_measures(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """All features that current posts have by themselves: the feature table without ``label``."""
    df = with_cleaned_text(posts)
    df = tx.with_word_entropy(df, "cleaned_text")
    df = with_sentiment(df, "cleaned_text", lexicon)
    df = with_text_counts(df)
    df = df.withColumn(
        "content_type",
        feat.content_type("url_count", "hashtag_count", "mention_count", "exclamation_count"),
    )
    df = df.withColumn("engagement_level", feat.engagement_level("retwc"))
    df = with_ratio_features(df)
    df = with_time_parts(df)
    df = df.withColumns({
        "retwc": feat.valid_retwc("retwc"),
        "has_text": F.col("text").isNotNull(),
    })
    return df.select(*(c for c in FEATURE_COLUMNS if c != "label"), *EXTRA_COLUMNS)


def post_features(posts: DataFrame, lexicon: DataFrame, accounts: DataFrame) -> DataFrame:
    """Full feature table (published columns plus ``EXTRA_COLUMNS``) of current posts."""
    return with_labels(post_measures(posts, lexicon), accounts).select(*FEATURE_COLUMNS, *EXTRA_COLUMNS)


def published(features: DataFrame) -> DataFrame:
    """The documented columns of the feature table."""
    return features.select(*FEATURE_COLUMNS)
