"""Column functions for behaviour, reach and timing features of a post.

All are null-safe built-in expressions: an undefined value is NULL, never NaN
or infinity (``try_divide`` returns NULL where a denominator is 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement levels in their order, with the repost-count bounds of each.
ENGAGEMENT_LEVELS = ["No RT", "Low RT", "Medium RT", "High RT"]

# Content types, checked in this order; the first that holds wins.
CONTENT_TYPES = ["Has Links", "Heavy Hashtags", "Heavy Mentions", "Excited", "Simple Text"]

# Strict post-time format: zero-padded date and time, nothing else.
CREATED_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CREATED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_retwc(retwc) -> Column:
    """Repost count with unknown (negative) values as null."""
    r = _col(retwc)
    return F.when(r >= 0, r)


def infiltration_ratio(friends, followers) -> Column:
    """friends / (followers + 1): many followed accounts and few followers."""
    return F.try_divide(_col(friends).cast("double"), _col(followers).cast("double") + 1.0)


def log_retwc(retwc) -> Column:
    """ln(1 + reposts)."""
    return F.log1p(valid_retwc(retwc).cast("double"))


def follower_friend_ratio(followers, friends) -> Column:
    return F.try_divide(_col(followers).cast("double"), _col(friends).cast("double") + 1.0)


def retweet_per_follower(retwc, followers) -> Column:
    return F.try_divide(valid_retwc(retwc).cast("double"), _col(followers).cast("double") + 1.0)


def content_type(urls, hashtags, mentions, bangs) -> Column:
    """One of five content types; the first rule that holds wins."""
    return (
        F.when(_col(urls) > 0, F.lit(CONTENT_TYPES[0]))
        .when(_col(hashtags) > 2, F.lit(CONTENT_TYPES[1]))
        .when(_col(mentions) > 2, F.lit(CONTENT_TYPES[2]))
        .when(_col(bangs) > 1, F.lit(CONTENT_TYPES[3]))
        .otherwise(F.lit(CONTENT_TYPES[4]))
    )


def engagement_level(retwc) -> Column:
    """Right-closed repost bins: 0, 1, 2-5, 6 and more; null or negative gives null."""
    r = _col(retwc)
    return (
        F.when(r == 0, F.lit(ENGAGEMENT_LEVELS[0]))
        .when(r == 1, F.lit(ENGAGEMENT_LEVELS[1]))
        .when((r >= 2) & (r <= 5), F.lit(ENGAGEMENT_LEVELS[2]))
        .when(r >= 6, F.lit(ENGAGEMENT_LEVELS[3]))
    )


def parse_created(created) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly; anything else gives null."""
    c = _col(created)
    return F.when(
        c.rlike(_CREATED_SHAPE), F.try_to_timestamp(c, F.lit(CREATED_FORMAT))
    )


def day_of_week(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, else 0 (including null times)."""
    return F.when(day_of_week(ts).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def time_parts(created_ts) -> dict[str, Column]:
    """Minute bucket, hour, minute, weekday and weekend flag of a timestamp."""
    ts = _col(created_ts)
    return {
        "minute_ts": F.date_trunc("minute", ts),
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
        "day_of_week": day_of_week(ts),
        "is_weekend": is_weekend(ts),
    }
