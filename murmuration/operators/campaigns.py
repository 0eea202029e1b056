"""Signs of coordinated pushes: hashtag bursts, spreading reposts, accounts that post the same at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import features as feat
from murmuration.functions import text as tx
from murmuration.operators.graph import connected_groups
from murmuration.session import cut_lineage

# Seconds between two posts of one message that still count as posted together.
TOGETHER_SECONDS = 3600
# Different messages that two accounts must have posted together.
SHARED_MESSAGES = 2


def hashtag_bursts(features: DataFrame) -> DataFrame:
    """Posts and distinct authors per hour, lower-cased hashtag and label group (bot, human, unknown).

    A tag counts once for a post that repeats it; undated posts are left out.
    """
    tagged = features.where(F.col("created_ts").isNotNull()).select(
        F.date_trunc("hour", "created_ts").alias("window_start"), "user_id",
        F.when(F.col("label") == 1, "bot").when(F.col("label") == 0, "human").otherwise("unknown").alias("grp"),
        # The outer form keeps the planner from repeating the extraction in a filter of its own.
        F.explode_outer(F.array_distinct(tx.hashtags("cleaned_text"))).alias("hashtag"))
    return tagged.where(F.col("hashtag").isNotNull()).groupBy("window_start", "hashtag", "grp").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_authors"))


def repost_text_cascades(posts: DataFrame) -> DataFrame:
    """Texts reposted at least twice: number of reposts, first author, minutes from first to last.

    Author and minutes come from dated reposts and are null without any.
    """
    reposts = posts.where(tx.is_repost("text")).select(
        tx.clean_text("text").alias("cleaned_text"), "user_id", "tweet_id", feat.parse_created("created").alias("created_ts"))
    place = F.when(F.col("created_ts").isNotNull(), F.struct("created_ts", "tweet_id"))
    return reposts.groupBy("cleaned_text").agg(
        F.count(F.lit(1)).alias("n_posts"), F.min_by("user_id", place).alias("first_user_id"),
        ((F.unix_micros(F.max("created_ts")) - F.unix_micros(F.min("created_ts"))) / 60e6).alias("spread_minutes"),
    ).where("n_posts >= 2")


def account_lifetime_activity(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days from joining to the first post and posts per active day, for every account known or posting.

    Posts are first summed by account and day, so a busy account is spread over tasks.
    """
    days = features.groupBy("user_id", F.to_date("created_ts").alias("day")).agg(
        F.count("created_ts").alias("n"), F.min("created_ts").alias("first"))
    active = days.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.count("day").alias("days"))
    known = accounts.select("user_id", "joined_at")
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n", "days")}
    return known.join(active, "user_id", "full").select(
        "user_id", count["n"].alias("n_posts"),
        ((F.unix_micros("first") - F.unix_micros("joined_at")) / 86400e6).alias("days_to_first_post"),
        count["days"].alias("active_days"),
        F.when(F.col("days") > 0, F.col("n") / F.col("days")).alias("posts_per_active_day"))


def campaign_links(posts: DataFrame, together: int = TOGETHER_SECONDS, messages: int = SHARED_MESSAGES) -> DataFrame:
    """(a, b, n_messages), a < b: accounts that posted several different messages at nearly the same time.

    A message is a post's words in order, without case, links, punctuation and spacing.  Reposts
    and undated or wordless posts are left out.  An account's posts of a message within one slot
    of time become one row, which meets only rows of the same slot and the next.  Accounts with
    too few messages that somebody else posted too are left out before any pair is made.
    """
    at = F.unix_seconds(feat.parse_created("created"))
    said = posts.where(~tx.is_repost("text")).select(
        "user_id", at.alias("at"), F.array_join(tx.term_array(tx.without_links(tx.clean_text("text"))), " ").alias("words")
    ).where("user_id is not null and at is not null")
    # Several steps read the slots, so texts are cleaned once and the slots written.
    slots = cut_lineage(said.groupBy(F.sha2("words", 256).alias("message"), "user_id", F.floor(F.col("at") / together).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.length("words")).alias("size")).where("size > 0").drop("size"))
    shared = slots.groupBy("message").agg(F.min("user_id").alias("x"), F.max("user_id").alias("y")).where("x < y")
    slots = slots.join(shared.select("message"), "message", "left_semi")
    able = slots.groupBy("user_id", "message").agg(F.lit(1)).groupBy("user_id").count().where(F.col("count") >= messages)
    slots = slots.join(able.select("user_id"), "user_id", "left_semi")
    ours = slots.select("message", "slot", F.col("user_id").alias("x"), "last")
    theirs = slots.select("message", F.col("user_id").alias("y"), "first", F.col("slot").alias("own"),
                          F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"))
    met = ours.join(theirs, ["message", "slot"]).where(
        ((F.col("own") == F.col("slot")) & (F.col("x") < F.col("y")))
        | ((F.col("own") > F.col("slot")) & (F.col("x") != F.col("y")) & (F.col("first") - F.col("last") <= together)))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "message").distinct().groupBy("a", "b").agg(
        F.count("*").alias("n_messages")).where(F.col("n_messages") >= messages)


def campaign_groups(links: DataFrame) -> DataFrame:
    """Each linked account with its group (named by the smallest id in it), the group's size and its own partners."""
    groups = connected_groups(links.select("a", "b"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    partners = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_partners"))
    return groups.join(sizes, "group").join(partners, "node").select(
        F.col("node").alias("user_id"), F.col("group").alias("group_id"), "group_size", "n_partners")
