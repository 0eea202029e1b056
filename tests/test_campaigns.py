"""Worked cases on small posts made up for these tests."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from murmuration.operators import campaigns
from murmuration.plans import jobs


def test_hashtag_bursts_count_a_tag_once_per_post(spark):
    nine = datetime(2024, 3, 1, 9, 5)
    posts = spark.createDataFrame(
        [(1, nine, 1, "#Win #win #fun"), (1, nine.replace(minute=59), 1, "#WIN"), (2, nine, None, "#win"),
         (3, None, 0, "#win"), (3, nine, 0, "no tag"), (3, nine, 0, None)],
        "user_id long, created_ts timestamp, label int, cleaned_text string")
    got = {(r.hashtag, r.grp): (r.window_start, r.n_posts, r.n_authors) for r in campaigns.hashtag_bursts(posts).collect()}
    hour = datetime(2024, 3, 1, 9)
    assert got == {("win", "bot"): (hour, 2, 1), ("fun", "bot"): (hour, 1, 1), ("win", "unknown"): (hour, 1, 1)}


def test_repost_cascades_group_equal_texts(spark):
    at = "2024-03-01 10:0{}".format
    posts = spark.createDataFrame(
        [(1, 11, at("1:30"), "b'RT @a: hello'"), (2, 12, at("0:00"), "RT @b: hello"), (3, 13, None, "RT @a: hello"),
         (4, 14, at("0:00"), " hello"), (5, 15, at("0:00"), "RT @a: alone"),
         (6, 16, None, "RT @a: when"), (7, 17, None, "RT @a: when"), (8, 18, at("0:00"), None)],
        "tweet_id long, user_id long, created string, text string")
    got = {r.cleaned_text: tuple(r)[1:] for r in campaigns.repost_text_cascades(posts).collect()}
    assert got == {" hello": (3, 12, 1.5), " when": (2, None, None)}


def test_account_lifetime_activity(spark):
    posts = spark.createDataFrame(
        [(1, datetime(2024, 3, 2)), (1, datetime(2024, 3, 2, 9)), (1, datetime(2024, 3, 5, 9)), (1, None),
         (2, None), (3, datetime(2024, 3, 2))], "user_id long, created_ts timestamp")
    accounts = spark.createDataFrame([(1, datetime(2024, 3, 1, 12)), (4, datetime(2024, 3, 1))],
                                     "user_id long, joined_at timestamp")
    got = {r.user_id: tuple(r)[1:] for r in campaigns.account_lifetime_activity(posts, accounts).collect()}
    assert got == {1: (3, 0.5, 2, 1.5), 2: (0, None, 0, None), 3: (1, None, 1, 1.0), 4: (0, None, 0, None)}


def links_by_trying_all(rows):
    """Account pairs with two different texts posted at most an hour apart."""
    met = {}
    for _, a, s, x in rows:
        for _, b, t, y in rows:
            if a < b and x == y and abs((datetime.fromisoformat(s) - datetime.fromisoformat(t)).total_seconds()) <= 3600:
                met.setdefault((a, b), set()).add(x)
    return {pair: len(texts) for pair, texts in met.items() if len(texts) > 1}


def test_campaign_links_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(14), f"2024-03-01 {rng.randrange(8):02d}:{rng.randrange(0, 60, 10):02d}:00", f"message {rng.choice('abcdefg')}x")
            for i in range(160)]
    posts = spark.createDataFrame(rows, "tweet_id long, user_id long, created string, text string")
    links = campaigns.campaign_links(posts)
    wanted = links_by_trying_all(rows)
    assert {(r.a, r.b): r.n_messages for r in links.collect()} == wanted and wanted


def test_campaign_messages_ignore_case_links_and_spacing(spark):
    nine, ten, late = "2024-03-01 09:30:00", "2024-03-01 10:30:00", "2024-03-01 10:30:01"
    rows = [(1, 1, nine, "b'Vote NOW! http://a.b/c'"), (2, 2, ten, "vote -- now"), (3, 1, nine, "Second one"), (4, 2, nine, "second, one"),
            (5, 3, late, "vote now"), (6, 3, nine, "second one"), (7, 4, nine, "RT @a: vote now"), (8, 4, nine, "second one"),
            (9, 5, None, "vote now"), (10, 5, nine, "second one"), (11, 6, nine, "!"), (12, 7, nine, None)]
    posts = spark.createDataFrame(rows, "tweet_id long, user_id long, created string, text string")
    # Account 3 posts its first message a second too late for account 1, but not for account 2.
    assert {(r.a, r.b) for r in campaigns.campaign_links(posts).collect()} == {(1, 2), (2, 3)}
    groups = campaigns.campaign_groups(campaigns.campaign_links(posts)).collect()
    assert {tuple(r) for r in groups} == {(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)}


def test_campaign_links_read_each_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(text):
        seen.add(1)
        return text

    read = F.udf(note, "string").asNondeterministic()

    rows = [(i, i % 5, f"2024-03-01 09:{i:02d}:00", f"message {10 + i // 5}") for i in range(40)]
    posts = spark.createDataFrame(rows, "tweet_id long, user_id long, created string, text string")
    assert campaigns.campaign_links(posts.withColumn("text", read("text"))).count() == 10
    assert seen.value == len(rows)


def test_jobs_run_on_the_tables(spark, data_dir):
    assert jobs.hashtag_bursts(spark, data_dir).where("n_authors > n_posts").isEmpty()
    assert jobs.repost_text_cascades(spark, data_dir).where("spread_minutes < 0").isEmpty()
    assert jobs.account_lifetime_activity(spark, data_dir).where("posts_per_active_day < 1").isEmpty()
    assert jobs.campaign_groups(spark, data_dir).where("n_partners >= group_size or group_id > user_id").isEmpty()
