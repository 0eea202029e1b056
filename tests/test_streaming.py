import tempfile

import pytest
from pyspark.sql import functions as F

from murmuration.functions.features import parse_created
from murmuration.plans.features import post_features
from murmuration.sources import posts as P
from murmuration.sources import tables as T
from murmuration.streaming import incremental
from murmuration.streaming import posts as stream


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_with_restart_and_replay_matches_batch(spark, data_dir):
    raw = T.tweets_raw(spark, data_dir)
    # Three arrivals in hash order, so refetches and late rows cross batch borders.
    parts = raw.withColumn("_part", F.pmod(F.xxhash64("tweet_id", "fetched_at", "retwc"), F.lit(3)))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, root, ckpt = f"{folder}/raw", f"{folder}/table", f"{folder}/checkpoint"
    assert stream.current_posts(spark, root).count() == 0
    for i in (0, 1):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)
    accounts = T.accounts(spark, data_dir)

    def run():
        reader = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
        stream.start_post_stream(reader, root, ckpt).awaitTermination()

    run()
    parts.where(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(src)
    run()  # restart from the checkpoint: only the new file is read

    current = stream.current_posts(spark, root)
    batch = P.latest_posts(raw).drop("n_fetches")
    _same(current, batch)

    # Replaying a batch changes nothing, and neither does compaction.
    stream.append_posts(parts.where(F.col("_part") == 1).drop("_part"), root)
    _same(stream.current_posts(spark, root), batch)
    stream.compact(spark, root, f"{folder}/compacted")
    _same(stream.current_posts(spark, f"{folder}/compacted"), batch)

    minutes = batch.select(F.date_trunc("minute", parse_created(F.col("created"))).alias("minute_ts")).where(
        F.col("minute_ts").isNotNull()).groupBy("minute_ts").agg(F.count(F.lit(1)).alias("n_posts"))
    _same(stream.minute_counts(current), minutes)
    labels = {r.user_id: {True: "bot", False: "human"}.get(r.is_bot, "unknown") for r in accounts.collect()}
    windows = {}
    for r in batch.select("user_id", F.date_trunc("hour", parse_created(F.col("created"))).alias("at")).where("at is not null").collect():
        windows.setdefault((r.at, labels.get(r.user_id, "unknown")), []).append(r.user_id)
    found = {(r.window_start, r.grp): (r.n_posts, r.n_authors) for r in stream.campaign_windows(current, accounts).collect()}
    assert found == {key: (len(users), len(set(users))) for key, users in windows.items()}


def test_increments_with_a_stop_midway_equal_the_whole_table(spark, data_dir, monkeypatch):
    raw, lexicon, accounts = T.tweets_raw(spark, data_dir), T.lexicon(spark, data_dir), T.accounts(spark, data_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, last = raw.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    middle = first + (last - first) / 2
    incremental.run_increment(spark, raw, lexicon, accounts, root, middle)
    mark = incremental.high_water_mark(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(incremental, "post_features", stop)
        incremental.run_increment(spark, raw, lexicon, accounts, root, last)
    assert incremental.high_water_mark(spark, root) == mark
    incremental.run_increment(spark, raw, lexicon, accounts, root, last)
    whole = post_features(P.latest_posts(raw), lexicon, accounts)
    _same(incremental.stored_features(spark, root).select(whole.columns), whole)
