import pytest
from pyspark.sql import functions as F

from murmuration.plans import jobs, store


def test_a_run_that_stops_halfway_leaves_the_finished_table(spark, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError, match="report"):
        store.read_newest(spark, path)
    store.write_version(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        store.write_version(spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")))), path)
    assert store.read_newest(spark, path).count() == 3
    store.write_version(spark.range(5), path)
    assert store.read_newest(spark, path).count() == 5


def test_stored_tables_follow_their_inputs(spark, tmp_path):
    source = tmp_path / "input"
    source.write_text("a")
    built = []

    def table(n):
        built.append(n)
        return spark.range(n)

    for n, text in ((2, "a"), (3, "a"), (4, "changed")):
        source.write_text(text) if source.read_text() != text else None
        found = store.materialize(spark, "made", [str(source)], lambda n=n: table(n), str(tmp_path / "tables"))
        assert found.count() == built[-1]
    assert built == [2, 4]


def test_jobs_on_few_columns_derive_only_those(spark, tmp_path, capsys):
    base = str(tmp_path / "posts")
    rows = [(n, n % 3, f"2026-03-0{1 + n % 4} 1{n % 5}:0{n % 6}:00", f"b'RT @some_{n}: good day {n}'", n, None, 5, 7) for n in range(20)]
    spark.createDataFrame(rows, "tweet_id long, user_id long, created string, text string, retwc int, hashtag string, followers int, friends int"
                          ).withColumn("fetched_at", F.lit("2026-04-01").cast("timestamp")).write.parquet(f"{base}/tweets_raw.parquet")
    spark.createDataFrame([("good", 0.7, None, "polar")], "word string, polarity double, multiplier double, kind string"
                          ).write.parquet(f"{base}/lexicon.parquet")
    spark.createDataFrame([(1, "a", "a", None, 1, 1, True)], "user_id long, handle string, display_name string, joined_at timestamp, "
                          "followers int, friends int, is_bot boolean").write.parquet(f"{base}/accounts.parquet")

    def found():
        return [sorted(map(tuple, job(spark, base).collect())) for job in (
            jobs.clean_text, jobs.schedule_grid, jobs.timer_minutes, jobs.account_documents, jobs.post_sentiment)]

    alone = found()
    jobs.clean_text(spark, base).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert store.stored(spark, "post_features", jobs._post_inputs(base)) is None
    assert jobs.feature_table(spark, base).count() == 20
    assert found() == alone
