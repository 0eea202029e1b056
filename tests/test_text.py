import math

import pytest
from pyspark.sql import functions as F

from murmuration.functions import features as feat
from murmuration.functions import text as tx
from murmuration.functions.sentiment import with_sentiment


def _one(spark, values, fn, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_clean_text_cases(spark):
    # Invented post texts in the scraper's printed-bytes form.
    raw = [
        r"b'RT @amy: hi \xf0\x9f there'",
        'b"it\'s ok"',
        r"b'\u2026x'",
        None,
        r"b'a\nb &amp; c'",
        'say RT @amy: "no"',
    ]
    out = _one(spark, raw, tx.clean_text)
    assert out == [" hi  there", "it's ok", "x", "", r"a\nb &amp; c", 'say RT @amy: "no']


def test_word_count_of_escaped_newline(spark):
    df = spark.createDataFrame([(r"a\nb &amp; c",), ("",)], "t string")
    assert [r[0] for r in df.select(tx.word_count("t")).collect()] == [3, 0]


@pytest.mark.parametrize("text,expected", [("", 0.0), ("a a a", 0.0), ("A a", 1.0), ("a a b c", 1.5)])
def test_word_entropy(spark, text, expected):
    df = tx.with_word_entropy(spark.createDataFrame([(text,)], "t string"), "t")
    assert df.head()["entropy"] == pytest.approx(expected, abs=1e-12)


def test_word_entropy_long_text_matches_counter(spark):
    words = [f"w{i % 97}" for i in range(20000)] + ["x y"]
    text = " ".join(words)
    df = tx.with_word_entropy(spark.createDataFrame([(text,)], "t string"), "t")
    from collections import Counter

    toks = text.split()
    n = len(toks)
    expected = -sum(c / n * math.log2(c / n) for c in Counter(toks).values())
    assert df.head()["entropy"] == pytest.approx(expected, rel=1e-12)


def test_counts_and_content_type(spark):
    rows = ["#a #b #c http://x", "#a #b #c", "@a @b @c", "hi!!", "#a #b hi!", "¿qué? #ñandú"]
    df = spark.createDataFrame([(r,) for r in rows], "t string").select(
        tx.hashtag_count("t").alias("h"), tx.mention_count("t").alias("m"), tx.url_count("t").alias("u"),
        tx.exclamation_count("t").alias("e"), tx.question_count("t").alias("q"),
    )
    out = df.select(feat.content_type("u", "h", "m", "e").alias("c"), "h", "q").collect()
    assert [r["c"] for r in out] == [
        "Has Links", "Heavy Hashtags", "Heavy Mentions", "Excited", "Simple Text", "Simple Text"]
    assert out[5]["h"] == 1 and out[5]["q"] == 1


def test_engagement_level(spark):
    out = _one(spark, [-1, 0, 1, 2, 5, 6, None], feat.engagement_level, "r long")
    assert out == [None, "No RT", "Low RT", "Medium RT", "Medium RT", "High RT", None]


def test_ratios_never_infinite(spark):
    df = spark.createDataFrame([(8, 0, 3), (1, -1, -1), (None, 5, 2)], "friends long, followers long, retwc long")
    out = df.select(
        feat.infiltration_ratio("friends", "followers").alias("i"),
        feat.retweet_per_follower("retwc", "followers").alias("r"),
        feat.log_retwc("retwc").alias("l"),
    ).collect()
    assert out[0]["i"] == 8.0
    assert out[1]["i"] is None and out[1]["r"] is None and out[1]["l"] is None
    assert out[2]["i"] is None


def test_time_parts(spark):
    values = ["2024-01-01 10:00:00", "2024-01-06 23:59:59", None, "NaT", "2026-02-30 10:00:00",
              "2026-03-02T10:00:00", "2026-3-2 1:02:03", "31/03/2026 10:00"]
    df = spark.createDataFrame([(v,) for v in values], "c string").select(
        feat.parse_created("c").alias("ts"))
    parts = df.select("ts", feat.day_of_week("ts").alias("d"), feat.is_weekend("ts").alias("w")).collect()
    assert [(r["d"], r["w"]) for r in parts[:3]] == [(0, 0), (5, 1), (None, 0)]
    assert all(r["ts"] is None for r in parts[3:])


def test_sentiment_rules(spark):
    lex = spark.createDataFrame(
        [("good", 0.7, None, "polar"), ("very", None, 1.3, "intensifier"), ("not", None, -0.5, "negation")],
        "word string, polarity double, multiplier double, kind string",
    )
    texts = ["good", "very good", "not good", "good!", "table", "not very good", "Good ! !"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    out = [r["sentiment"] for r in with_sentiment(df, "t", lex).orderBy("id").collect()]
    expected = [0.7, 0.91, -0.35, 0.875, 0.0, -0.455, 1.0]
    assert out == pytest.approx(expected, abs=1e-12)


def test_texts_are_split_a_batch_at_a_time(spark):
    # Made-up texts with spaces and marks of several kinds.
    texts = ["good !  !x good!not good", "not 5!! good", "good ,!", "　d'or été\x85a a\x1cb!", "'", None, ""]
    lex = spark.createDataFrame([("good", 0.5, None, "polar"), ("not", None, -0.5, "negation")],
                                "word string, polarity double, multiplier double, kind string")
    df = with_sentiment(tx.with_word_entropy(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string"), "t"), "t", lex)
    df = df.withColumn("words", tx.word_count("t"))
    out = df.orderBy("id").collect()
    assert [r["words"] for r in out] == [5, 3, 2, 5, 1, 0, 0]
    assert [r["sentiment"] for r in out] == pytest.approx([(0.78125 + 0.625 - 0.25) / 3, -0.25, 0.5, 0, 0, 0, 0])
    two_alike = math.log2(5) - 0.4  # of five words
    assert [r["entropy"] for r in out] == pytest.approx([two_alike, math.log2(3), 1, two_alike, 0, 0, 0])
    assert "regexp_extract_all" not in df._jdf.queryExecution().executedPlan().toString()
