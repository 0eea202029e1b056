import pytest
from murmuration.operators import  terms


def test_account_weights_count_the_posts_once(spark, capsys):
    posts = spark.createDataFrame([(1, 1, "aa bb"), (2, 1, "aa"), (3, 2, "aa cc")], "tweet_id long, user_id long, cleaned_text string")
    weights = terms.account_tfidf(posts, stop_words=[])
    weights.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert weights.count() == 4
