from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from murmuration.functions.stats import chi2_upper_tail, exact_quantiles, f_upper_tail
from murmuration.operators import correlations as corr
from murmuration.operators.distributions import box_stats


def _quartiles(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return exact_quantiles(df, [], "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p95": 0.95}).head()


def test_exact_quantiles_worked_case(spark):
    row = _quartiles(spark, [1.0, 2.0, 3.0, 10.0, None])
    assert (row["n"], row["q1"], row["q2"], row["q3"]) == (4, 1.75, 2.5, 4.75)
    assert row["p95"] == pytest.approx(8.95)


def test_exact_quantiles_match_numpy_with_groups_and_ties(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 3000), rng.integers(0, 200, 3000) / 7.0)]
    # one hot group holding most rows
    rows += [(9, float(v)) for v in rng.normal(size=5000)]
    df = spark.createDataFrame(rows, "g int, x double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"a": 0.1, "b": 0.5, "c": 0.99}).collect()}
    for g in {r[0] for r in rows}:
        xs = np.array([v for k, v in rows if k == g])
        for name, p in (("a", 0.1), ("b", 0.5), ("c", 0.99)):
            assert got[g][name] == pytest.approx(np.quantile(xs, p), rel=1e-12, abs=1e-12)
        assert got[g]["n"] == len(xs)


def test_box_whiskers(spark):
    rows = [(i, "Simple Text", v, None, 0.0, 1, 1, None, 0.5) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = spark.createDataFrame(
        rows, "tweet_id long, content_type string, infiltration_ratio double, entropy double, sentiment double, "
              "text_length int, retwc long, label int, retweet_per_follower double")
    out = {r["feature"]: r for r in box_stats(df).collect()}
    inf = out["infiltration_ratio"]
    assert (inf["q1"], inf["median"], inf["q3"]) == (1.75, 2.5, 4.75)
    assert (inf["whisker_lo"], inf["whisker_hi"], inf["n_outliers"]) == (1.0, 3.0, 1)
    assert "entropy" not in out


def test_pearson_and_spearman_worked_case(spark):
    df = spark.createDataFrame(list(zip([1, 2, 2, 4, 9], [1, 3, 2, 2, 7], [5, 5, 5, 5, 5])),
                               "x long, y long, c long")
    p = {(r.a, r.b): r.r for r in corr.pearson_matrix(df, ["x", "y", "c"]).collect()}
    s = {(r.a, r.b): r.r for r in corr.spearman_matrix(df, ["x", "y", "c"]).collect()}
    assert p[("x", "y")] == pytest.approx(0.930032, abs=1e-6)
    assert s[("y", "x")] == pytest.approx(0.763158, abs=1e-6)
    assert p[("x", "c")] is None and s[("c", "c")] is None
    assert p[("x", "x")] == 1.0


def test_spearman_with_one_value_in_most_rows(spark):
    rng = np.random.default_rng(3)
    x = np.where(rng.random(4000) < 0.9, 0.0, rng.integers(1, 40, 4000))
    y = np.where(rng.random(4000) < 0.5, x, rng.normal(size=4000))
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y})).repartition(5)
    want = pd.DataFrame({"x": x, "y": y}).rank().corr().loc["x", "y"]
    # 1 sends every rank through the shuffled join; the default broadcasts the frequent ones
    for share in (1, corr.FREQUENT_SHARE):
        with mock.patch.object(corr, "FREQUENT_SHARE", share):
            got = {(r.a, r.b): r.r for r in corr.spearman_matrix(df, ["x", "y"]).collect()}
        assert got[("x", "y")] == pytest.approx(want, rel=1e-9)


def test_subset_correlations_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (4.0, 8.0)], "u double, v double")
    out = {(r.a, r.b): r for r in corr.subset_correlations(df, {"s": ["u", "v"]}).collect()}
    assert out[("u", "v")].n == 3 and out[("u", "u")].n == 4
    assert out[("v", "u")].r == pytest.approx(np.corrcoef([1, 3, 4], [2, 7, 8])[0, 1])


def test_anova_worked_case(spark):
    rows = [(g, float(v)) for g, vs in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (5, 6, 7))) for v in vs]
    rows += [(None, 100.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    test, f, df1, df2, p, sig = corr.one_way_anova(df, "g", "x", "t")
    assert (f, df1, df2) == (pytest.approx(13.0), 2, 6)
    assert p == pytest.approx(0.006592, abs=1e-6) and sig


def test_anova_single_group_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, x double")
    assert corr.one_way_anova(df, "g", "x", "t")[1] is None


def test_distribution_tails(spark):
    # F(2, d2) has survival (1 + 2x/d2) ** (-d2/2)
    assert f_upper_tail(spark, 13.0, 2, 6) == pytest.approx((1 + 2 * 13.0 / 6) ** -3, rel=1e-12)
    # chi-square with 2 dof has survival exp(-x/2)
    assert chi2_upper_tail(spark, 3.0, 2) == pytest.approx(np.exp(-1.5), rel=1e-12)
    # F(2, d2) tends to exp(-x); at 1e12 rows, doubles near 1 leave about six digits of the tail
    assert f_upper_tail(spark, 5.0, 2, 10**12) == pytest.approx(np.exp(-5.0), rel=1e-6)
    assert chi2_upper_tail(spark, 10.0, 5) == pytest.approx(0.0752352, abs=1e-6)


def test_chi_square_independent_table(spark):
    cells = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 20), ("b", "x", 30), ("b", "y", 60)], "r string, c string, n long")
    row = corr.chi_square(cells, "r", "c").head()
    assert row["chi2"] == pytest.approx(0.0, abs=1e-12) and row["dof"] == 1 and row["p"] == pytest.approx(1.0)
    one = corr.chi_square(cells.where(F.col("r") == "a"), "r", "c").head()
    assert one["chi2"] is None and one["p"] is None
