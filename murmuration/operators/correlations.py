"""Correlation matrices and significance tests over post features.

Pearson matrices come from MLlib's tree aggregate of the features' moments.
Spearman matrices are Pearson matrices of ranks, where ties share their mean
rank: distinct values are counted and ranked, and the ranks joined back, so
that a value most posts share (no links, no retweets) is one row when ranked.
Matrices are at most 17 x 17, the only results brought to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.stats import chi2_upper_tail, cumulative_counts, f_upper_tail
from murmuration.session import cut_lineage

# The seventeen post features of the correlation matrices, in order.
MATRIX_FEATURES = [
    "entropy", "sentiment", "infiltration_ratio", "log_retwc", "text_length", "word_count",
    "hashtag_count", "mention_count", "url_count", "question_count", "exclamation_count",
    "followers", "friends", "retwc", "follower_friend_ratio", "retweet_per_follower", "hour",
]

# A value held by more than one in this many rows has its rank broadcast, which
# bounds the broadcast to this many ranks a feature whatever the row count.
FREQUENT_SHARE = 10_000

# Feature subsets of subset_correlations.
SUBSETS = {
    "engagement": ["retwc", "infiltration_ratio", "entropy", "sentiment"],
    "content": ["text_length", "word_count", "hashtag_count", "mention_count"],
    "network": ["followers", "friends", "infiltration_ratio", "follower_friend_ratio"],
}


def zero_filled(features: DataFrame, names: list[str] = MATRIX_FEATURES) -> DataFrame:
    return features.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])


def average_ranks(features: DataFrame, names: list[str] = MATRIX_FEATURES) -> DataFrame:
    """Each zero-filled feature replaced by its rank from 1, ties sharing their mean rank."""
    rows = cut_lineage(zero_filled(features, names).withColumn("_row", F.monotonically_increasing_id()))
    values = rows.select("_row", F.posexplode(F.array(*names)).alias("f", "v"))
    counts = values.groupBy("f", "v").agg(F.count(F.lit(1)).alias("c"))
    ranks = cut_lineage(
        cumulative_counts(counts, ["f"], "v", "c").select(
            "f", "v", (F.col("before") + (F.col("c") + 1) / 2).alias("rank"),
            (F.col("c") * FREQUENT_SHARE > F.lit(rows.count())).alias("frequent"))
    )
    frequent = F.broadcast(ranks.where("frequent").drop("frequent"))
    rare = ranks.where("not frequent").drop("frequent")
    ranked = values.join(frequent, ["f", "v"]).unionByName(
        values.join(frequent, ["f", "v"], "left_anti").join(rare, ["f", "v"]))
    return ranked.groupBy("_row").agg(
        *[F.max(F.when(F.col("f") == i, F.col("rank"))).alias(name) for i, name in enumerate(names)]
    ).drop("_row")


def _matrix(features: DataFrame, names: list[str]) -> DataFrame:
    """Correlation of every ordered pair of zero-filled features as (a, b, r).

    MLlib aggregates the moment matrix in one tree aggregate; a constant
    feature gives null.
    """
    spark = features.sparkSession
    data = zero_filled(features, names)
    vec = VectorAssembler(inputCols=names, outputCol="v", handleInvalid="keep").transform(data).select("v")
    matrix = None
    # One pass finds the constant features, whose r is null whatever MLlib reports.
    spread = data.agg(*[(F.max(c) > F.min(c)).alias(c) for c in names]).head()
    varies = {c: bool(spread[c]) for c in names}
    if vec.limit(2).count() >= 2:
        matrix = Correlation.corr(vec, "v", "pearson").head()[0].toArray()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            r = None
            if matrix is not None and varies[a] and varies[b]:
                x = float(matrix[i][j])
                r = None if math.isnan(x) else (1.0 if i == j else x)
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "a string, b string, r double")


def pearson_matrix(features: DataFrame, names: list[str] = MATRIX_FEATURES) -> DataFrame:
    """Pearson r for every ordered pair of zero-filled features (diagonal included)."""
    return _matrix(features, names)


def spearman_matrix(features: DataFrame, names: list[str] = MATRIX_FEATURES) -> DataFrame:
    """Spearman r (Pearson on average ranks) for every ordered pair of zero-filled features."""
    return _matrix(cut_lineage(average_ranks(features, names)), names)


def strong_correlations(pearson: DataFrame, spearman: DataFrame, threshold: float = 0.5,
                        names: list[str] = MATRIX_FEATURES) -> DataFrame:
    """Pairs a before b where |Pearson| or |Spearman| exceeds the threshold."""
    spark = pearson.sparkSession
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "f string, pos int")
    pa = F.broadcast(order.withColumnRenamed("f", "a").withColumnRenamed("pos", "pos_a"))
    pb = F.broadcast(order.withColumnRenamed("f", "b").withColumnRenamed("pos", "pos_b"))
    both = pearson.withColumnRenamed("r", "pearson").join(
        spearman.withColumnRenamed("r", "spearman"), ["a", "b"]
    ).join(pa, "a").join(pb, "b")
    strong = (F.abs("pearson") > threshold) | (F.abs("spearman") > threshold)
    return both.where((F.col("pos_a") < F.col("pos_b")) & F.coalesce(strong, F.lit(False))).select(
        "a", "b", "pos_a", "pos_b", F.bround("pearson", 3).alias("pearson"), F.bround("spearman", 3).alias("spearman")
    )


def subset_correlations(features: DataFrame, subsets: dict[str, list[str]] = SUBSETS) -> DataFrame:
    """Pearson within each subset on pairwise complete rows (no zero fill).

    Each row emits one (subset, a, b, x, y) record per unordered pair whose two
    values are present; a grouped aggregate then gives n and r per pair.
    """
    pairs = []
    for sname, cols in subsets.items():
        for i, a in enumerate(cols):
            for b in cols[i:]:
                pairs.append(F.struct(
                    F.lit(sname).alias("subset"), F.lit(a).alias("a"), F.lit(b).alias("b"),
                    F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
                ))
    long = features.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    stats = long.groupBy("subset", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("c") / (F.col("sx") * F.col("sy"))))
    upper = stats.select("subset", "a", "b", F.col("n").cast("long").alias("n"), r.alias("r"))
    lower = upper.where(F.col("a") != F.col("b")).select(
        "subset", F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")
    full = upper.unionByName(lower)
    names = [(s, a, b) for s, cols in subsets.items() for a in cols for b in cols]
    grid = features.sparkSession.createDataFrame(names, "subset string, a string, b string")
    return F.broadcast(grid).join(full, ["subset", "a", "b"], "left").select(
        "subset", "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "r"
    )


def one_way_anova(df: DataFrame, by: str, value: str, test: str) -> tuple:
    """(test, f, df1, df2, p, significant) of a one-way ANOVA of ``value`` by ``by``.

    Per-group count, mean and population variance come from one grouped
    aggregate; the between and within sums of squares from a second one over the
    groups.  Only the one summary row reaches the driver, where the F tail is
    evaluated.  Null values and null groups are skipped.
    """
    groups = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n_i"), F.avg(value).alias("m_i"), F.var_pop(value).alias("v_i")
    )
    tot = groups.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("total"),
        (F.sum(F.col("n_i") * F.col("m_i")) / F.sum("n_i")).alias("grand"),
        F.sum(F.col("n_i") * F.col("v_i")).alias("ssw"),
    )
    row = groups.join(F.broadcast(tot), how="inner", on=F.lit(True)).agg(
        F.first("k").alias("k"), F.first("total").alias("total"), F.first("ssw").alias("ssw"),
        F.sum(F.col("n_i") * F.pow(F.col("m_i") - F.col("grand"), 2)).alias("ssb"),
    ).head()
    k = int(row["k"] or 0)
    total = int(row["total"] or 0)
    df1, df2 = k - 1, total - k
    f = p = sig = None
    if k >= 2 and df2 > 0 and row["ssw"] is not None and row["ssw"] > 0:
        f = (row["ssb"] / df1) / (row["ssw"] / df2)
        p = f_upper_tail(df.sparkSession, f, df1, df2)
        sig = p < 0.05
    return (test, f, df1 if k else None, df2 if k else None, p, sig)


ANOVA_SCHEMA = "test string, f double, df1 bigint, df2 bigint, p double, significant boolean"


def anova_tests(features: DataFrame) -> DataFrame:
    rows = [
        one_way_anova(features, "content_type", "infiltration_ratio", "infiltration_by_content"),
        one_way_anova(features, "engagement_level", "entropy", "entropy_by_engagement"),
    ]
    return features.sparkSession.createDataFrame(rows, ANOVA_SCHEMA)


def chi_square(cells: DataFrame, row: str, col: str, count: str = "n") -> DataFrame:
    """Chi-square test of independence over contingency cells (row, col, n)."""
    rows = cells.groupBy(row).agg(F.sum(count).alias("_rt"))
    cols = cells.groupBy(col).agg(F.sum(count).alias("_ct"))
    tot = cells.agg(
        F.sum(count).alias("_total"), F.count_distinct(row).alias("_r"), F.count_distinct(col).alias("_c")
    )
    e = (
        cells.join(F.broadcast(rows), row).join(F.broadcast(cols), col)
        .join(F.broadcast(tot), how="inner", on=F.lit(True))
        .withColumn("_e", F.col("_rt") * F.col("_ct") / F.col("_total"))
    )
    stat = e.agg(
        F.sum(F.pow(F.col(count) - F.col("_e"), 2) / F.col("_e")).alias("chi2"),
        F.first("_r").alias("r"), F.first("_c").alias("c"),
    ).head()
    r, c = int(stat["r"] or 0), int(stat["c"] or 0)
    dof = (r - 1) * (c - 1) if r and c else None
    chi2 = p = None
    if r >= 2 and c >= 2:
        chi2 = float(stat["chi2"])
        p = chi2_upper_tail(cells.sparkSession, chi2, dof)
    return cells.sparkSession.createDataFrame([(chi2, dof, p)], "chi2 double, dof bigint, p double")
