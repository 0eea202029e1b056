"""Statistical building blocks: exact distributed quantiles and distribution tails.

Exact quantiles never hold a group's values in one task or in memory: values
are first reduced to (value, count) pairs, range-partitioned by (group, value),
and each pair's rank comes from a running sum inside its range partition plus
the totals of the partitions before it.  The order statistics a quantile needs
are then picked by a join with the table of wanted positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.session import cut_lineage


def cumulative_counts(counts: DataFrame, keys: list[str], order_col: str, count_col: str,
                      out: str = "before") -> DataFrame:
    """Add ``out``: the total ``count_col`` of rows before this one within its key.

    Rows are range-partitioned on ``keys + [order_col]``, so a key holding most
    rows is spread over many partitions; every window below is bounded by the
    size of one range partition or by the number of partitions.  The partitioned
    rows are written once, so that a recomputed task can't move range borders
    between the running sums and the totals.
    """
    parts = cut_lineage(
        counts.repartitionByRange(*keys, order_col).withColumn("_pid", F.spark_partition_id())
    )
    local = Window.partitionBy("_pid", *keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn("_local", F.coalesce(F.sum(count_col).over(local), F.lit(0)))
    totals = parts.groupBy("_pid", *keys).agg(F.sum(count_col).alias("_pt"))
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_pt").over(prior), F.lit(0)).alias("_off"))
    return (
        parts.join(offsets, ["_pid", *keys])
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


def global_places(rows: DataFrame, order: Column, out: str) -> DataFrame:
    """Number all rows 0, 1, 2 and so on by ``order``, which must differ between rows, in many tasks."""
    marked = rows.withColumns({"_all": F.lit(0), "_order": order, "_one": F.lit(1)})
    return cumulative_counts(marked, ["_all"], "_order", "_one", out).drop("_all", "_order", "_one")


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation written as NumPy does it, for identical rounding."""
    d = hi - lo
    return F.when(t >= 0.5, hi - d * (1.0 - t)).otherwise(lo + d * t)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per ``keys`` over non-null values.

    Quantile p sits at position (n - 1) p of the sorted values, counting from 0,
    between the two neighbouring order statistics.  Returns ``keys``, ``n`` and
    one column per name in ``probs``; keys without values are absent.
    """
    keys = list(keys)
    key_cols = keys or ["_all"]
    v = df.where(F.col(value).isNotNull()).select(
        *([F.col(k) for k in keys] or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v")
    )
    counts = v.groupBy(*key_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_counts(counts, key_cols, "_v", "_c", "_before")
    totals = ranked.groupBy(*key_cols).agg(F.sum("_c").alias("n"))
    prob_rows = F.array(*[
        F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in probs.items()
    ])
    targets = (
        totals.select(*key_cols, "n", F.explode(prob_rows).alias("t"))
        .select(*key_cols, "n", F.col("t.q").alias("q"),
                ((F.col("n") - 1) * F.col("t.p")).alias("pos"))
        .withColumn("lo_k", F.floor("pos").cast("long"))
        .withColumn("hi_k", F.ceil("pos").cast("long"))
    )
    idx = targets.select(*key_cols, F.explode(F.array_distinct(F.array("lo_k", "hi_k"))).alias("k"))
    picked = ranked.join(idx, key_cols).where(
        (F.col("_before") <= F.col("k")) & (F.col("k") < F.col("_before") + F.col("_c"))
    ).select(*key_cols, "k", "_v")
    lo = picked.select(*key_cols, F.col("k").alias("lo_k"), F.col("_v").alias("lo_v"))
    hi = picked.select(*key_cols, F.col("k").alias("hi_k"), F.col("_v").alias("hi_v"))
    solved = targets.join(lo, [*key_cols, "lo_k"]).join(hi, [*key_cols, "hi_k"]).select(
        *key_cols, "n", "q", _lerp(F.col("lo_v"), F.col("hi_v"), F.col("pos") - F.col("lo_k")).alias("x")
    )
    out = solved.groupBy(*key_cols, "n").agg(
        *[F.max(F.when(F.col("q") == name, F.col("x"))).alias(name) for name in probs]
    )
    return out.drop("_all") if not keys else out


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     rank_error: float = 0.01) -> DataFrame:
    """Quantiles whose rank is within ``rank_error * n`` of the exact rank.

    Uses the mergeable quantile sketch behind ``percentile_approx`` (one pass,
    partial aggregation, memory bounded by the accuracy), so it suits inputs
    far larger than one task's memory.
    """
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    names = list(probs)
    agg = F.percentile_approx(F.col(value).cast("double"), [float(probs[k]) for k in names], accuracy)
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys) if keys else df.where(
        F.col(value).isNotNull()).groupBy()
    out = grouped.agg(F.count(F.lit(1)).alias("n"), agg.alias("_qs"))
    return out.select(*keys, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])


def f_upper_tail(spark: SparkSession, f: float | None, df1: float | None, df2: float | None) -> float:
    """P(F > f) for an F distribution with (df1, df2) degrees of freedom.

    Evaluated on one test statistic, by the Commons Math library on Spark's
    class path.  The beta function is called on the tail itself, since one
    minus a cumulative probability would lose the digits of a small result.
    """
    if f is None or df1 is None or df2 is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    beta = spark._jvm.org.apache.commons.math3.special.Beta
    return beta.regularizedBeta(df2 / (df2 + df1 * f), df2 / 2.0, df1 / 2.0)


def chi2_upper_tail(spark: SparkSession, x: float | None, dof: float | None) -> float:
    """P(X > x) for a chi-square distribution with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return float("nan")
    gamma = spark._jvm.org.apache.commons.math3.special.Gamma
    return gamma.regularizedGammaQ(dof / 2.0, x / 2.0)
