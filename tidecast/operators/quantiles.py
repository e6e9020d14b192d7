"""Exact, linearly interpolated quantiles and moments from per-value counts.

For each group (for example each column of a table) the value at fractional
rank ``(n - 1) * p`` of the sorted non-null values, interpolated between its
two neighbouring ranks, as pandas and SQL ``quantile_cont`` define it.

Spark's exact ``percentile`` ships one partial count map per map task into a
single task for a global statistic, so that task's work grows with the number
of map tasks times the number of distinct values.  Here values are first
counted per (group, value), combining map-side and shuffling by value; a
window per group then sees each distinct value once, with its count, and
running counts give every value its interval of ranks.  The statistics of a
group are read off those rows in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(long: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per (group, non-null value) as ``_g, _v, _c``, combined map-side."""
    return (
        long.where(F.col(value).isNotNull())
        .select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
        .groupBy("_g", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _quantile_name(p: float) -> str:
    return f"q{round(p * 1000):04d}"


def statistics_from_counts(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Per group ``_g``: count, mean, sample deviation, min, max and a column per probability.

    Quantile columns are named ``q0250`` for 0.25 and so on.  The deviation is
    computed around the exact mean, not from raw sums of squares.
    """
    whole = Window.partitionBy("_g")
    upto = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.select(
        "_g",
        "_v",
        "_c",
        F.sum("_c").over(whole).alias("_n"),
        (F.sum(F.col("_v") * F.col("_c")).over(whole) / F.sum("_c").over(whole)).alias("_mean"),
        F.sum("_c").over(upto).alias("_end"),
    ).withColumn("_start", F.col("_end") - F.col("_c"))

    def value_at(rank):
        holds = (F.col("_start") <= rank) & (rank < F.col("_end"))
        return F.max(F.when(holds, F.col("_v")))

    aggs = [
        F.first("_n").alias("count"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) * (F.col("_v") - F.col("_mean"))).alias("_ss"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    ]
    finals = []
    for p in probs:
        pos = (F.col("_n") - 1) * F.lit(float(p))
        name = _quantile_name(p)
        aggs += [
            value_at(F.floor(pos)).alias(f"_{name}_a"),
            value_at(F.ceil(pos)).alias(f"_{name}_b"),
            F.first(pos - F.floor(pos)).alias(f"_{name}_f"),
        ]
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        finals.append((a + (b - a) * f).alias(name))
    stats = rows.groupBy("_g").agg(*aggs)
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return stats.select("_g", "count", "mean", std.alias("std"), "min", "max", *finals)


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` per ``group``: one row per group and probability.

    Output: ``group, p, quantile``.  Groups with no non-null value are absent.
    """
    stats = statistics_from_counts(value_counts(long, group, value), probs)
    pairs = ", ".join(f"{float(p)!r}D, {_quantile_name(p)}" for p in probs)
    return stats.selectExpr(f"_g AS `{group}`", f"stack({len(probs)}, {pairs}) AS (p, quantile)")
