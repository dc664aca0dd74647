"""Bounded-memory estimates: distinct authors, frequent terms, quantiles.

All three use Spark's own mergeable summaries, so each task sends one summary
per group: theta sketches for distinct counts, a frequent-items sketch for
terms, and ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.arrays import explode_rows

# A theta sketch of 2**14 entries is exact up to about that many distinct values.
SKETCH_BITS = 14


def approx_distinct_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Per group: exact row count and estimated distinct non-null values."""
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(`{value_col}`, {SKETCH_BITS}))")
    return df.groupBy(F.col(group_col).alias("g")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(sketch, F.lit(0)).cast("long").alias("n_distinct"),
    )


def approx_top_terms(
    tokens: DataFrame,
    words_col: str = "words",
    k: int = 100,
    tracked: int = 16_384,
    min_share: float = 1 / 500,
) -> DataFrame:
    """Up to ``k`` frequent terms as (term, n_est).

    The sketch tracks at most ``tracked`` terms; with no more distinct terms than
    three quarters of that, counts are exact. Only terms whose estimate reaches
    ``min_share`` of all tokens are reported, which leaves room for the sketch to
    overestimate a rarer one.
    """
    terms = explode_rows(tokens, F.col(words_col), "term").where(F.col("term").isNotNull())
    summary = terms.agg(
        F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        summary.select("total", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("term"), F.col("t.count").alias("n_est"), "total")
        .where(F.col("n_est") >= F.col("total") * min_share)
        .select("term", "n_est")
    )


def length_quantiles(
    df: DataFrame,
    group_col: str,
    length_col: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and quantile q: an approximate q-quantile and the exact count."""
    agg = df.groupBy(group_col).agg(
        F.percentile_approx(F.col(length_col), list(quantiles), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        group_col,
        F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))).alias("z"),
        "n",
    ).select(group_col, F.col("z.q").alias("q"), F.col("z.value").cast("int").alias("value"), "n")


# Daily summaries track so many terms; of a period's tokens, estimates then miss
# less than one in a thousand.
TRACKED = 16_384


def store_daily_terms(tokens: DataFrame, path: str, tracked: int = TRACKED) -> None:
    """Store one summary of bounded size per day of ``tokens`` (``day``, ``words``).

    Days already stored are replaced, all others stay, so a new day is added from
    its own posts alone.
    """
    terms = explode_rows(tokens, F.col("words"), "term", ("day",)).where("day is not null and term is not null")
    summary = F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("summary")
    daily = terms.groupBy("day").agg(summary, F.count(F.lit(1)).alias("total"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def period_terms(daily: DataFrame, k: int = 100, tracked: int = TRACKED, min_share: float = 1 / 500) -> DataFrame:
    """Up to ``k`` frequent terms of each calendar month and each week from Monday,
    from the summaries of :func:`store_daily_terms` alone. Terms whose estimate stays
    below ``min_share`` of the period's tokens are left out."""
    periods = F.array(
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("first_day")),
        F.struct(F.lit("week").alias("period"), F.trunc("day", "week").alias("first_day")),
    )
    merged = (
        daily.select(F.explode(periods).alias("p"), "summary", "total")
        .groupBy("p.period", "p.first_day")
        .agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("total").alias("total"))
    )
    top = merged.select("period", "first_day", "total", F.expr(f"explode(approx_top_k_estimate(summary, {k}))").alias("t"))
    return top.where(F.col("t.count") >= F.col("total") * min_share).select(
        "period", "first_day", F.col("t.item").alias("term"), F.col("t.count").alias("n_est")
    )
