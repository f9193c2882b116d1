"""Approximate statistics for logs too large for exact answers.

All of them are Spark's built-in mergeable sketches: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``.
Both aggregate partially on the map side, so a page drawing a large share of
all visits costs one sketch per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.operators.common import spread_join
from friendlens.operators.profiles import unique_profiles

# 2^14 buckets in the distinct-count sketch: a relative standard deviation of about 0.8%,
# which keeps practically every estimate within 5%.
REACH_LOG2_BUCKETS = 14
# Rank accuracy of percentile_approx: the error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_page_reach(access_logs: DataFrame, log2_buckets: int = REACH_LOG2_BUCKETS) -> DataFrame:
    """Exact visits and approximate distinct visitors of every visited page.

    The sketch of a page with few visitors is a short list, so rarely visited
    pages take little memory.
    """
    return (access_logs.groupBy(F.col("accessed").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("visit_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("accessor", log2_buckets))
                 .alias("_approx"))
            .select("page_id", "visit_count",
                    F.greatest(F.col("_approx"), F.lit(1)).cast("bigint").alias("approx_visitors")))


def approx_visit_age_quantiles(profiles: DataFrame, access_logs: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of visit age per visitors' country."""
    countries = (unique_profiles(profiles).where(F.col("country").isNotNull())
                 .select(F.col("page_id").alias("accessor"), "country"))
    visits = (access_logs.where(F.col("age_minutes").isNotNull())
              .select("accessor", "age_minutes", "access_id"))
    visits = spread_join(visits, countries, "accessor", "access_id")
    q = F.percentile_approx("age_minutes", [0.5, 0.9], accuracy)
    return (visits.groupBy("country")
            .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("country", "visits",
                    F.col("_q")[0].cast("bigint").alias("p50_age_minutes"),
                    F.col("_q")[1].cast("bigint").alias("p90_age_minutes")))


def heavy_hitter_pages(access_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages drawing at least ``share`` of all visits, with their visit counts.

    The per-page counts are exact: the partial count already reduces every
    task to one row per page, which is as cheap as a frequency sketch and
    leaves no error band.  The total is a scalar subquery.
    """
    total = access_logs.agg(F.count(F.lit(1))).scalar()
    counts = (access_logs.groupBy(F.col("accessed").alias("page_id"))
              .agg(F.count(F.lit(1)).alias("approx_visits")))
    return (counts.where(F.col("approx_visits") >= F.lit(share) * total)
            .select("page_id", "approx_visits",
                    (F.col("approx_visits") / total).cast("double").alias("share")))
