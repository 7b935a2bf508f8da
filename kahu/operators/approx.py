"""Approximate summaries of the fact table with stated error bounds.

- distinct roads per year: HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation, so a 5% error is a five-sigma event;
- quantiles of crashes per road: exact per-road counts, then
  ``percentile_approx`` with accuracy 10,000 (rank error at most n/10,000);
- severity distribution from a 10% Bernoulli sample, scaled back by 1/p;
- roads holding at least 2% of fatal crashes: per-road counts are an ordinary
  partially-aggregated group-by, so they are exact, which is within any
  stated tolerance.

All of them aggregate the fact table by surrogate id first and join only the
small per-id results to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.functions.severity import derived_severity
from kahu.operators.star import Star

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
HEAVY_SHARE = 0.02


def distinct_roads_per_year(star: Star) -> DataFrame:
    pairs = star.fact().select("date_id", "location_id").distinct()
    dates = star.dim("dim_date").select("date_id", "crashyear")
    roads = star.dim("dim_location").select("location_id", "crashlocation1")
    joined = pairs.join(dates, "date_id").join(roads, "location_id")
    return joined.groupBy("crashyear").agg(
        F.approx_count_distinct("crashlocation1", DISTINCT_RSD).cast("double").alias("approx_distinct_roads")
    ).orderBy("crashyear")


def crashes_per_road(star: Star, fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact() if fact is None else fact
    per_id = fact.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    roads = star.dim("dim_location").select("location_id", "crashlocation1")
    return per_id.join(roads, "location_id").groupBy("crashlocation1").agg(F.sum("_n").cast("bigint").alias("n"))


def road_crash_quantiles(star: Star) -> DataFrame:
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = crashes_per_road(star).agg(
        F.count(F.lit(1)).alias("roads"), F.max("n").cast("bigint").alias("max_crashes"), q.alias("_q")
    )
    return out.select(
        "roads",
        "max_crashes",
        F.get("_q", 0).cast("bigint").alias("p50"),
        F.get("_q", 1).cast("bigint").alias("p90"),
        F.get("_q", 2).cast("bigint").alias("p99"),
    )


def sampled_severity(star: Star, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    sampled = star.fact().sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sampled.groupBy(derived_severity().alias("crashseverity")).agg(F.count(F.lit(1)).alias("sampled_crashes"))
    return counts.select(
        "crashseverity", "sampled_crashes", (F.col("sampled_crashes") / F.lit(fraction)).alias("estimated_crashes")
    ).orderBy(F.col("sampled_crashes").desc(), "crashseverity")


def heavy_fatal_roads(star: Star, share: float = HEAVY_SHARE) -> DataFrame:
    fatal = star.fact().filter(F.col("fatalcount") > 0)
    per_road = crashes_per_road(star, fatal)
    total = fatal.count()
    heavy = per_road.filter(F.col("n") >= F.lit(share * total)) if total else per_road.limit(0)
    return heavy.select("crashlocation1", F.col("n").cast("double").alias("approx_fatal_crashes")).orderBy(
        F.col("approx_fatal_crashes").desc(), "crashlocation1"
    )
