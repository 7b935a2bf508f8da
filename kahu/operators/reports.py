"""Crash reports over the star schema.

Every report reads the fact table and at most one dimension. The fact table is
first aggregated by the dimension's surrogate id (partial aggregation on the map
side, so the shuffle carries one row per id and task), and only those per-id
totals are joined to the dimension and regrouped by its attributes. The large
fact table is therefore never shuffled whole, and a hot road or weather value
costs no more than any other.

Top-k reports break ties by the group key in ascending code-point order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kahu.functions.severity import derived_severity
from kahu.operators.star import Star


def _per_id(fact: DataFrame, id_col: str, **aggs) -> DataFrame:
    return fact.groupBy(id_col).agg(*[expr.alias(name) for name, expr in aggs.items()])


def _with_dim(star: Star, per_id: DataFrame, dim_name: str, id_col: str, attrs: list[str]) -> DataFrame:
    dim = star.dim(dim_name).select(id_col, *attrs)
    return per_id.join(dim, id_col)


def _by_attr_counts(star: Star, fact: DataFrame, dim_name: str, id_col: str, attrs: list[str], out: str) -> DataFrame:
    per_id = _per_id(fact, id_col, _n=F.count(F.lit(1)))
    joined = _with_dim(star, per_id, dim_name, id_col, attrs)
    return joined.groupBy(*attrs).agg(F.sum("_n").cast("bigint").alias(out))


def top_k_per_group(df: DataFrame, groups: list[str], order: list, k: int, salt_col: str, buckets: int = 64) -> DataFrame:
    """The first k rows of each group by ``order``, with a ``rank`` column from 1.

    Ranking happens twice: first inside (group, hash bucket of ``salt_col``)
    slices, keeping k per slice, then over the at most k x buckets survivors of
    each group. A group holding a large share of the rows is thereby spread
    over many tasks instead of sorting in one.
    """

    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(salt_col), F.lit(buckets)))
    first = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("bigint"))
    return ranked.filter(F.col("rank") <= k).drop("_bucket", "_r")


def _most_first(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def severity_distribution(star: Star) -> DataFrame:
    labelled = star.fact().select(derived_severity().alias("crashseverity"))
    counts = labelled.groupBy("crashseverity").agg(F.count(F.lit(1)).alias("total_crashes"))
    return _most_first(counts, "total_crashes", ["crashseverity"])


def _top_locations(star: Star, fact: DataFrame, out: str, k: int) -> DataFrame:
    counts = _by_attr_counts(star, fact, "dim_location", "location_id", ["crashlocation1"], out)
    return _most_first(counts, out, ["crashlocation1"]).limit(k)


def top_fatal_locations(star: Star, k: int = 5) -> DataFrame:
    return _top_locations(star, star.fact().filter(F.col("fatalcount") > 0), "fatal_crashes", k)


def top_crash_locations(star: Star, k: int = 10) -> DataFrame:
    return _top_locations(star, star.fact(), "total_crashes", k)


def top_serious_injury_locations(star: Star, k: int = 10) -> DataFrame:
    return _top_locations(star, star.fact().filter(F.col("seriousinjurycount") > 0), "injury_crashes", k)


def serious_injuries_by_year(star: Star) -> DataFrame:
    per_id = _per_id(star.fact(), "date_id", _s=F.sum("seriousinjurycount"))
    joined = _with_dim(star, per_id, "dim_date", "date_id", ["crashyear"])
    out = joined.groupBy("crashyear").agg(F.sum("_s").cast("bigint").alias("total_serious_injuries"))
    return out.orderBy(F.col("crashyear").asc_nulls_first())


def injury_totals(star: Star) -> DataFrame:
    return star.fact().agg(
        F.sum("fatalcount").cast("bigint").alias("fatal"),
        F.sum("seriousinjurycount").cast("bigint").alias("serious"),
        F.sum("minorinjurycount").cast("bigint").alias("minor"),
    )


def crashes_by_weather_light(star: Star) -> DataFrame:
    out = _by_attr_counts(star, star.fact(), "dim_weather", "weather_id", ["weathera", "light"], "crash_count")
    return _most_first(out, "crash_count", ["weathera", "light"])


def _count_matching(star: Star, dim_name: str, id_col: str, cond, out: str) -> DataFrame:
    """Facts whose dimension row satisfies ``cond``: a semi-join on the matching ids."""
    ids = star.dim(dim_name).filter(cond).select(id_col)
    return star.fact().join(ids, id_col, "left_semi").agg(F.count(F.lit(1)).alias(out))


def night_crashes(star: Star) -> DataFrame:
    return _count_matching(star, "dim_weather", "weather_id", F.col("light") == "Dark", "night_crashes")


def crashes_by_speed_limit(star: Star) -> DataFrame:
    out = _by_attr_counts(star, star.fact(), "dim_road", "road_id", ["speedlimit"], "crashes")
    return _most_first(out, "crashes", ["speedlimit"])


def crashes_by_road_surface(star: Star) -> DataFrame:
    out = _by_attr_counts(star, star.fact(), "dim_road", "road_id", ["roadsurface"], "crashes")
    return _most_first(out, "crashes", ["roadsurface"])


def bus_crashes(star: Star) -> DataFrame:
    return _count_matching(star, "dim_vehicle", "vehicle_id", F.col("bus") > 0, "bus_crashes")


def vehicle_totals(star: Star) -> DataFrame:
    per_id = _per_id(star.fact(), "vehicle_id", _n=F.count(F.lit(1)))
    joined = _with_dim(
        star, per_id, "dim_vehicle", "vehicle_id", ["carstationwagon", "motorcycle", "bus", "othervehicletype"]
    )
    return joined.agg(
        F.sum(F.col("carstationwagon") * F.col("_n")).cast("bigint").alias("cars"),
        F.sum(F.col("motorcycle") * F.col("_n")).cast("bigint").alias("motorcycles"),
        F.sum(F.col("bus") * F.col("_n")).cast("bigint").alias("buses"),
        F.sum(F.col("othervehicletype") * F.col("_n")).cast("bigint").alias("others"),
    )


def crashes_by_year(star: Star) -> DataFrame:
    out = _by_attr_counts(star, star.fact(), "dim_date", "date_id", ["crashyear"], "total_crashes")
    return out.orderBy(F.col("crashyear").asc_nulls_first())


def crashes_by_financial_year(star: Star) -> DataFrame:
    out = _by_attr_counts(star, star.fact(), "dim_date", "date_id", ["crashfinancialstartyear"], "crash_count")
    return out.orderBy(F.col("crashfinancialstartyear").asc_nulls_first())


def fatal_crashes_by_weather(star: Star) -> DataFrame:
    fatal = star.fact().filter(F.col("fatalcount") > 0)
    out = _by_attr_counts(star, fatal, "dim_weather", "weather_id", ["weathera"], "fatal_crashes")
    return _most_first(out, "fatal_crashes", ["weathera"])


def serious_injuries_by_road_character(star: Star) -> DataFrame:
    per_id = _per_id(star.fact(), "road_id", _s=F.sum("seriousinjurycount"))
    joined = _with_dim(star, per_id, "dim_road", "road_id", ["roadcharacter"])
    out = joined.groupBy("roadcharacter").agg(F.sum("_s").cast("bigint").alias("serious_injuries"))
    return out.orderBy(F.col("serious_injuries").desc_nulls_last(), F.col("roadcharacter").asc_nulls_first())


def avg_injuries_per_crash(star: Star) -> DataFrame:
    total = F.col("fatalcount") + F.col("seriousinjurycount") + F.col("minorinjurycount")
    return star.fact().agg(F.avg(total).cast("double").alias("avg_injuries_per_crash"))


def roadworks_percentage(star: Star) -> DataFrame:
    per_id = _per_id(star.fact(), "road_id", _n=F.count(F.lit(1)))
    joined = _with_dim(star, per_id, "dim_road", "road_id", ["roadworks"])
    at_works = F.sum(F.when(F.col("roadworks") == 1, F.col("_n")).otherwise(F.lit(0)))
    # Hundredths of a percent in whole numbers, so that exact halves round up.
    counted = joined.agg(at_works.alias("works"), F.sum("_n").alias("n"))
    return counted.selectExpr("CAST((20000 * works + n) DIV nullif(2 * n, 0) AS double) / 100 AS percent_with_roadworks")


# The periodic reports, each with its number of leading key columns.
PERIODIC = {
    severity_distribution: 1,
    top_fatal_locations: 1,
    serious_injuries_by_year: 1,
    injury_totals: 0,
    crashes_by_weather_light: 2,
    night_crashes: 0,
    crashes_by_speed_limit: 1,
    crashes_by_road_surface: 1,
    bus_crashes: 0,
    vehicle_totals: 0,
    top_crash_locations: 1,
    top_serious_injury_locations: 1,
    crashes_by_year: 1,
    crashes_by_financial_year: 1,
    fatal_crashes_by_weather: 1,
    serious_injuries_by_road_character: 1,
    avg_injuries_per_crash: 0,
    roadworks_percentage: 0,
}


def all_periodic(star: Star) -> DataFrame:
    """All periodic reports from one version of the star, a row per report row and measure."""
    fixed, parts = star.pinned(), []
    for report, keys in PERIODIC.items():
        found = report(fixed)
        groups = [F.col(c).cast("string") for c in found.columns[:keys]] + [F.lit(None).cast("string")] * (2 - keys)
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in found.columns[keys:]])
        parts.append(found.select(F.lit(report.__name__).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(measures)))
    return reduce(DataFrame.unionByName, parts)


# ---- further reports on the same star ---------------------------------------


def fatal_share_by_speed_limit(star: Star) -> DataFrame:
    per_id = _per_id(
        star.fact(),
        "road_id",
        _n=F.count(F.lit(1)),
        _f=F.count(F.when(F.col("fatalcount") > 0, F.lit(1))),
    )
    joined = _with_dim(star, per_id, "dim_road", "road_id", ["speedlimit"])
    out = joined.groupBy("speedlimit").agg(
        F.sum("_n").cast("bigint").alias("crashes"), F.sum("_f").cast("bigint").alias("fatal_crashes")
    )
    return out.select(
        "speedlimit", "crashes", "fatal_crashes", (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share")
    ).orderBy(F.col("speedlimit").asc_nulls_first())


def injury_share_by_weather_light(star: Star) -> DataFrame:
    per_id = _per_id(
        star.fact(),
        "weather_id",
        _n=F.count(F.lit(1)),
        _i=F.count(F.when(F.col("anyinjury") == 1, F.lit(1))),
    )
    joined = _with_dim(star, per_id, "dim_weather", "weather_id", ["weathera", "light"])
    out = joined.groupBy("weathera", "light").agg(
        F.sum("_n").cast("bigint").alias("crashes"), F.sum("_i").cast("bigint").alias("injury_crashes")
    )
    return out.select(
        "weathera",
        "light",
        "crashes",
        "injury_crashes",
        (F.col("injury_crashes") / F.col("crashes")).alias("injury_share"),
    ).orderBy("weathera", "light")


def _per_year(star: Star, **aggs) -> DataFrame:
    per_id = _per_id(star.fact(), "date_id", **aggs)
    return _with_dim(star, per_id, "dim_date", "date_id", ["crashyear"])


def crashes_year_over_year(star: Star) -> DataFrame:
    yearly = _per_year(star, _n=F.count(F.lit(1))).groupBy("crashyear").agg(
        F.sum("_n").cast("bigint").alias("crashes")
    )
    previous = yearly.select((F.col("crashyear") + 1).alias("crashyear"), F.col("crashes").alias("previous_crashes"))
    out = yearly.join(previous, "crashyear", "left")
    return out.select(
        "crashyear",
        "crashes",
        "previous_crashes",
        (F.col("crashes") - F.col("previous_crashes")).cast("bigint").alias("change"),
    ).orderBy("crashyear")


def rolling_serious_injuries(star: Star) -> DataFrame:
    """Three-year trailing sums: each year's total is added to itself and the next two years."""
    yearly = _per_year(star, _s=F.sum("seriousinjurycount")).groupBy("crashyear").agg(
        F.sum("_s").alias("serious")
    )
    lag = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))
    shifted = yearly.select("crashyear", "serious", lag.alias("_lag")).select(
        (F.col("crashyear") + F.col("_lag")).alias("crashyear"), "serious"
    )
    window_sums = shifted.groupBy("crashyear").agg(F.sum("serious").alias("_s3"))
    out = yearly.join(window_sums, "crashyear")
    return out.select(
        "crashyear",
        F.coalesce(F.col("serious"), F.lit(0)).cast("bigint").alias("serious_1yr"),
        F.coalesce(F.col("_s3"), F.lit(0)).cast("bigint").alias("serious_3yr"),
    ).orderBy("crashyear")


def top_locations_per_year(star: Star, k: int = 3) -> DataFrame:
    """Per year, the k roads with most crashes."""
    pairs = star.fact().groupBy("date_id", "location_id").agg(F.count(F.lit(1)).alias("_n"))
    dates = star.dim("dim_date").select("date_id", "crashyear")
    locs = star.dim("dim_location").select("location_id", "crashlocation1")
    counts = (
        pairs.join(dates, "date_id")
        .join(locs, "location_id")
        .groupBy("crashyear", "crashlocation1")
        .agg(F.sum("_n").cast("bigint").alias("crashes"))
    )
    order = [F.col("crashes").desc(), F.col("crashlocation1").asc()]
    ranked = top_k_per_group(counts, ["crashyear"], order, k, salt_col="crashlocation1")
    return ranked.select("crashyear", "rank", "crashlocation1", "crashes").orderBy("crashyear", "rank")
