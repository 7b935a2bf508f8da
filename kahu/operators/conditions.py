"""Which conditions go with fatal crashes, and which missing attributes hide crashes from the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kahu.operators.star import fact_rows
from kahu.schemas import STAR_KEYS
from kahu.sources.tables import write_stage

CONDITIONS = ["weathera", "light", "speedlimit", "roadsurface", "roadcharacter", "roadworks", "trafficcontrol"]
#: A combination is reported when at least one fact in so many matches it.
ONE_IN = 100


def fatal_combinations(crash: DataFrame) -> DataFrame:
    """Every combination of one to seven conditions that at least 1% of the facts match.

    Columns left open are NULL. A combination can only be common if each of its values is,
    and at most a hundred values of a column are. So facts are first counted per full set of
    conditions, rare values are then blanked, which leaves few different sets, and only these
    are counted for all combinations.
    """
    fatal = F.count(F.when(F.col("fatalcount") > 0, F.lit(1)))
    sets = write_stage(fact_rows(crash).groupBy(*CONDITIONS).agg(F.count(F.lit(1)).alias("crashes"), fatal.alias("fatal_crashes")), "condition-sets")
    facts, fatal_facts = sets.agg(F.coalesce(F.sum("crashes"), F.lit(0)), F.coalesce(F.sum("fatal_crashes"), F.lit(0))).first()
    enough = F.sum("crashes") * ONE_IN >= facts

    common = {}
    for name in CONDITIONS:
        common[name] = [r[0] for r in sets.groupBy(name).agg(enough.alias("enough")).filter("enough").select(name).collect()]
    blanked = sets.select(*[F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in CONDITIONS], "crashes", "fatal_crashes")
    few = blanked.groupBy(*CONDITIONS).agg(F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"))
    combined = few.cube(*CONDITIONS).agg(
        F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"), *[F.grouping(c).alias(f"_{c}") for c in CONDITIONS]
    )
    # A fixed column without a value stands for rare values; all columns open is no combination.
    for name in CONDITIONS:
        combined = combined.filter((F.col(f"_{name}") == 1) | F.col(name).isNotNull())
    fixed = combined.filter(sum(F.col(f"_{c}") for c in CONDITIONS) < len(CONDITIONS)).filter(F.col("crashes") * ONE_IN >= facts)
    share = F.col("fatal_crashes") / F.col("crashes")
    lift = share / F.lit(fatal_facts / facts) if fatal_facts else F.lit(None).cast("double")
    return fixed.select(*CONDITIONS, "crashes", "fatal_crashes", share.alias("fatal_share"), lift.alias("lift"))


def missing_from_star(crash: DataFrame) -> DataFrame:
    """Crashes without a fact row, per set of star keys that are NULL in them."""
    missing = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in STAR_KEYS])
    # One row per set of keys, so the total needs no second scan.
    sets = crash.groupBy(missing.alias("missing_keys")).agg(
        F.count(F.lit(1)).alias("crashes"), F.count(F.when(F.col("fatalcount") > 0, F.lit(1))).alias("fatal_crashes")
    )
    shared = sets.withColumn("share_of_crashes", F.col("crashes") / F.sum("crashes").over(Window.partitionBy()))
    return shared.filter("missing_keys != ''")
