"""Star schema over the crash table: five dimensions and a crash fact table.

Dimensions keep every distinct natural-key tuple, NULLs included, with a dense
id. The fact table swaps each crash's fifteen natural-key columns for the five
ids with plain equality joins, so a crash with any NULL key has no fact row;
duplicates stay, since crash rows have no key.

All six tables are built from one snapshot: the crash DataFrame is created
once, so its file listing is fixed, and every table is derived from it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kahu.functions.severity import derived_severity
from kahu.operators.dimension import ROWS, dimension, number_tuples
from kahu.schemas import CRASH_SCHEMA, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, MEASURES, STAR_KEYS
from kahu.sources.tables import current_version, replace_table

# A dimension is broadcast into the fact join only below both bounds, checked
# on the written table; larger ones go through a shuffle join, where adaptive
# execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def all_keys_present(keys: list[str] = STAR_KEYS) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def fact_rows(crash: DataFrame) -> DataFrame:
    """Crashes that join every dimension: all fifteen star keys non-NULL."""
    return crash.filter(all_keys_present())


def build_dimension(crash: DataFrame, name: str, count_rows: bool = False) -> DataFrame:
    id_col, keys = DIMENSIONS[name]
    source = crash.filter(F.col("crashyear").isNotNull()) if name == "dim_date" else crash
    return dimension(source, keys, id_col, count_rows)


def write_dimension(crash: DataFrame, name: str, star: "Star") -> None:
    """Write a dimension and, beside it, its crash rows per id (used to spot hot keys)."""
    id_col, keys = DIMENSIONS[name]
    built = build_dimension(crash, name, count_rows=True)
    replace_table(built.select(id_col, *keys), star.path(name))
    replace_table(built.select(id_col, ROWS), star.path(f"{name}{ROWS}"))


def table_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def join_side(spark: SparkSession, dim: DataFrame, path: str | None) -> tuple[DataFrame, bool]:
    """Broadcast a written dimension only when its size is proven small."""
    if path is None:
        return dim, False
    if table_bytes(spark, path) <= BROADCAST_MAX_BYTES and dim.count() <= BROADCAST_MAX_ROWS:
        return F.broadcast(dim), True
    return dim, False


# Sampling rate and share of sampled rows that make a key "hot" for the salted
# join. At most 1 / HOT_SHARE keys can be hot, which bounds what is broadcast.
HOT_SAMPLE = 0.01
HOT_SHARE = 0.01
# A hot key's rows are spread over as many join partitions as hold this many rows each.
ROWS_PER_SALT = 1_000_000


def salts_for(count: Column) -> Column:
    """How many salts a key of so many rows gets."""
    return F.ceil(count / ROWS_PER_SALT).cast("int").alias("_salts")


def hot_keys(rows: DataFrame, keys: list[str], fraction: float = HOT_SAMPLE, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of a Bernoulli sample of the rows (at most 1/share keys), with their salts."""
    sampled = rows.select(*keys).sample(withReplacement=False, fraction=fraction, seed=11)
    counts = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = sampled.count()
    return counts.filter(F.col("_n") >= F.lit(max(1.0, share * total))).select(*keys, salts_for(F.col("_n") / fraction))


def hot_keys_from_counts(dim: DataFrame, rows_per_id: DataFrame, keys: list[str], share: float = HOT_SHARE) -> DataFrame:
    """Keys whose counted crash rows reach ``share`` of all rows (at most 1/share keys), with their salts."""
    id_col = dim.columns[0]
    total = rows_per_id.agg(F.sum(ROWS)).first()[0] or 0
    heavy = rows_per_id.filter(F.col(ROWS) >= F.lit(max(1.0, share * total))).select(id_col, salts_for(F.col(ROWS)))
    return dim.join(F.broadcast(heavy), id_col).select(*keys, "_salts")


def salted_join(rows: DataFrame, dim: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Inner equi-join of many rows with a large dimension, salting hot keys.

    ``hot`` holds the hot keys and how many salts each has (``_salts``). Their rows
    get one of these from a seeded random number (a recomputed partition draws the
    same salts) and their dimension rows are replicated once per salt; everything else
    has salt 0. The join on (keys, salt) spreads each hot key over that many
    partitions in one shuffle. The result equals ``rows.join(dim, keys)``.
    """
    flagged = F.broadcast(hot)
    salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(flagged, keys, "left").withColumn("_salt", (F.rand(29) * salts).cast("int")).drop("_salts")
    copies = F.explode(F.sequence(F.lit(0), salts - 1))
    salted_dim = dim.join(flagged, keys, "left").withColumn("_salt", copies).drop("_salts")
    return salted_rows.join(salted_dim, [*keys, "_salt"], "inner").drop("_salt")


def build_fact(
    spark: SparkSession,
    crash: DataFrame,
    dims: dict[str, DataFrame],
    dim_paths: dict[str, str] | None = None,
    rows_per_id: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Fact rows with five surrogate ids and the four injury measures.

    Hot keys of a dimension too large to broadcast come from its counted rows
    per id when given, else from a sample of the crash rows.
    """
    rows = fact_rows(crash).select(*STAR_KEYS, *MEASURES)
    sides = {}
    for name in DIMENSIONS:
        sides[name] = join_side(spark, dims[name], (dim_paths or {}).get(name))
    # Broadcast joins first (no shuffle), then salted shuffle joins for large dimensions.
    for name in sorted(DIMENSIONS, key=lambda n: not sides[n][1]):
        _, keys = DIMENSIONS[name]
        side, broadcast = sides[name]
        if broadcast:
            rows = rows.join(side, keys, "inner")
        else:
            if rows_per_id and name in rows_per_id:
                hot = hot_keys_from_counts(side, rows_per_id[name], keys).checkpoint(eager=True)
            else:
                hot = hot_keys(fact_rows(crash), keys).checkpoint(eager=True)
            rows = salted_join(rows, side, keys, hot)
    return rows.select(*FACT_COLUMNS)


def label_facts(fact: DataFrame) -> DataFrame:
    """The training table: every fact row with its derived severity label."""
    return fact.select(*FACT_COLUMNS, derived_severity().alias("crashseverity"))


# Fact rows are stored in one partition per load: the full build, then one per
# merged batch, so replaying a batch overwrites exactly its own rows.
FULL_BUILD = "full"


@dataclass
class Star:
    """The managed tables of a written star schema."""

    spark: SparkSession
    root: str
    versions: dict[str, str | None] = field(default_factory=dict)

    def pinned(self) -> "Star":
        """This star with the versions that its tables have now, whatever replaces them later."""
        return Star(self.spark, self.root, {name: self.version(name) for name in [*DIMENSIONS, "fact_crash"]})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, name: str) -> str | None:
        """The folder of a table's current version."""
        return self.versions[name] if name in self.versions else current_version(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        folder = self.version(name)
        if folder is None:
            raise RuntimeError(f"table was never written: {self.path(name)}")
        return self.spark.read.parquet(folder)

    def fact(self) -> DataFrame:
        # Read with the known schema: a star of no facts has no batch folders.
        schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.version("fact_crash")).select(*FACT_COLUMNS)

    def dim(self, name: str) -> DataFrame:
        return self.table(name)

    def rows_per_id(self) -> dict[str, DataFrame]:
        """The counted crash rows per id of each dimension, where they were written."""
        return {name: self.table(f"{name}{ROWS}") for name in DIMENSIONS if self.version(f"{name}{ROWS}")}

    def complete(self) -> bool:
        return self.version("fact_crash") is not None


def write_fact_batch(fact: DataFrame, star: "Star", batch_id: str, whole: bool) -> None:
    """Write fact rows as one batch partition; ``whole`` makes them a new version without any other batch."""
    rows, folder = fact.withColumn("batch", F.lit(batch_id)), star.version("fact_crash")
    if whole or folder is None:
        replace_table(rows, star.path("fact_crash"), "batch")
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def write_star(spark: SparkSession, crash: DataFrame, root: str) -> Star:
    """Rebuild all five dimensions, then the fact table, from one crash snapshot.

    The five dimension builds are independent jobs, so they are submitted
    together and Spark's scheduler runs their stages side by side.
    """

    star = Star(spark, root)
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        builds = [pool.submit(write_dimension, crash, name, star) for name in DIMENSIONS]
        for build in builds:
            build.result()
    dims = {name: star.dim(name) for name in DIMENSIONS}
    paths = {name: star.version(name) for name in DIMENSIONS}
    write_fact_batch(build_fact(spark, crash, dims, paths, star.rows_per_id()), star, FULL_BUILD, whole=True)
    return star


def write_training_data(star: Star) -> DataFrame:
    replace_table(label_facts(star.fact()), star.path("training_data"))
    return star.table("training_data")


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def refresh_dimension(existing: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Existing rows and ids unchanged; unseen tuples numbered after the maximum id.

    The new tuples are numbered in ascending key order, so replaying the same
    batch finds nothing new and changes nothing.
    """
    id_col, keys = DIMENSIONS[name]
    source = batch.filter(F.col("crashyear").isNotNull()) if name == "dim_date" else batch
    candidates = source.select(*keys).distinct()
    unseen = candidates.join(existing.select(*keys), null_safe_match(candidates, existing, keys), "left_anti")
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    added = number_tuples(unseen, keys, id_col, start=max_id + 1)
    return existing.select(id_col, *keys).unionByName(added)


def _existing_dimension(spark: SparkSession, star: Star, name: str) -> DataFrame:
    """A written dimension, or an empty one with the right columns when none exists yet."""
    if star.version(name):
        return star.dim(name)
    id_col, keys = DIMENSIONS[name]
    key_types = {f.name: f.dataType for f in CRASH_SCHEMA.fields}
    schema = T.StructType([T.StructField(id_col, T.LongType())] + [T.StructField(k, key_types[k]) for k in keys])
    return spark.createDataFrame([], schema)


def refresh_star(spark: SparkSession, star: Star, batch: DataFrame, batch_id: str) -> Star:
    """Merge a batch of new crashes into a written (or still empty) star without renumbering.

    Each dimension is rewritten as old rows plus newly numbered tuples (old ids
    never change); the batch's fact rows land in their own ``batch=`` partition,
    overwritten on a replay so a rerun adds nothing twice.
    """
    for name in DIMENSIONS:
        existing = _existing_dimension(spark, star, name).checkpoint(eager=True)
        refreshed = refresh_dimension(existing, batch, name).checkpoint(eager=True)
        replace_table(refreshed.coalesce(1) if refreshed.isEmpty() else refreshed, star.path(name))
    dims = {name: star.dim(name) for name in DIMENSIONS}
    paths = {name: star.version(name) for name in DIMENSIONS}
    write_fact_batch(build_fact(spark, batch, dims, paths), star, batch_id, whole=False)
    return star
