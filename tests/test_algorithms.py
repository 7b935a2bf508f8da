"""Distributed numbering and salted top-k against plain Python on skewed, made-up input."""

import random

from pyspark.sql import functions as F

from kahu.operators.dimension import number_tuples
from kahu.operators.reports import top_k_per_group


def _sort_key(t):
    # Ascending, NULL first, text in code-point order, earlier columns first.
    return tuple((v is not None, v.encode("utf-32-be") if isinstance(v, str) else v) for v in t)


def test_dense_ids_follow_key_order_across_partitions(spark):
    rnd = random.Random(7)
    names = [None, "", " A", "A", "a", "Ā", "Z", "😀", "B\tC"] + [f"R{i}" for i in range(300)]
    rows = {(rnd.choice(names), rnd.choice([None, 1, 2, 3, -5])) for _ in range(2000)}
    df = spark.createDataFrame(sorted(rows, key=_sort_key), "k1 string, k2 bigint").repartition(13)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {(r.k1, r.k2): r.id for r in number_tuples(df, ["k1", "k2"], "id", start=5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = {t: i + 5 for i, t in enumerate(sorted(rows, key=_sort_key))}
    assert got == expected


def test_salted_top_k_on_a_dominant_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"road{i:04d}", rnd.randint(1, 50)) for i in range(3000)]
    rows += [("cold", f"road{i:04d}", rnd.randint(1, 5)) for i in range(40)]
    rows += [("tiny", "only", 1)]
    df = spark.createDataFrame(rows, "g string, road string, n bigint")
    order = [F.col("n").desc(), F.col("road").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 3, salt_col="road").select("g", "rank", "road", "n").collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, i + 1, r[1], r[2]) for i, r in enumerate(members)]
    assert got == sorted(expected)
