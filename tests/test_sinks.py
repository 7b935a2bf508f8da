"""Batch sinks: append and create, append to existing tables only, replace."""

import pytest

from kahu.sources.tables import MissingTableError, append_create, append_existing, current_version, replace_table
from kahu.workspace import fresh_dir, path_exists


def test_append_modes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    target = f"{fresh_dir(spark, 'test-sinks')}/t"
    with pytest.raises(MissingTableError):
        append_existing(spark, df, target)
    assert not path_exists(spark, target)
    append_create(df, target)
    append_existing(spark, df.select("v", "id"), target)
    assert spark.read.parquet(target).count() == 4


def test_replacements_are_versions(spark):
    path = f"{fresh_dir(spark, 'test-replace')}/t"
    assert current_version(spark, path) is None
    replace_table(spark.range(5), path)
    early = spark.read.parquet(current_version(spark, path))
    failing = spark.range(9).selectExpr("CASE WHEN id < 8 THEN id ELSE raise_error('made up for the test') END AS id")
    with pytest.raises(Exception):
        replace_table(failing, path)
    assert spark.read.parquet(current_version(spark, path)).count() == 5
    replace_table(spark.range(7), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 7
    # What was read before a replacement stays whole.
    assert early.count() == 5
