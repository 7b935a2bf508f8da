"""Reading announced files directly gives the same crash rows as the line table."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_SCHEMA
from kahu.sources.lines import FolderLines, ShelvedLines, TableLines, folder_lines
from kahu.streaming import loaders as LD
from kahu.streaming.io import read_batches, stream_table
from kahu.workspace import fresh_dir


def test_folder_lines_match_table_lines(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/crash_csv_lines.parquet").to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    chosen = sorted(by_file)[:3]
    folder = fresh_dir(spark, "test-folder-files")
    local = folder.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    table_rows, paths = [], []
    for i, name in enumerate(chosen):
        target = f"{local}/file_{i}.csv"
        lines = [line for _, line in sorted(by_file[name])]
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write("\r\n".join(lines) + ("\r\n" if i % 2 else ""))
        paths.append(target)
        table_rows += [(target, n + 1, line) for n, line in enumerate(lines)]
    # Made-up notifications for the test: one file announced twice, one path missing.
    when = dt.datetime(2025, 1, 1)
    notices = [(i, "crash-files", when + dt.timedelta(minutes=i), json.dumps({"gcs_path": p}).encode()) for i, p in enumerate(paths)]
    notices.append((10, "crash-files", when, json.dumps({"gcs_path": paths[0]}).encode()))
    notices.append((11, "crash-files", when, json.dumps({"gcs_path": f"{local}/missing.csv"}).encode()))
    notice_dir = fresh_dir(spark, "test-folder-notices")
    spark.createDataFrame(notices, "message_id bigint, topic string, publish_time timestamp, payload binary").write.parquet(notice_dir)
    table = spark.createDataFrame(table_rows, "path string, line_no bigint, line string")

    results = []
    # Small splits, so each file is read as several parts and numbered across them.
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    shelved = ShelvedLines(spark, fresh_dir(spark, "test-shelved-lines"), shelves=5)
    shelved.store(table)
    for source in [TableLines(table), shelved, FolderLines(spark)]:
        run = fresh_dir(spark, "test-folder-run")
        LD.load_crash_files(stream_table(spark, notice_dir), source, f"{run}/t", f"{run}/r", f"{run}/d", f"{run}/ck")
        loaded = read_batches(spark, f"{run}/t", CRASH_SCHEMA).select(*CRASH_COLUMN_NAMES)
        rejected = read_batches(spark, f"{run}/r", LD.REJECT_SCHEMA).select("message_id", "path", "line_no", "reason")
        results.append((sorted(map(repr, loaded.collect())), sorted(map(repr, rejected.collect()))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert results[0] == results[1] == results[2]
    assert len(results[0][0]) > 0


def test_file_names_are_taken_literally(spark):
    folder = fresh_dir(spark, "test-odd-names")
    local = folder.replace("file:", "")
    os.makedirs(local)
    names = ["data_b c.csv", "data_50%25.csv", "data_{a,b}.csv", "data_[x]*?.csv", "data_é+&.csv"]
    for name in names:
        with open(f"{local}/{name}", "w", encoding="utf-8") as out:
            out.write(f"first of {name}\nsecond\n")
    paths = spark.createDataFrame([(i, f"{folder}/{name}") for i, name in enumerate(names)], "message_id bigint, path string")
    found = sorted((r.message_id, r.line_no, r.line) for r in FolderLines(spark).for_paths(paths).collect())
    assert found == [x for i, name in enumerate(names) for x in ((i, 1, f"first of {name}"), (i, 2, "second"))]
    addresses = spark.createDataFrame([(i, f"file:{local}/{name}") for i, name in enumerate(names)], "message_id bigint, path string")
    joined = TableLines(folder_lines(spark, folder)).for_paths(addresses)
    assert sorted((r.message_id, r.line_no, r.line) for r in joined.collect()) == found


def test_a_batch_reads_only_the_shelves_of_its_files(spark):
    rows = [(f"gs://b/{i}.csv", n, f"line {n} of {i}") for i in range(200) for n in (1, 2, 3)]
    source = ShelvedLines(spark, fresh_dir(spark, "test-shelves"), shelves=50)
    assert not source.stored()
    source.store(spark.createDataFrame(rows, "path string, line_no bigint, line string"))
    assert source.stored()
    # One file named twice, one that never landed, and a notice without a path.
    named = [(1, "gs://b/7.csv"), (2, "gs://b/7.csv"), (3, "gs://b/none.csv"), (4, None)]
    found = source.for_paths(spark.createDataFrame(named, "message_id bigint, path string"))
    assert sorted(map(tuple, found.collect())) == [(m, "gs://b/7.csv", n, f"line {n} of 7") for m in (1, 2) for n in (1, 2, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [shelf" in plan
