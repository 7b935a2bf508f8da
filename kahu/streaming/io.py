"""Stream sources and replay-safe micro-batch sinks.

Sources: any landed table (a Parquet file or folder) read as a file stream, in
deployment the message bus itself (a Kafka source gives the same ``value``
bytes). The stream's checkpoint records which files were consumed, so a restart
resumes where it stopped.

Sinks: tables stay plain Parquet folders, which any number of streams and other
writers append to. ``foreachBatch`` may replay a micro-batch after a failure, so
a batch is first written whole beside the table's files, under a name made of the
stream's checkpoint and the batch number, and its files are then moved into the
table. A replay finds the batch written and only moves what is left. Nothing that
another stream, an earlier checkpoint or a batch job wrote is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kahu.workspace import file_names, path_exists, rename, signature


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table as a stream, with the table's own schema."""
    schema = spark.read.parquet(path).schema
    # A file that lands late with an old modification time must still be read.
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if _is_file(spark, path):
        # The file source watches folders; a one-name glob watches just this file.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# How old (by modification time, relative to the newest file seen) a newly
# listed file may be and still be picked up by a running stream.
MAX_FILE_AGE = "3650d"
# Written batches wait here, inside the table's folder; Spark's readers skip names that begin so.
BATCHES = "_batches"


class BatchSink:
    """Appends the micro-batches of one stream, each exactly once.

    The checkpoint names the stream: a new checkpoint is a new writer.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.writer = spark, signature(checkpoint.rstrip("/"))

    def append(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Add a batch to a table, which is created if it is missing."""
        ready = f"{table}/{BATCHES}/{self.writer}-{batch_id}"
        if not path_exists(self.spark, ready):
            written = f"{ready}-{uuid.uuid4().hex}"
            df.write.parquet(written)
            rename(self.spark, written, ready)
        for name in file_names(self.spark, ready):
            if not name.startswith(("_", ".")):
                rename(self.spark, f"{ready}/{name}", f"{table}/{self.writer}-{batch_id}-{name}")


def provision_table(spark: SparkSession, schema, path: str) -> None:
    """Create an empty table, so loaders that never create one can run."""
    spark.createDataFrame([], schema).write.parquet(path)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that streams append to; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_available(writer, checkpoint: str, every: str | None = None):
    """Start a streaming query on its checkpoint.

    With ``every`` unset, process everything available now, wait, and stop (a
    one-off or externally scheduled run). With ``every`` (e.g. ``"10 minutes"``),
    keep running on that processing-time schedule and return the running query.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return None
