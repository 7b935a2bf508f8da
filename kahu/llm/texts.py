"""Shared plumbing: exact column choice, per-text scans in Arrow batches, written stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kahu.workspace import fresh_dir

# Texts held as Python objects at a time.
ROWS_AT_ONCE = 256

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of a result column, also of arrays and structs."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind])
    return ARROW_TYPES[kind.simpleString()]


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Just these columns, by exact name.

    Works beside columns whose names differ only in case, and takes the first of
    several columns with one name.
    """
    places = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return places.select(*[F.col(f"c{df.columns.index(n)}").alias(n) for n in names])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def scan_texts(docs: DataFrame, text: str, make_scan: Callable[[], Callable], result: str, name: str) -> DataFrame:
    """``docs`` with one struct column more: what a scan finds in each text.

    ``make_scan()`` runs once per task and returns the function from a few texts
    (None where null) to as many dicts with the fields of ``result``, a DDL string.
    Rows stream through, so memory follows the longest texts.
    """
    fields = T.StructType.fromDDL(result)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, fields)])
    kind, place = arrow_type(fields), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = make_scan()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = pa.array(scan(part.column(place).to_pylist()), type=kind)
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    return docs.mapInArrow(run, schema)


def one_by_one(scan: Callable[[str | None], dict]) -> Callable[[list], list]:
    """A scan of single texts as a scan of a few."""
    return lambda texts: [scan(text) for text in texts]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs later steps nothing that was
    written, and a step that is read twice is computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    # Columns are stored by place: Parquet takes no names that differ only in case.
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    plain.write.parquet(path)
    return df.sparkSession.read.schema(plain.schema).parquet(path).toDF(*df.columns)


def crc_of_id(doc_id: str) -> F.Column:
    """CRC-32 of a document id's text, to split documents the same way everywhere; 0 for no id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0))
