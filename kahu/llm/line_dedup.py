"""Removing passages of whole lines that repeat across or within documents.

Every line gets a number, a document is a sequence of line numbers, and a suffix array
over all sequences, built by prefix doubling, brings equal runs of lines together:
ranks of single lines give ranks of runs of two, those of four, and so on. Ranks are
dense and in order, so positions sorted by rank are the suffixes sorted by their
first lines. Positions of one rank are an interval whose common prefix is at least
as long as the run. A position whose line or run occurs once leaves the array, and
with it most of the text.

A repeated run counts from ``min_words`` words on. For each position, the shortest
run from it with so many words depends on the lines alone, and two overlapping ranks
name it exactly; so does the shortest run that ends there. Where an interval holds an
earlier position, the lines of the later run are deleted. These runs together cover
every maximal repeated run of enough words, and the first copy of each line stays.

Lines are compared without outer blanks; lines without any other character are
skipped in the sequences and always stay.

Edge cases: null and empty texts stay as they are. Documents are told apart by id and
text, so rows that repeat both are one document and all get its result; the order
that decides what is earlier is by id, null first, then by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kahu.llm.texts import free_name, pick, staged
from kahu.operators.dimension import number_tuples

MIN_WORDS = 30
BLANKS = " \t\r"

DOC = ["id", "text_key"]


def line_hash(line: Column) -> list[Column]:
    """128 bits in two numbers that stand for a line."""
    return [F.xxhash64(F.lit(1), line).alias("h1"), F.xxhash64(F.lit(2), line).alias("h2")]


def sequences(docs: DataFrame) -> DataFrame:
    """One row per line with words: document, place in the sequence, line number in the text."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x, F.lit(BLANKS)).alias("own"))),
        lambda x: x["own"] != "",
    )
    cut = docs.select(*DOC, F.posexplode(lines).alias("place", "x"))
    return cut.select(*DOC, "place", "x.line", *line_hash(F.col("x.own")), F.size(F.split("x.own", r"\s+")).alias("words"))


def ranked(positions: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """``positions`` with the dense rank of their keys, null where the keys occur once."""
    counted = positions.filter(" AND ".join(f"{k} IS NOT NULL" for k in keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    numbers = number_tuples(counted.filter("n > 1").select(*keys), keys, rank)
    return positions.join(numbers, keys, "left")


def suffix_ranks(lines: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Positions of repeated lines with ranks r0, r1, ... of the runs of 1, 2, 4 ... lines from there.

    A run of so many words has at most as many lines, so doubling ends there, or where
    no run repeats.
    """
    repeated = ranked(lines, ["h1", "h2"], "r0").filter("r0 IS NOT NULL").drop("h1", "h2")
    # Rows that repeat a document give each of its places several times.
    positions = staged(repeated.distinct(), "line-ranks")
    levels = 1
    while 2**levels <= min_words:
        reach = 2 ** (levels - 1)
        ahead = Window.partitionBy(*DOC).orderBy("place").rangeBetween(reach, reach)
        pairs = positions.withColumn("next", F.max(f"r{levels - 1}").over(ahead))
        longer = staged(ranked(pairs, [f"r{levels - 1}", "next"], f"r{levels}").drop("next"), "run-ranks")
        if longer.filter(F.col(f"r{levels}").isNotNull()).isEmpty():
            break
        positions, levels = longer, levels + 1
    return positions, levels


def named_runs(positions: DataFrame, levels: int, min_words: int, forward: bool) -> DataFrame:
    """The shortest run with enough words from (or up to) each position, named by two ranks.

    A run of n lines is covered by two runs of the greatest power of two up to n, one at its
    start and one at its end.
    """
    ranks = [f"r{k}" for k in range(levels)]
    order = Window.partitionBy(*DOC).orderBy("place")
    near = order.rangeBetween(0, min_words - 1) if forward else order.rangeBetween(1 - min_words, 0)
    seen = F.sort_array(F.collect_list(F.struct("place", "line", "words", *ranks)).over(near), asc=forward)
    zero = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))

    def add(run: Column, x: Column) -> Column:
        unbroken = F.abs(x["place"] - F.col("place")) == run["lines"]
        more = F.struct((run["lines"] + 1).alias("lines"), (run["words"] + x["words"]).alias("words"))
        return F.when((run["words"] < min_words) & unbroken, more).otherwise(run)

    sized = positions.withColumn("seen", seen).withColumn("run", F.aggregate("seen", zero, add)).filter(F.col("run.words") >= min_words)
    n = F.col("run.lines")
    other = F.get("seen", n - 1)
    first, last = (F.struct("place", "line", *ranks), other) if forward else (other, F.struct("place", "line", *ranks))
    sized = sized.select(*DOC, "seen", n.alias("lines"), first["place"].alias("place"), first["line"].alias("from"), last["line"].alias("to"))
    name = F.lit(None).cast("struct<a:bigint,b:bigint>")
    for k in range(levels):
        # The run's first lines, and its last ones, as seen from where it starts.
        start = F.get("seen", F.lit(0)) if forward else F.get("seen", F.col("lines") - 1)
        end = F.get("seen", F.col("lines") - 2**k) if forward else F.get("seen", F.lit(2**k - 1))
        level = F.struct(start[f"r{k}"].alias("a"), end[f"r{k}"].alias("b"))
        name = F.when((F.col("lines") >= 2**k) & (F.col("lines") < 2 ** (k + 1)), level).otherwise(name)
    return sized.select(*DOC, "lines", "place", "from", "to", name.alias("name")).select(
        *DOC, "lines", "place", "from", "to", "name.a", "name.b"
    ).filter("a IS NOT NULL AND b IS NOT NULL")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document with later copies: the numbers of the lines to delete."""
    positions, levels = suffix_ranks(sequences(docs), min_words)
    runs = named_runs(positions, levels, min_words, True).unionByName(named_runs(positions, levels, min_words, False))
    runs = staged(runs.distinct(), "named-runs")
    where = F.struct(F.col("id").isNotNull().alias("named"), "id", "text_key", "place")
    first = runs.groupBy("lines", "a", "b").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    later = runs.join(first, ["lines", "a", "b"]).filter(where > F.col("first"))
    return later.select(*DOC, F.explode(F.sequence("from", "to")).alias("line")).groupBy(*DOC).agg(F.collect_set("line").alias("deleted"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with later copies of repeated passages deleted from text, and a column that counts their lines.

    Returns the documents and the name of that column.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    own_id, own_text = (f"c{docs.columns.index(n)}" for n in ("doc_id", "text"))
    key = F.xxhash64(own_text)
    deleted = repeated_lines(plain.select(F.col(own_id).alias("id"), key.alias("text_key"), F.col(own_text).alias("text")), min_words)
    joined = plain.join(deleted, F.col(own_id).eqNullSafe(F.col("id")) & (key == F.col("text_key")), "left")
    kept = F.filter(F.split(own_text, "\n"), lambda x, i: ~F.array_contains("deleted", i) | (F.trim(x, F.lit(BLANKS)) == ""))
    text = F.when(F.col("deleted").isNull(), F.col(own_text)).otherwise(F.array_join(kept, "\n"))
    count = free_name(docs, "deleted_lines")
    result = joined.select(
        *[(text if n == own_text else F.col(n)).alias(n) for n in names], F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted")).cast("bigint").alias(count)
    )
    return result.toDF(*docs.columns, count), count


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its text without later copies of repeated passages, and how many lines went."""
    result, count = without_repeated_lines(pick(docs, "doc_id", "text"), min_words)
    return result.select("doc_id", "text", count)


def keep_first_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated passages deleted, with all their columns.

    ``n_chars`` follows the text. A document that consisted of such copies only is dropped.
    """
    result, count = without_repeated_lines(docs, min_words)
    # By place, as other columns may have the same names in another case.
    places = [f"c{i}" for i in range(len(docs.columns))]
    text = places[docs.columns.index("text")]
    kept = result.toDF(*places, count).filter((F.col(count) == 0) | (F.trim(text, F.lit(" \t\r\n")) != "")).drop(count)
    if "n_chars" in docs.columns:
        kept = kept.withColumn(places[docs.columns.index("n_chars")], F.length(text).cast(docs.schema["n_chars"].dataType))
    return kept.toDF(*docs.columns)
