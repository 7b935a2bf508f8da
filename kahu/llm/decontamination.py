"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

A benchmark item is known by its windows of ten consecutive words; an item of
fewer words is one window. Texts are lower-cased (A-Z only) and cut into words of
letters, digits and non-ASCII characters, so case, punctuation and line breaks
hide nothing.

The search runs over words. The last two words of the current position are
looked up in a shift table, which says how far the next possible occurrence is:
most lookups skip nearly a whole window. A shift of zero leads to the bucket of
windows that end in these two words, and a direct comparison confirms an
occurrence.

Items reach the tasks in blocks of bounded size, each block in one pass over the
documents. A pass writes what it found before the next one starts, so a large
benchmark needs more passes and not more memory. Nothing is shuffled.

Edge cases: a null or empty text has no words and is never contaminated; items
without words match nothing; rows that repeat an item's id count as one item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import free_name, one_by_one, pick, scan_texts, staged

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
# Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000

RESULT = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


class PhraseSearch:
    """Wu-Manber tables for phrases of one length."""

    def __init__(self, phrases: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for phrase, items in phrases.items():
            for end in range(self.block, length + 1):
                block = phrase[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.longest_shift), length - end)
            self.buckets.setdefault(phrase[-self.block :], {})[phrase] = items

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(end position, items) of each occurrence, in order."""
        shift, skip, block, length = self.shift, self.longest_shift, self.block, self.length
        end, stop = length, len(text)
        while end <= stop:
            last = tuple(text[end - block : end])
            step = shift.get(last, skip)
            if step:
                end += step
                continue
            items = self.buckets[last].get(tuple(text[end - length : end]))
            if items is not None:
                yield end, items
            end += 1


def searches(items: list[tuple[str, str]], window: int) -> list[PhraseSearch]:
    """One search per phrase length: the windows, and each length of shorter items."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        own = tuple(words(text))
        size = min(window, len(own))
        if size:
            for i in range(len(own) - size + 1):
                by_length.setdefault(size, {}).setdefault(own[i : i + size], set()).add(item_id)
    return [PhraseSearch(phrases, size) for size, phrases in by_length.items()]


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (item_id, text) in blocks of bounded size, read one partition at a time."""
    block: list[tuple[str, str]] = []
    size = 0
    chosen = pick(benchmark, "item_id", "text").filter(F.col("text").isNotNull())
    for row in chosen.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct ``name``: n_words, spans (word positions hit) and items.

    ``spans`` are the [start, end) ranges of words inside occurrences, and may
    overlap where several passes found them; ``items`` are the distinct ids of items
    with an occurrence, in string order.
    """
    passes, shared = [], None
    for block in item_blocks(benchmark, block_chars):
        if shared:
            docs = staged(docs, "passages-so-far")
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make_scan(shared=shared):
            tables = searches(shared.value, window)

            def scan(text: str | None) -> dict:
                own = words(text)
                spans: list[list[int]] = []
                found: set[str] = set()
                for table in tables:
                    first = True
                    for end, items in table.occurrences(own):
                        found |= items
                        start = end - table.length
                        if first or start > spans[-1][1]:
                            spans.append([start, end])
                        else:
                            spans[-1][1] = end
                        first = False
                return {"n_words": len(own), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(found)}

            return one_by_one(scan)

        passes.append(free_name(docs, f"{name}_{len(passes)}"))
        docs = scan_texts(docs, "text", make_scan, RESULT, passes[-1])
    together = F.struct(
        F.col(passes[0])["n_words"].alias("n_words"),
        F.array_sort(F.flatten(F.array(*[F.col(p)["spans"] for p in passes]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in passes])))).alias("items"),
    )
    return docs.withColumn(name, together).drop(*passes)


def words_in(spans: F.Column) -> F.Column:
    """How many positions sorted, possibly overlapping [start, end) ranges cover."""
    zero = F.struct(F.lit(0).cast("bigint").alias("reached"), F.lit(0).cast("bigint").alias("covered"))

    def add(seen: F.Column, span: F.Column) -> F.Column:
        new = F.greatest(F.lit(0).cast("bigint"), span["end"] - F.greatest(seen["reached"], span["start"]))
        return F.struct(F.greatest(seen["reached"], span["end"]).alias("reached"), (seen["covered"] + new).alias("covered"))

    return F.aggregate(spans, zero, add)["covered"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from."""
    found = find_passages(pick(docs, "doc_id", "text"), benchmark, "found", window, block_chars)
    items = F.col("found.items")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        words_in(F.col("found.spans")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(items) > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
        items.alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    name = free_name(docs, "passages")
    return find_passages(docs, benchmark, name).filter(F.size(F.col(name)["items"]) == 0).drop(name)
