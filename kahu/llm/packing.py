"""Packing documents into training sequences of a fixed number of tokens.

Each text is tokenized whole and ended with token 0. Only a document longer than a
sequence is cut, into full sequences and a rest. Full pieces fill a sequence alone;
the rest are packed as bins of items:

1. Martello-Toth reduction fixes small sets that dominate every alternative: a
   longest piece that nothing fits beside, a pair that fills a sequence exactly,
   and a pair where no third piece could be added and no longer partner fits.
   This repeats until no rule applies and leaves a smaller instance.
2. Best fit in decreasing order places the remaining pieces, each where it leaves
   least room.

Both work on counts per length, at most one per token of a sequence. Pieces are
dealt into shards of bounded size that are packed independently. They are dealt in
order of length, so each shard gets the same number of pieces of every length, give or
take one, and packs as well as the whole would. Token counts are written before packing, so texts are
tokenized once.

The tokenizer drops white space, so a text's tokens are those of its chunks between
white space in turn, and each Python worker keeps the ids of a bounded number of
words that it has seen.

Edge cases: null and empty texts become the single end token. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kahu.llm.texts import pick, scan_texts, staged
from kahu.operators.dimension import number_tuples

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE = 2048
END = bytes(4)
# Pieces packed together in one task.
SHARD_PIECES = 50_000
# Words whose ids a worker remembers before it starts anew.
MAX_WORDS = 1_000_000
# New words that are tokenized as one text.
JOINED_WORDS = 1_000
# Latin, Greek and Cyrillic letters that the tokenizer's normalization leaves letters: not İ, which gets a mark behind it.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ"

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint{ids}>>"
PLACED = "doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


class ChunkTokenizer:
    """Token ids of texts, with the ids of words between white space remembered.

    The distinct words of some texts are looked up once, without the punctuation
    behind them, which is a word of its own. New words of letters are tokenized many
    at a time, which is much faster than one by one: the tokenizer splits them at the
    blanks between, and each ends with the only token of its own that closes a word.
    Other words are tokenized singly.
    """

    def __init__(self, vocabulary: str, max_words: int = MAX_WORDS):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        pieces = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(pieces.values()) + 1, bool)
        self.closes[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def look_up(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct words."""
        keys = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.known.get, keys)]
        new = np.array([i for i, ids in enumerate(found) if ids is None], np.int64)
        if len(self.known) + len(new) > self.max_words:
            self.known = {}
        letters = pc.match_substring_regex(words.take(pa.array(new)), f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        joined, single = new[letters].tolist(), new[~letters].tolist()
        parts = [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        for places, encode in [*((part, self.joined_ids) for part in parts), (single, self.encode)]:
            for i, ids in zip(places, encode([keys[i].decode() for i in places]), strict=True):
                found[i] = self.known[keys[i]] = ids
        return found

    def joined_ids(self, words: list[str]) -> list[bytes]:
        joined = self.encode([" ".join(words)])[0]
        ends = (4 * (np.flatnonzero(self.closes[np.frombuffer(joined, "<u4")]) + 1)).tolist()
        if len(ends) != len(words):
            return self.encode(words)
        return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers, with the end token."""
        cut = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
        chunks = cut.values.dictionary_encode()
        words = split_marks(chunks.dictionary).dictionary_encode()
        word_ids = pa.array(self.look_up(words.dictionary), pa.large_binary()).take(words.indices)
        chunk_ids = cut_anew(word_ids, value_offsets(word_ids)[::2])
        ids = chunk_ids.take(chunks.indices)
        data = memoryview(ids.buffers()[2] or b"")
        bounds = value_offsets(ids)[cut.offsets.to_numpy()].tolist()
        return [b"".join((data[a:b], END)) for a, b in pairwise(bounds)]


def value_offsets(values: pa.Array) -> np.ndarray:
    """Where the values of a whole large string or binary array begin and end in its data."""
    return np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]


def cut_anew(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The data of a large string or binary array as other values, without a copy."""
    return pa.Array.from_buffers(values.type, len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), values.buffers()[2]])


def split_marks(chunks: pa.Array) -> pa.Array:
    """Two words for each chunk: its letters and the punctuation behind them, or the chunk and an empty one."""
    words = pc.ascii_rtrim(chunks, characters=string.punctuation)
    letters = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
    lengths = pc.binary_length(pc.if_else(letters, words, chunks)).to_numpy()
    offsets = np.repeat(value_offsets(chunks), 2)[:-1]
    offsets[1::2] += lengths
    return cut_anew(chunks, offsets)


@cache
def worker_tokenizer(vocabulary: str) -> ChunkTokenizer:
    """The tokenizer that all tasks of this Python worker share."""
    return ChunkTokenizer(vocabulary)


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str | None, sequence: int, with_ids: bool) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and ids if asked for."""

    def make_scan():
        tokenizer = worker_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

        def cut(ids: bytes) -> dict:
            pieces = []
            for start in range(0, len(ids), 4 * sequence):
                part = ids[start : start + 4 * sequence]
                piece = {"start": start // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                pieces.append(piece | ({"ids": np.frombuffer(part, "<u4").tolist()} if with_ids else {}))
            return {"pieces": pieces}

        return lambda texts: [cut(ids) for ids in tokenizer.ids(texts)]

    result = "pieces " + PIECES.format(ids=", ids: array<bigint>" if with_ids else "")
    found = scan_texts(pick(docs, "doc_id", "text"), "text", make_scan, result, "found")
    return found.select("doc_id", F.posexplode("found.pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


class Lengths:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, lengths: np.ndarray):
        values, counts = np.unique(lengths, return_counts=True)
        self.order = values.tolist()
        self.left = dict(zip(self.order, counts.tolist(), strict=True))

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.order.pop(bisect_left(self.order, length))

    def at_most(self, room: int, besides: int) -> int | None:
        """The greatest length that fits, not counting one piece of length ``besides``."""
        i = bisect_left(self.order, room + 1) - 1
        if i >= 0 and self.order[i] == besides and self.left[besides] == 1:
            i -= 1
        return self.order[i] if i >= 0 else None

    def two_smallest(self, besides: int) -> int | None:
        """The summed length of the two shortest pieces besides one of length ``besides``."""
        found: list[int] = []
        for length in self.order[:3]:
            found += [length] * min(2, self.left[length] - (length == besides))
        return sum(found[:2]) if len(found) >= 2 else None


def reduce_instance(lengths: Lengths, sequence: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fix dominating sets as (their lengths, how many of them); ``lengths`` keeps the rest.

    Each set is looked for from its longest piece. A pair that fills the sequence
    dominates, since whatever else stood beside the longest piece fits where its
    partner was. So does the longest partner when no two pieces fit together.
    """
    for longest in reversed(list(lengths.order)):
        while longest in lengths.left:
            room = sequence - longest
            partner = lengths.at_most(room, longest)
            if partner is None:
                n = lengths.left[longest] if 2 * longest > sequence else 1
                yield (longest,), n
                lengths.take(longest, n)
                continue
            smallest = lengths.two_smallest(longest)
            if partner != room and smallest is not None and smallest <= room:
                break
            if partner == longest:
                n = lengths.left[longest] // 2 if partner == room else 1
                yield (longest, longest), n
                lengths.take(longest, 2 * n)
                continue
            # Once no two of the present pieces fit, removing pieces can't make any fit.
            n = min(lengths.left[longest], lengths.left[partner])
            yield (longest, partner), n
            lengths.take(longest, n)
            lengths.take(partner, n)


def best_fit(lengths: Lengths, sequence: int) -> list[list[int]]:
    """Bins of lengths: longest first, each where least room remains."""
    bins: list[list[int]] = []
    rooms: list[int] = []
    by_room: dict[int, list[int]] = {}
    for length in reversed(lengths.order):
        for _ in range(lengths.left[length]):
            i = bisect_left(rooms, length)
            if i == len(rooms):
                room, at = sequence, len(bins)
                bins.append([])
            else:
                room = rooms[i]
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(i)
                    del by_room[room]
            bins[at].append(length)
            room -= length
            if room:
                if room not in by_room:
                    insort(rooms, room)
                    by_room[room] = []
                by_room[room].append(at)
    return bins


def place(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset) of each piece."""
    left = Lengths(lengths)
    bins = [list(group) for group, n in reduce_instance(left, sequence) for _ in range(n)]
    bins += best_fit(left, sequence)
    sizes = np.array([x for b in bins for x in b], np.int64)
    numbers = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(sizes)
    first = np.concatenate([[0], np.cumsum([sum(b) for b in bins])[:-1]]) if bins else np.zeros(0, np.int64)
    offsets = ends - sizes - first[numbers]
    # Slots and pieces meet in order of length: equal lengths are interchangeable.
    slots, pieces = np.argsort(sizes, kind="stable"), np.argsort(lengths, kind="stable")
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number[pieces], offset[pieces] = numbers[slots], offsets[slots]
    return number, offset


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """One row per piece with its place: sequence_id, and offset in that sequence.

    ``tokenizer_dir`` holds the vocabulary file; by default each Python process
    takes it from the environment variable TOKENIZER_DIR.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer_dir, sequence, with_ids=False), "token-pieces")
    shards = max(1, -(-pieces.count() // shard_pieces))
    keys = ["length", "doc_id", "piece", "start", "ids_crc32"]
    dealt = number_tuples(pieces, keys, "shard", start=0).withColumn("shard", (F.col("shard") % shards).cast("int"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            number, offset = place(rows["length"].to_numpy(np.int64), sequence)
            yield rows.assign(sequence_id=number + (TaskContext.get().partitionId() << 32), offset=offset)

    # Equal keys are whole repeated rows, so a lost task gets the same pieces again, in an order that its sort restores.
    schema = PLACED.format(id_type=pieces.schema["doc_id"].dataType.simpleString())
    by_shard = dealt.repartitionById(shards, "shard").sortWithinPartitions(*keys).select(*pieces.columns)
    return staged(by_shard.mapInPandas(run, schema), "packed-pieces")


def sequences(docs: DataFrame, packed: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids.

    Needs ids that are unique in ``docs``.
    """
    tokens = tokenized_pieces(docs, tokenizer_dir, sequence, with_ids=True).select("doc_id", "piece", "ids")
    parts = packed.join(tokens, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
