"""How the tokens of two tokenizers line up over a corpus.

Both vocabularies split the same bytes, so their tokens can be compared by place: two
tokens are linked where their byte ranges overlap, and the text falls into groups at
every byte where a token of each ends. How often two ids are linked over the whole
corpus says which id of one vocabulary stands for an id of the other.

1. Rows with the same text are counted as one, by a shuffle on the full text.
2. Each distinct text is tokenized and aligned once.
3. Links are summed over the corpus, each text's as often as it occurs.
4. Each text's links are joined with these sums, and the result with the documents.

Long texts are taken in parts. A part ends at a single blank between two other
characters: no token of either vocabulary reaches over such a blank, so every group lies
inside one part and memory follows the part, not the text.

Edge cases: a text that is null, empty, or that a tokenizer can't give back byte for byte
has no tokens and adds no links. Rows that repeat an id each get their own text's result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from kahu.llm.texts import one_by_one, pick, scan_texts, staged

#: A byte-level vocabulary, stored as the rank of each token's bytes, and how it splits a text before merging.
FIRST_FILE = "byte_bpe_50k.tiktoken"
FIRST_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A vocabulary of text pieces that falls back to single bytes.
SECOND_FILE = "piece_bpe_32k.model"
#: A text longer than this many characters is cut at the next single blank.
PART = 50_000
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
# A pair of ids in one number: the first vocabulary's above, the second's in the low bits.
SHIFT = 32

FOUND = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, links array<bigint>"


def text_parts(text: str) -> Iterator[str]:
    """The text without the single blanks at which it is cut."""
    start = 0
    while blank := SINGLE_BLANK.search(text, start + PART):
        yield text[start : blank.start()]
        start = blank.end()
    yield text[start:]


class Vocabulary:
    """The bytes of each token, and its id as text with each of the two signs that can follow it."""

    def __init__(self, pieces: list[bytes], inside: str, last: str):
        self.pieces, self.sizes = pieces, np.array([len(p) for p in pieces], np.int64)
        self.written = [f"{i}{inside}" for i in range(len(pieces))] + [f"{i}{last}" for i in range(len(pieces))]


class Aligner:
    def __init__(self, folder: str):
        with open(os.path.join(folder, FIRST_FILE), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.first = Encoding("first", pat_str=FIRST_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = Vocabulary(sorted(ranks, key=ranks.get), ",", "|")
        self.second = SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))
        second = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.b = Vocabulary(second, ",", ";")
        self.written = self.a.written + self.b.written

    def ids(self, part: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids, or None where either doesn't give the text back."""
        spaced = f" {part}"
        a = self.first.encode_ordinary(spaced)
        b = self.second.encode(part, num_threads=1)
        want = spaced.encode()
        if b"".join([self.a.pieces[i] for i in a]) != want or b"".join([self.b.pieces[i] for i in b]) != want:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def groups_text(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> str:
        """Every group as its first ids, a bar, its second ids and a semicolon."""
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        order = np.empty(len(a) + len(b), np.int64)
        # A group's first ids come behind all second ids of earlier groups, and so on.
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")] = a + len(self.a.pieces) * a_last
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + len(self.b.pieces) * b_last + len(self.a.written)
        return "".join([self.written[i] for i in order.tolist()])

    def align_part(self, a: np.ndarray, b: np.ndarray) -> tuple[int, np.ndarray, str]:
        """How many groups there are, the pair of each link, and the groups as text."""
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends_a, ends_b = np.zeros((2, a_ends[-1] + 1), np.int64)
        ends_a[a_ends] = ends_b[b_ends] = 1
        common = np.cumsum(ends_a & ends_b)
        # Between two neighbouring ends lies one token of each side: one link.
        before = np.flatnonzero(ends_a | ends_b) - 1
        linked = (a[np.cumsum(ends_a)[before]] << SHIFT) | b[np.cumsum(ends_b)[before]]
        return int(common[-1]), linked, self.groups_text(a, b, common[a_ends - 1], common[b_ends - 1])

    def align(self, text: str | None) -> dict:
        nothing = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "links": []}
        if not text:
            return nothing
        digest, before = hashlib.sha256(), ""
        n_a = n_b = n_groups = n_links = 0
        sums = []
        for part in text_parts(text):
            ids = self.ids(part)
            if ids is None:
                return nothing
            groups, linked, written = self.align_part(*ids)
            # The last semicolon is written only when another group follows.
            digest.update((before + written[:-1]).encode())
            before = written[-1]
            n_a, n_b, n_groups, n_links = n_a + len(ids[0]), n_b + len(ids[1]), n_groups + groups, n_links + len(linked)
            sums = [added([*sums, np.unique(linked, return_counts=True)])]
        measures = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digest.hexdigest()}
        return measures | {"pairs": sums[0][0], "links": sums[0][1]}


def added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the same values summed up."""
    if len(counts) == 1:
        return counts[0]
    values, at = np.unique(np.concatenate([c[0] for c in counts]), return_inverse=True)
    total = np.zeros(len(values), np.int64)
    np.add.at(total, at, np.concatenate([c[1] for c in counts]))
    return values, total


@cache
def worker_aligner(folder: str) -> Aligner:
    """The tokenizers that all tasks of this Python worker share."""
    return Aligner(folder)


def aligned_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each distinct text once: its SHA-256, a number, how often it occurs, and its alignment."""
    texts = pick(docs, "text").filter("text IS NOT NULL AND text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def make_scan():
        return one_by_one(worker_aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"]).align)

    found = scan_texts(texts, "text", make_scan, FOUND, "found")
    return staged(found.select(text_key().alias("key"), F.monotonically_increasing_id().alias("number"), "copies", "found.*"), "aligned-texts")


def text_key() -> F.Column:
    return F.unhex(F.sha2("text", 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair of ids with its links in the whole corpus, and whether none of its second id has more."""
    linked = aligned.select("copies", F.inline(F.arrays_zip("pairs", "links"))).groupBy("pairs").agg(F.sum(F.col("links") * F.col("copies")).alias("count"))
    counted = staged(linked.withColumn("b", F.col("pairs").bitwiseAND((1 << SHIFT) - 1)), "pair-counts")
    most = counted.groupBy("b").agg(F.max("count").alias("most"))
    return staged(counted.join(most, "b").select("pairs", "count", (F.col("count") == F.col("most")).alias("best")), "best-pairs")


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of both vocabularies, groups, links, and how common its links are.

    ``n_best`` counts links to the first id that the second id is linked with most often
    in the corpus; ``count_sum`` adds up each link's number in the corpus. ``tokenizer_dir``
    holds the vocabulary files; by default each Python process takes it from the
    environment variable TOKENIZER_DIR.
    """
    aligned = aligned_texts(docs, tokenizer_dir)
    # The counts grow with the corpus, so they are never broadcast.
    links = aligned.select("number", F.inline(F.arrays_zip("pairs", "links"))).join(pair_counts(aligned).hint("merge"), "pairs")
    sums = links.groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")
    )
    measures = aligned.drop("copies", "pairs", "links").join(sums, "number", "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    joined = pick(docs, "doc_id", "text").select("doc_id", text_key().alias("key")).join(measures, "key", "left")
    return joined.select(
        "doc_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def likeliest_partners(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For each id of the second vocabulary: the first vocabulary's ids that it is linked with most often."""
    counts = pair_counts(aligned_texts(docs, tokenizer_dir)).filter("best")
    return counts.select(F.col("pairs").bitwiseAND((1 << SHIFT) - 1).alias("b"), F.shiftright("pairs", SHIFT).alias("a"), "count")
