"""Scoring texts with a Brown class-based bigram model.

Words belong to classes. The probability of a text is the product, over its words,
of the class following the class before and the word coming out of its class; an
end token closes each text. Lower perplexity marks text that reads like the corpus.

Exchange clustering finds the classes. Each pass goes over all training texts, written
once as numbers, and counts for every unit the classes before and after it; then
units move to the class that makes their neighbours most probable. A unit is one of the most frequent words
or all other words with the same last three bytes, so every word has a class, also one never
seen, and the tables stay small at any corpus size. Half of the units move at a
time, so that two can't keep swapping.

Word counts are exact for every word. Counts of frequent words are sent to the
tasks, at most ``SENT_WORDS`` of them; the other words of each text are joined to
the full table of counts.

Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one
end token per text. A word's count c enters as c + 0.5, so unseen words have a
probability too.

Edge cases: a null or empty text is its end token alone. With nothing to learn from,
every count is zero and the scores follow from the smoothing.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import crc_of_id, pick, staged

CLASSES = 48
PASSES = 6
CLUSTERED_WORDS = 8192
ENDINGS = 4096
SENT_WORDS = 1 << 18
# Words a task counts or looks up before it hands over or starts anew.
HELD_WORDS = 600_000
# Texts taken together, and units counted together.
TEXTS = 512
UNIT_BLOCK = 128
# Longer words are known by a digest, so that tables of words have a proven size.
LONGEST_WORD = 64
END = b""
HELD_OUT = 1

UNITS = CLUSTERED_WORDS + ENDINGS + 1
END_UNIT, END_CLASS = UNITS - 1, CLASSES


def short(word: bytes) -> bytes:
    """The word, or a digest no word can equal, as it begins with a blank."""
    return word if len(word) <= LONGEST_WORD else b" " + hashlib.blake2b(word, digest_size=16).digest()


def tokens(text: str | None) -> list[bytes]:
    """A text's words, then the end token."""
    words = text.encode().lower().split() if text else []
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [short(w) for w in words]
    words.append(END)
    return words


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A few rows at a time with the tokens of their texts (last column) in one list."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            together: list[bytes] = []
            for text in part.column(part.num_columns - 1).to_pylist():
                together += tokens(text)
            yield part, together


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, counted in the tasks before anything is shuffled."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, words in text_batches(batches):
            counts.update(words)
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Words by falling count, as many as fit into ``most`` without parting equal counts.

    The limit comes from a histogram of counts in steps of an eighth of a power of two.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    held, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    if least is None:
        return []
    found = counts.filter((step >= least) & (F.col("word") != END)).collect()
    return sorted(((bytes(w), n) for w, n in found), key=lambda x: (-x[1], x[0]))


class Lookup(dict):
    """Word to number, with the number of a word outside found from its ending."""

    def __init__(self, words: dict[bytes, int], offset: int):
        super().__init__(words)
        self.words, self.offset = words, offset

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS + len(self.words):
            self.clear()
            self.update(self.words)
        found = self[word] = self.offset + zlib.crc32(word[-3:]) % ENDINGS
        return found

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def as_units(texts: DataFrame, clustered: list[bytes]) -> DataFrame:
    """The texts as unit numbers of two bytes, a few texts in a row."""
    shared = texts.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(clustered)} | {END: END_UNIT})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value, CLUSTERED_WORDS)
        for _, together in text_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lookup.numbers(together).astype(np.uint16).tobytes()], pa.binary())], names=["units"])

    return staged(texts.mapInArrow(run, "units binary"), "text-units")


def context_counts(units: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Per unit, how often each class stands before it and after it, over all texts."""
    width = 2 * (CLASSES + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, any_text = np.zeros(UNITS * width, np.int64), False
        for batch in batches:
            for row in batch.column(0):
                units, any_text = np.frombuffer(row.as_buffer(), np.uint16).astype(np.int64), True
                of = classes[units]
                before = np.append(END_CLASS, of[:-1])
                after = np.append(of[1:], END_CLASS)
                total += np.bincount(np.concatenate([units * width + before, units * width + CLASSES + 1 + after]), minlength=len(total))
        if any_text:
            blocks = [total[i : i + UNIT_BLOCK * width].tobytes() for i in range(0, len(total), UNIT_BLOCK * width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array(blocks, pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(counts.as_buffer(), np.int64)
                sums[block] = sums[block] + own if block in sums else own
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "counts"])

    schema = "block bigint, counts binary"
    summed = units.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    if not summed:
        return np.zeros((UNITS, 2, CLASSES + 1), np.int64)
    return np.concatenate([np.frombuffer(c, np.int64) for _, c in sorted((b, bytes(c)) for b, c in summed)]).reshape(UNITS, 2, CLASSES + 1)


def transitions(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    total = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(total, classes, counts[:, 1])
    return total


def log_transitions(follows: np.ndarray) -> np.ndarray:
    return np.log10((follows + 0.5) / (follows.sum(axis=1, keepdims=True) + 0.5 * (CLASSES + 1)))


def exchange(counts: np.ndarray, classes: np.ndarray, half: int) -> np.ndarray:
    """Each unit of one half in the class under which its neighbours are most probable."""
    follows = transitions(counts, classes)
    log = log_transitions(follows)
    fits = counts[:, 0] @ log + counts[:, 1] @ log.T
    fits -= counts[:, 1].sum(axis=1, keepdims=True) * np.log10(follows.sum(axis=1) + 1)
    moved = fits[:, :CLASSES].argmax(axis=1)
    stays = (np.arange(UNITS) % 2 != half) | (counts[:, 1].sum(axis=1) == 0)
    stays[END_UNIT] = True
    return np.where(stays, classes, moved)


@dataclass
class ClassModel:
    clustered: list[bytes]
    classes: np.ndarray
    follows: np.ndarray
    words: np.ndarray
    kinds: np.ndarray
    total: int
    distinct: int


def first_classes() -> np.ndarray:
    classes = np.arange(UNITS) % CLASSES
    classes[END_UNIT] = END_CLASS
    return classes


def train(texts: DataFrame, counts: DataFrame, frequent: list[bytes], passes: int = PASSES) -> ClassModel:
    """Cluster the words of all texts and count what the model needs."""
    clustered = frequent[:CLUSTERED_WORDS]
    units, classes = as_units(texts, clustered), first_classes()
    for i in range(passes):
        classes = exchange(context_counts(units, classes), classes, i % 2)
    follows = transitions(context_counts(units, classes), classes)
    shared = texts.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(clustered)} | {END: END_UNIT}, classes))

    def per_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = shared.value
        lookup, total, kinds = Lookup(words, CLUSTERED_WORDS), np.zeros(CLASSES + 1), np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            of = own[lookup.numbers(batch.column(0).to_pylist())]
            total += np.bincount(of, batch.column(1).to_numpy(), CLASSES + 1)
            kinds += np.bincount(of, minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES + 1), pa.int64()), pa.array(total.astype(np.int64)), pa.array(kinds)], names=["class", "n", "kinds"])

    sizes = counts.mapInArrow(per_class, "class bigint, n bigint, kinds bigint").groupBy("class").agg(F.sum("n"), F.sum("kinds")).collect()
    words, kinds = np.zeros(CLASSES + 1, np.int64), np.zeros(CLASSES + 1, np.int64)
    for c, n, k in sizes:
        words[c], kinds[c] = n, k
    return ClassModel(clustered, classes, follows, words, kinds, int(words.sum()), int(kinds.sum()))


SCORED = "n_tokens bigint, n_known bigint, log_counts double, class_score double, rest array<binary>"


def score_known(texts: DataFrame, model: ClassModel, frequent: list[tuple[bytes, int]], end_count: int) -> DataFrame:
    """``texts`` with what the sent tables tell, and the words whose counts are elsewhere, instead of the text."""
    sent = texts.sparkSession.sparkContext.broadcast((frequent, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model = sent.value
        # Numbers: the end token, the frequent words, then the endings of all others.
        known = 1 + len(frequent)
        lookup = Lookup({END: 0} | {w: i + 1 for i, (w, _) in enumerate(frequent)}, known)
        units = Lookup({w: i for i, w in enumerate(model.clustered)} | {END: END_UNIT}, CLUSTERED_WORDS)
        classes = model.classes[np.concatenate([units.numbers([END, *(w for w, _ in frequent)]), CLUSTERED_WORDS + np.arange(ENDINGS)])]
        logs = np.concatenate([np.log10(np.array([end_count, *(n for _, n in frequent)]) + 0.5), np.zeros(ENDINGS)])
        follow = log_transitions(model.follows)
        emit = -np.log10(model.words + 0.5 * (model.kinds + 1))
        emit[END_CLASS] = -logs[0]
        for part, together in text_batches(batches):
            numbers = lookup.numbers(together)
            of = classes[numbers]
            ends = np.flatnonzero(numbers == 0)
            starts = np.append(0, ends[:-1] + 1)
            steps = follow[np.append(END_CLASS, of[:-1]), of] + emit[of]
            elsewhere = np.flatnonzero(numbers >= known)
            cuts = np.searchsorted(elsewhere, np.append(starts, len(numbers)))
            rest = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array([together[i] for i in elsewhere], pa.binary()))
            found = (numbers < known) & ((numbers > 0) | (end_count > 0))
            columns = [
                pa.array(ends - starts + 1),
                pa.array(np.add.reduceat(found.astype(np.int64), starts)),
                pa.array(np.add.reduceat(logs[numbers], starts)),
                pa.array(np.add.reduceat(steps, starts)),
                rest,
            ]
            names = ["n_tokens", "n_known", "log_counts", "class_score", "rest"]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*part.schema.names[:-1], *names])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema.fields[:-1])
    return texts.mapInArrow(run, f"{kept}, {SCORED}")


def score_texts(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """Per document: its tokens, those seen in training, the unigram score and the model's score.

    Both scores are log10 probabilities of the whole text. Documents with remainder 1
    of their id's CRC by five are held out of the training.
    """
    held_out = crc_of_id("doc_id") % 5 == HELD_OUT
    texts = pick(docs, "doc_id", "text")
    training = texts.filter(~held_out).select("text")
    counts = staged(word_counts(training), "word-counts")
    frequent = frequent_words(counts, SENT_WORDS)
    model = train(training, counts, [w for w, _ in frequent], passes)
    end_count = int(model.words[END_CLASS])
    numbered = texts.select("doc_id", held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
    scored = staged(score_known(numbered, model, frequent, end_count), "scored-texts")
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
    rest = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    logs = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
    unigram_total = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * unigram_total).alias("base_score"),
        (logs + F.col("class_score")).alias("score"),
    )
