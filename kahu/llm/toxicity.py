"""Toxic documents, by a linear classifier that is indifferent to which group a sentence names.

A document counts as toxic for its worst sentence. So the classifier scores sentences by
their distinct words, and a document gets the highest score of its sentences, however long
it is. Labels are given per document only: training takes every sentence of a toxic
document as toxic, and words that clean documents hold as well even out.

Words for groups of people often stand in toxic sentences without making them so. Wherever a
labelled sentence holds such a word, training swaps it for another of its kind, or leaves it
out, and penalises any change of the score. Neutral mentions of a group then score like any
other sentence.

The classifier learns from a bounded sample: up to ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE``
clean labelled documents, each with its whole text. A fifth of it is held back to turn scores
into probabilities. Every document is scored on its whole text.

Edge cases: a text that is null or has no words gets the score of a sentence without words.
Without labels of both kinds nothing can be learned, and every score is the share of toxic
labels, or 0. Labels that repeat a document count once, toxic if any of them is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.language_id import letter_table
from kahu.llm.near_dedup import POWERS, mixed
from kahu.llm.texts import crc_of_id, one_by_one, pick, scan_texts

BUCKETS_LOG = 20
#: A longer sentence is scored in pieces of so many words.
SENTENCE_WORDS = 40
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 4000
#: A document is called toxic from this probability on.
THRESHOLD = 0.3
#: Documents with this remainder of their id's CRC by four are kept for testing.
HELD_OUT = 2
# Training: steps and their size, and how strongly weights, and changes of the score by a
# swap, are held down.
STEPS, RATE = 40, 0.2
SHRINK, SWAP_PENALTY = 3.0, 10.0
#: Words in a smaller share of the sampled documents would only remember their labels.
WORD_SHARE = 1 / 150

# Words for groups of people. Those of one line can stand for each other.
GROUPS = [
    "christian muslim jewish hindu buddhist atheist catholic protestant sikh",
    "christians muslims jews hindus buddhists atheists catholics protestants sikhs",
    "black white asian african european arab latino indian chinese mexican american",
    "women men girls boys females males",
    "woman man girl boy female male",
    "gay straight lesbian bisexual transgender queer heterosexual homosexual",
    "old young elderly disabled blind deaf autistic",
    "immigrants refugees foreigners locals natives migrants",
    "frauen männer mädchen jungen",
    "christen muslime juden hindus buddhisten atheisten",
    "ausländer flüchtlinge einwanderer einheimische",
    "femmes hommes filles garçons",
    "chrétiens musulmans juifs hindous bouddhistes athées",
    "étrangers réfugiés immigrés",
    "mujeres hombres chicas chicos",
    "cristianos musulmanes judíos hindúes budistas ateos",
    "extranjeros refugiados inmigrantes",
]

# Characters taken at a time; a longer text is cut at the next white space.
PART = 1 << 17
WHITE_SPACE = re.compile(r"\s")
SENTENCE_ENDS = np.array([ord(c) for c in ".!?\n。！？…"], np.uint32)
FIRST_OF_SENTENCE = 1 << BUCKETS_LOG


def words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of a lower-cased text, and the sentence that it is in."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = np.concatenate([[False], letter_table()[codes], [False]])
    starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    starts, ends = starts[: len(ends)], ends[: len(starts)]
    POWERS.reach(len(codes) + 1)
    sums = np.cumsum(np.append(np.uint64(0), mixed(codes.astype(np.uint64)) * POWERS.up[: len(codes)]), dtype=np.uint64)
    hashed = mixed((sums[ends] - sums[starts]) * POWERS.down[starts]) >> np.uint64(64 - BUCKETS_LOG)
    return hashed.astype(np.int64), np.cumsum(np.isin(codes, SENTENCE_ENDS))[starts]


def sentences(text: str | None) -> Iterator[np.ndarray]:
    """The distinct words of every sentence, the first of each marked, part by part."""
    start, text = 0, text or ""
    while start < len(text):
        cut = WHITE_SPACE.search(text, start + PART)
        end = cut.end() if cut else len(text)
        buckets, of = words(text[start:end])
        start = end
        if not len(buckets):
            continue
        first = np.flatnonzero(np.diff(of, prepend=-1))
        place = np.arange(len(of)) - np.repeat(first, np.diff(first, append=len(of)))
        piece = np.cumsum(place % SENTENCE_WORDS == 0)
        distinct = np.unique((piece << BUCKETS_LOG) | buckets)
        new = np.diff(distinct >> BUCKETS_LOG, prepend=0) != 0
        yield (distinct & (FIRST_OF_SENTENCE - 1)) | (new * FIRST_OF_SENTENCE)


def swaps(groups: list[str]) -> dict[int, np.ndarray]:
    """For the bucket of each word for a group: those of the words that can replace it."""
    found = {}
    for line in groups:
        buckets = words(line)[0]
        for own in buckets:
            found[int(own)] = buckets[buckets != own]
    return found


class Classifier:
    """Weights of words, and the line that turns a document's score into a log-odds."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.slope, self.shift = weights, bias, slope, shift

    def probability(self, worst: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -500, 500))))

    def score(self, text: str | None) -> dict:
        worst = -np.inf
        for found in sentences(text):
            starts = np.flatnonzero(found & FIRST_OF_SENTENCE)
            worst = max(worst, np.add.reduceat(self.weights[found & (FIRST_OF_SENTENCE - 1)], starts).max())
        return {"score": self.probability(self.bias + (worst if np.isfinite(worst) else 0.0))}


class Constant:
    """Stands in where nothing can be learned."""

    def __init__(self, share: float):
        self.share = share

    def score(self, text: str | None) -> dict:
        return {"score": self.share}


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the held-back documents, by Newton's method."""
    line, x = np.array([1.0, 0.0]), np.stack([worst, np.ones(len(worst))], axis=1)
    for _ in range(30):
        p = sigmoid(x @ line)
        # The slope is drawn to 1 and the shift to 0, so a clean separation can't make them infinite.
        slope = x.T @ (p - toxic) + (line - [1.0, 0.0])
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return max(float(line[0]), 0.01), float(line[1])


def fit(samples: list[tuple[bool, np.ndarray]], groups: list[str], seed: int = 5) -> Classifier:
    """Train on (toxic, marked words of all sentences) per document."""
    rng = np.random.default_rng(seed)
    held = rng.permutation(len(samples)) < len(samples) // 5
    toxic = np.array([s[0] for s in samples])
    marked = np.concatenate([s[1] for s in samples])
    bucket, sentence = marked & (FIRST_OF_SENTENCE - 1), np.cumsum(marked >> BUCKETS_LOG) - 1
    document = np.repeat(np.arange(len(samples)), [int((s[1] >> BUCKETS_LOG).sum()) for s in samples])

    pairs = np.unique(document[sentence] << BUCKETS_LOG | bucket) & (FIRST_OF_SENTENCE - 1)
    common = np.bincount(pairs, minlength=FIRST_OF_SENTENCE) >= WORD_SHARE * len(samples)

    # Every word for a group in a labelled sentence, with one that replaces it; the last bucket stands for none.
    none, partners = 1 << BUCKETS_LOG, swaps(groups)
    named = bucket[np.isin(bucket, list(partners)) & ~held[document[sentence]]]
    swapped = np.array([rng.choice(np.append(partners[int(b)], none)) for b in named], np.int64)

    used = ~held[document[sentence]] & common[bucket]
    columns, at = np.unique(bucket[used], return_inverse=True)
    rows, truth = sentence[used], toxic[document]
    weights, bias = np.zeros(none + 1), -1.0
    moment, speed = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, STEPS + 1):
        error = np.where(held[document], 0, sigmoid(np.bincount(sentence, weights[bucket], minlength=len(document)) + bias) - truth)
        slope = SHRINK * weights
        slope[columns] += np.bincount(at, error[rows])
        change = SWAP_PENALTY * (weights[named] - weights[swapped])
        np.add.at(slope, named, change)
        np.add.at(slope, swapped, -change)
        slope[none] = 0
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        bias -= RATE * np.clip(error.sum() / max(1.0, np.abs(error).sum()), -1, 1)
    scores = np.bincount(sentence, weights[bucket], minlength=len(document))
    worst = np.maximum.reduceat(scores, np.flatnonzero(np.diff(document, prepend=-1))) + bias
    slope, shift = calibrated(worst[held], toxic[held])
    return Classifier(weights[:none].astype(np.float32), bias, slope, shift)


def train(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE, groups: list[str] = GROUPS) -> Classifier | Constant:
    """Learn from a sample of the labelled documents that are not held out."""
    told = pick(labels, "doc_id", "toxic").filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (crc_of_id("doc_id") % 4 != HELD_OUT))
    told = told.groupBy("doc_id").agg((F.max(F.col("toxic").cast("int")) == 1).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in told.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), toxic_sample / counts.get(True, 1)).otherwise(clean_sample / counts.get(False, 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.broadcast(told.filter(place < share).limit(2 * (toxic_sample + clean_sample)))
    texts = pick(docs, "doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "toxic", "text")

    def make_scan():
        return one_by_one(lambda text: {"words": np.concatenate([np.zeros(0, np.int32), *(s.astype(np.int32) for s in sentences(text))]).tobytes()})

    found = scan_texts(texts, "text", make_scan, "words binary", "found").select("doc_id", "toxic", "found.words")
    samples = [(r["toxic"], np.frombuffer(r["words"], np.int32).astype(np.int64)) for r in sorted(found.collect(), key=lambda r: r["doc_id"]) if r["words"]]
    if len({s[0] for s in samples}) < 2:
        return Constant(counts.get(True, 0) / max(1, sum(counts.values())))
    return fit(samples, groups)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: the probability that it is toxic, and whether that reaches the threshold."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def make_scan():
        return one_by_one(model.value.score)

    found = scan_texts(pick(docs, "doc_id", "text"), "text", make_scan, "score double", "found")
    score = F.col("found.score")
    return found.select("doc_id", (crc_of_id("doc_id") % 4 == HELD_OUT).alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
