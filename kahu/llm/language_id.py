"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text becomes lower-case letters and single blanks. Each run of two to four
characters is hashed to an embedding; the average over the whole text goes through
a linear softmax. The model is trained by stochastic gradient descent in numpy on
a bounded sample: about ``PER_LANGUAGE`` documents of each language, or fewer where there
are so many languages that this would exceed ``MOST_SAMPLED``. Everything else covers all
documents.

A fifth of the sample is held back to calibrate: a temperature makes the scores
probabilities, and the rejection threshold is set so low that it turns away at
most one in a thousand of the held-back documents that were labelled correctly.

Edge cases: a text that is null or has no letter is ``und`` with score 0 and is
rejected. Without any labelled document every text is ``und``, and none is dropped for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import crc_of_id, free_name, one_by_one, pick, scan_texts, staged

UNKNOWN = "und"
BUCKETS_LOG = 15
#: Size of an embedding; with more than four times as many languages, a quarter of their number.
DIMENSIONS = 16
PER_LANGUAGE = 800
#: No language gets fewer than ``LEAST_SAMPLED`` documents for this.
MOST_SAMPLED, LEAST_SAMPLED = 160_000, 20
EPOCHS = 5
RATE = 0.5
# Characters hashed at a time; longer texts are taken in parts.
PART = 1 << 18
REJECTED_SHARE = 0.001
# A text with a higher probability than this is never rejected.
MOST_REJECTED = 0.4
#: Documents with this remainder of their id's CRC by four are kept for testing.
HELD_OUT = 2


@cache
def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything between letters as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    known = letter_table()[codes]
    if not known.any():
        return codes[:0]
    codes = np.where(known, codes, 32)
    return np.concatenate([[32], codes[known | np.append(True, known[:-1])], [32]]).astype(np.uint64)


def subwords(codes: np.ndarray) -> np.ndarray:
    """Bucket of every run of two to four characters."""
    step, spread, down = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - BUCKETS_LOG)
    runs, found = codes, []
    for size in (2, 3, 4):
        runs = runs[:-1] * step + codes[size - 1 :]
        if len(runs):
            found.append(((runs * spread) >> down).astype(np.int32))
    return np.concatenate(found)


def text_parts(text: str) -> Iterator[np.ndarray]:
    """Buckets of a whole text, part by part, so memory stays bounded."""
    codes = letters(text)
    for start in range(0, len(codes), PART):
        yield subwords(codes[start : start + PART])


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of each."""
    total = np.zeros(1 << BUCKETS_LOG)
    for part in text_parts(text):
        total += np.bincount(part, minlength=len(total))
    at = np.flatnonzero(total)
    return at.astype(np.int32), (total[at] / max(1.0, total.sum())).astype(np.float32)


class Model:
    """What prediction needs: a score per bucket and language, the bias, the temperature, the threshold."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0, threshold: float = 0.0):
        self.languages, self.weights, self.bias = languages, weights, bias
        self.temperature, self.threshold = temperature, threshold

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> dict:
        total, n = np.zeros(len(self.languages)), 0
        for part in text_parts(text or "") if self.languages else ():
            total += self.weights[part].sum(axis=0, dtype=np.float64)
            n += len(part)
        if not n:
            return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
        p = self.probabilities(total / n + self.bias)
        best = int(p.argmax())
        return {"lang": self.languages[best], "score": float(p[best]), "rejected": bool(p[best] < self.threshold)}


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> Model:
    """Train and calibrate on (language, buckets, shares) of sampled documents."""
    languages = sorted({s[0] for s in samples})
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(samples))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    size = max(DIMENSIONS, len(languages) // 4)
    embed = rng.normal(0, 0.1, (1 << BUCKETS_LOG, size)).astype(np.float32)
    out = np.zeros((size, len(languages)), np.float32)
    out[np.arange(size), np.arange(size) % max(1, len(languages))] = 1
    bias = np.zeros(len(languages), np.float32)
    steps, done = max(1, EPOCHS * len(used)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(used):
            language, at, share = samples[i]
            rate, done = RATE * (1 - done / steps), done + 1
            hidden = share @ embed[at]
            z = hidden @ out + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[languages.index(language)] -= 1
            # The average spreads a step over all subwords; the longer step makes up for it.
            embed[at] -= 20 * rate * np.outer(share, out @ error)
            out -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
    model = Model(languages, embed @ out, bias)
    if len(held):
        calibrate(model, [samples[i] for i in held])
    return model


def calibrate(model: Model, held: list) -> None:
    logits = np.stack([share @ model.weights[at] + model.bias for _, at, share in held])
    truth = np.array([model.languages.index(s[0]) for s in held])
    losses = {}
    for model.temperature in np.geomspace(0.05, 5, 30):
        losses[model.temperature] = -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = float(min(losses, key=losses.get))
    p = model.probabilities(logits)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    if len(right):
        model.threshold = float(min(np.quantile(right, REJECTED_SHARE), MOST_REJECTED))


def held_out(doc_id: str) -> F.Column:
    return crc_of_id(doc_id) % 4 == HELD_OUT


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Fit on a sample of the labelled documents that are not held out.

    The sample takes documents by a hash of id and text, with each language's share
    set from its count, so it is the same in every run.
    """
    labelled = pick(docs, "doc_id", "lang", "text").filter(~held_out("doc_id") & F.col("lang").isNotNull())
    counts = staged(labelled.groupBy("lang").count(), "language-counts")
    languages = counts.count()
    if not languages:
        return Model([], np.zeros((1, 0)), np.zeros(0))
    each = min(per_language, max(LEAST_SAMPLED, MOST_SAMPLED // languages))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)

    def make_scan():
        def scan(text: str | None) -> dict:
            at, part = counted(text or "")
            return {"at": at.tobytes(), "share": part.tobytes()}

        return one_by_one(scan)

    # A repeated row has one hash, so copies could enter together: one of each is enough.
    found = labelled.join(counts, "lang").filter(F.col("text").isNotNull() & (place < each / F.col("count")))
    chosen = found.dropDuplicates(["doc_id", "lang", "text"])
    rows = scan_texts(chosen.select("lang", "text"), "text", make_scan, "at binary, share binary", "found")
    bounded = rows.select("lang", "found.at", "found.share").limit(2 * each * languages).collect()
    samples = [(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in bounded if r[1]]
    samples.sort(key=lambda s: (s[0], s[1].tobytes()))
    return fit(samples) if samples else Model([], np.zeros((1, 0)), np.zeros(0))


def with_language(docs: DataFrame, model: Model, name: str) -> DataFrame:
    """``docs`` with a struct ``name``: lang, score and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scan() -> Callable:
        return one_by_one(shared.value.predict)

    return scan_texts(docs, "text", make_scan, "lang string, score double, rejected boolean", name)


def identify(docs: DataFrame) -> DataFrame:
    """Per document: the predicted language, its probability, and whether it is too uncertain."""
    found = with_language(pick(docs, "doc_id", "text"), train(docs), "found")
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    Where no document has a label, there is nothing to recognise, and all stay.
    """
    name, model = free_name(docs, "language"), train(docs)
    if not model.languages:
        return docs
    return with_language(docs, model, name).filter(~F.col(name)["rejected"]).drop(name)
