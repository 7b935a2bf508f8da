"""Toxicity: accuracy on held-out documents, and scores that don't depend on the group named.

All texts, labels and insults are made up for these tests.
"""

import random
import zlib

import numpy as np
import pytest

from kahu.llm import toxicity as X

PLAIN = "bani toru mela sodi kave lumo rani pelu gora tiza neko vasu".split()
INSULTS = ["zlorp", "quibbex"]
LABELS = "doc_id bigint, toxic int"


def text(rng, toxic, group=None):
    found = [" ".join(rng.choice(PLAIN) for _ in range(rng.randrange(3, 12))) for _ in range(rng.randrange(1, 8))]
    if toxic:
        found[rng.randrange(len(found))] += f" {rng.choice(INSULTS)}"
    if group:
        found[rng.randrange(len(found))] += f" {group}"
    return ". ".join(found)


def test_held_out_documents(spark, documents, by_id):
    rng = random.Random(3)
    toxic = {i: i % 5 == 0 for i in range(600)}
    rows = [(i, text(rng, t)) for i, t in toxic.items()]
    long_text = " ".join(rng.choice(PLAIN) for _ in range(40_000))
    odd = [(900, None), (901, ""), (902, "12 %%"), (903, long_text), (904, f"{long_text}. zlorp. {long_text}"), (None, "bani"), (0, rows[0][1])]
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items()] + [(901, None), (None, 1), (7777, 1)], LABELS)
    result = X.score_toxicity(documents(rows + odd), labels)
    found = by_id(result)
    assert result.count() == len(rows) + len(odd)
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i in toxic)
    held = [i for i in toxic if found[i]["held_out"]]
    assert len(held) > 100 and sum(found[i]["predicted"] == toxic[i] for i in held) >= 0.98 * len(held)
    assert [found[i]["predicted"] for i in (900, 901, 902, 903, 904)] == [0, 0, 0, 0, 1]
    assert all(0 <= r["score"] <= 1 for r in found.values())


@pytest.mark.parametrize("penalty", [0.0, 10.0])
def test_naming_a_group_changes_little(monkeypatch, penalty):
    # One group is named in most toxic texts and few others, another the other way round.
    rng = random.Random(4)
    samples = []
    for i in range(600):
        toxic = i % 3 == 0
        group = ("hindus" if rng.random() < 0.8 else "sikhs") if toxic else ("sikhs" if rng.random() < 0.8 else "hindus")
        samples.append((toxic, np.concatenate(list(X.sentences(text(rng, toxic, group))))))
    monkeypatch.setattr(X, "SWAP_PENALTY", penalty)
    model = X.fit(samples, X.GROUPS)
    scores = [model.weights[X.words(w)[0][0]] for w in ("hindus", "sikhs")]
    if penalty:
        assert abs(scores[0] - scores[1]) < 0.5 and model.score("zlorp bani")["score"] > 0.5
    else:
        assert scores[0] - scores[1] > 1


def test_without_labels_of_both_kinds(spark, documents):
    docs = documents([(i, "bani toru") for i in range(8)])
    assert {r.score for r in X.score_toxicity(docs, spark.createDataFrame([], LABELS)).collect()} == {0.0}
    assert {r.score for r in X.score_toxicity(docs, spark.createDataFrame([(i, 1) for i in range(8)], LABELS)).collect()} == {1.0}
    assert X.score_toxicity(documents([]), spark.createDataFrame([(1, 1)], LABELS)).count() == 0


def test_parts_of_a_long_text_score_like_the_whole(monkeypatch):
    sentences = ["Bani toru, mela!", "zlorp 7 sodi?", "kave\nlumo rani"] * 20
    whole = [set(s & (X.FIRST_OF_SENTENCE - 1)) for s in X.sentences("\n".join(sentences))]
    monkeypatch.setattr(X, "PART", 30)
    parts = [set(s & (X.FIRST_OF_SENTENCE - 1)) for s in X.sentences("\n".join(sentences))]
    assert len(parts) > 10 and set.union(*parts) == set.union(*whole)
