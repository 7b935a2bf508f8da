"""Learned models: held-out accuracy, and exact counts against brute force."""

import math
import os
import random
import re
import zlib
from collections import Counter

from kahu.llm.class_model import score_texts
from kahu.llm.language_id import identify, keep_identified

WORDS = {
    "xa": "balo tiru menga sopi laru teki",
    "xb": "schwurz pfint grelch krampf zwist",
    "xc": "øin åvæl sjørk ælvå fjøn",
}


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_language_of_held_out_documents(documents, by_id):
    rng = random.Random(6)
    # Languages made up for this test.
    rows = [(i, sentences(rng, lang, rng.randrange(5, 40)), lang) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    odd = [(900, None, "xa"), (901, "12 %% 7", "xa"), (902, "", None), (903, "balo menga " * 60_000, None), (None, "balo tiru", "xa")]
    found = by_id(identify(documents(rows + odd)))
    held = [(found[i]["lang_pred"], lang) for i, _, lang in rows if found[i]["held_out"]]
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    assert len(held) > 40 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    kept = {r.doc_id for r in keep_identified(documents(rows + odd)).collect()}
    assert {i for i, _, _ in rows} | {903, None} == kept


def test_language_without_labels(documents):
    unlabelled = documents([(1, "some text", None), (2, None, None)])
    assert {r.lang_pred for r in identify(unlabelled).collect()} == {"und"}
    assert identify(documents([])).count() == 0


def brute_unigram(rows):
    def tokens(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]

    counts = Counter(t for i, text in rows if zlib.crc32(str(i).encode()) % 5 != 1 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        own = tokens(text)
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        yield i, len(own), sum(counts[t] > 0 for t in own), total, score


def test_unigram_scores_and_better_class_scores(documents, by_id, monkeypatch):
    import kahu.llm.class_model as model

    # With few words sent to the tasks, most counts come from the join.
    monkeypatch.setattr(model, "SENT_WORDS", 40)
    rng = random.Random(7)
    order = ["a b", "c d", "E f", "g h"]
    rows = [(i, " ".join(rng.choice(order) + str(rng.randrange(3)) for _ in range(rng.randrange(40)))) for i in range(250)]
    rows += [(900, None), (901, ""), (902, "é " + "w" * 5000), (903, " ".join(f"rare{i}" for i in range(300)))]
    found = by_id(score_texts(documents(rows)))
    for i, n, known, total, score in brute_unigram(rows):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert abs(r["base_score"] - score) < 1e-6 * max(1, abs(score))
    held = [r for i, r in found.items() if r["held_out"] and i < 900]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_of_nothing_and_repeated_rows(documents):
    assert score_texts(documents([])).count() == 0
    twice = score_texts(documents([(5, "a b"), (5, "a b"), (None, "a")])).collect()
    assert len(twice) == 3 and len({(r.doc_id, r.base_score) for r in twice}) == 2


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
