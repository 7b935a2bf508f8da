"""Aligned tokens of two vocabularies against a comparison of all token pairs."""

import hashlib
import os
from collections import Counter

from kahu.llm import token_alignment as T

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two  blanks\n\nand a tab\t",
    "naïve café – 日本語のテキスト 👩‍👩‍👧",
    "<|endoftext|> and <s> are plain text here",
    "1234567 + 89 = x_y",
    "unbelievably internationalization " * 6,
]


def compared(aligner, text):
    """Ids, links and groups of a text, every token of one side compared with every one of the other."""
    sides, start = [], 0
    for ids, pieces in ((aligner.first.encode_ordinary(" " + text), aligner.a.pieces), (aligner.second.encode(text), aligner.b.pieces)):
        start, tokens = 0, []
        for i in ids:
            tokens.append((start, start + len(pieces[i]), i))
            start += len(pieces[i])
        assert b"".join(pieces[i] for i in ids) == (" " + text).encode()
        sides.append(tokens)
    a, b = sides
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append("|".join(",".join(str(x[2]) for x in side if start <= x[0] < end) for side in sides))
        start = end
    return len(a), len(b), links, groups


def test_alignment_of_all_documents(documents, by_id):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(20 + i, TEXTS[0]) for i in range(5)]
    odd = [(40, None), (41, ""), (42, "▁ a piece's own sign for a blank"), (None, TEXTS[1]), (0, TEXTS[0])]
    result = T.align_tokens(documents(rows + odd))
    aligner = T.Aligner(os.environ["TOKENIZER_DIR"])
    expected = {i: compared(aligner, text) for i, text in rows}
    counts = Counter()
    for _, text in rows + [odd[3], odd[4]]:
        counts.update(compared(aligner, text)[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = by_id(result)
    for i, (n_a, n_b, links, groups) in expected.items():
        best = sum(counts[pair] == most[pair[1]] for pair in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        assert tuple(found[i])[1:] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest)
    for i in (40, 41, 42):
        assert tuple(found[i])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert found[None]["n_a"] == expected[1][0]
    assert result.count() == len(rows) + len(odd)


def test_parts_of_a_long_text_align_like_the_whole(monkeypatch):
    aligner = T.Aligner(os.environ["TOKENIZER_DIR"])
    text = " ".join(TEXTS * 30)
    whole = aligner.align(text)
    monkeypatch.setattr(T, "PART", 25)
    assert len(list(T.text_parts(text))) > 50
    parts = aligner.align(text)
    assert {k: list(v) if k in ("pairs", "links") else v for k, v in parts.items()} == {
        k: list(v) if k in ("pairs", "links") else v for k, v in whole.items()
    }


def test_clashing_names_and_empty_tables(spark, documents):
    clashing = spark.createDataFrame([(1, "some words", "x", 2)], "doc_id bigint, text string, TEXT string, n_a int")
    assert T.align_tokens(clashing).first()["n_a"] > 0
    assert T.align_tokens(documents([])).count() == 0


def test_likeliest_partners(documents):
    found = T.likeliest_partners(documents([(1, "the the cat"), (2, "the dog")]))
    aligner = T.Aligner(os.environ["TOKENIZER_DIR"])
    the = (aligner.first.encode_ordinary(" the")[0], aligner.second.encode("the")[0])
    assert {(r.a, r.b): r["count"] for r in found.collect()}[the] == 3
