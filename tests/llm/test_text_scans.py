"""Scans of single texts against brute-force statements of the same rules, on made-up texts."""

import base64
import gzip
import hashlib
import os
import random
import re
import tracemalloc
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from kahu.llm import secret_scan
from kahu.llm.decontamination import contamination, drop_contaminated
from kahu.llm.personal_data import find_personal_data
from kahu.llm.secret_scan import PIECE, find_secrets, secrets
from kahu.llm.token_counts import BYTE_SCORE, MODEL_FILE, WordCounts, count_tokens, piece_scores

ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
EMPTY = hashlib.sha256(b"").hexdigest()


def digest(spans, kinds):
    listed = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in listed).encode()).hexdigest()


def plain_secrets(text):
    found = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_plain_secrets_match_their_patterns(documents, by_id):
    rng = random.Random(3)
    bits = ["password", "Api_Key", "token", "ſecret", "=", ": ", '"', "hunter22x", "short", "AKIA", "ABCDEFGH12345678", "é", " ", "\n"]
    texts = ["".join(rng.choice([*bits, "0123456789abcdef" * 2]) for _ in range(30)) for _ in range(150)]
    found = by_id(find_secrets(documents([*enumerate(texts), (900, None), (901, "")])))
    for i, text in enumerate(texts):
        base = plain_secrets(text)
        assert found[i]["base_sha256"] == digest(base, ["assign", "access", "hex"])
        assert set(f"{k}:{a}:{b}" for k, a, b in base) <= set(found[i]["spans"].split(",")) | {""}
    assert found[900]["base_sha256"] == found[901]["base_sha256"] == EMPTY


@pytest.mark.parametrize(
    "wrap",
    [
        lambda s: quote(s, safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: base64.b64encode(base64.b64encode(quote(s, safe="").encode())).decode(),
    ],
)
def test_encoded_secrets_are_found_where_they_stand(wrap):
    hidden = wrap("password=made-up-for-this-test")
    text = f"Words before {hidden} and after."
    base, spans = secrets(text)
    assert base == []
    assert len(spans) == 1 and spans[0][1] == 0
    start, end = text.index(hidden), text.index(hidden) + len(hidden)
    assert start <= spans[0][0] < spans[0][2] <= end


def test_repeated_encoded_secrets_are_all_found():
    hidden = base64.b64encode(b"password=made-up-for-this-test").decode()
    escaped = quote("token=made-up-for-this-test", safe="")
    _, spans = secrets(f"{hidden} and {hidden} then {escaped} or {escaped}")
    assert len(spans) == 4


@pytest.mark.parametrize("odd", ["\xa0", "\u3000", "\u200b", "\f", "\0", "\udcff"])
@pytest.mark.parametrize("pack", [lambda b: b, gzip.compress])
def test_odd_characters_hide_no_secret(odd, pack):
    """Made-up credentials beside characters that do not print, and a byte that is not UTF-8."""
    content = f"é {odd} password = made-up-for-this-test {odd}".encode(errors="surrogateescape")
    hidden = base64.b64encode(pack(content)).decode()
    _, spans = secrets(f"x {hidden} y")
    assert len(spans) == 1 and 2 <= spans[0][0] < spans[0][2] <= 2 + len(hidden)


@pytest.mark.parametrize("shift", range(0, 32, 3))
def test_pieces_keep_names_and_values_together(shift):
    """A made-up credential around the end of the first piece of compressed data."""
    content = b"ab " * ((PIECE - 32) // 3) + b"." * shift + b" password = made-up-for-this-test end"
    _, spans = secrets(base64.b64encode(gzip.compress(content)).decode())
    assert len(spans) == 1


@pytest.mark.parametrize("shift", range(0, 40, 7))
@pytest.mark.parametrize("wrap", [lambda b: b, base64.b64encode, lambda b: quote(b, safe="").encode()])
def test_cuts_through_unbroken_data_hide_no_secret(monkeypatch, shift, wrap):
    """A made-up credential around the place where compressed data without blanks is cut."""
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 12)
    monkeypatch.setattr(secret_scan, "LONGEST", 1 << 15)
    lead = (1 << 15) * 3 // 4 if wrap is base64.b64encode else 1 << 15
    content = wrap(b"~" * (lead - shift) + b"password=made-up-for-this-test" + b"~" * (1 << 16))
    _, spans = secrets(base64.b64encode(gzip.compress(b"?" + content)).decode())
    assert [kind for _, kind, _ in spans] == [0]


def test_blanks_in_compressed_data_part_no_secret():
    """A made-up credential whose name and value are millions of blanks apart."""
    content = b"password =" + b" " * 3 * PIECE + b"made-up-for-this-test"
    assert len(secrets(base64.b64encode(gzip.compress(content)).decode())[1]) == 1


def test_memory_does_not_follow_the_unpacked_size():
    text = base64.b64encode(gzip.compress(b"x" * (256 << 20), 1)).decode()
    tracemalloc.start()
    assert secrets(text) == ([], [])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 200 << 20


def test_decoding_ends_on_long_and_looping_texts():
    assert secrets("%25" * 3000 + "A" * 200_000 + "\\u0041" * 500) == ([], [])


def plain_personal_data(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_matches_its_patterns(documents, by_id):
    rng = random.Random(4)
    bits = ["a@b.cc", "x.y@", "@", "_", "+44 (0)20 7946 0958", "4111 1111 1111 1111", "4111111111111112", "192.168.0.1", ".", "256.1.1.1", "0007", "-", " ", "é"]
    texts = ["".join(rng.choice(bits) for _ in range(12)) for _ in range(200)]
    found = by_id(find_personal_data(documents([*enumerate(texts), (900, None), (901, "9" * 50_000)])))
    for i, text in enumerate(texts):
        assert found[i]["base_sha256"] == digest(plain_personal_data(text), ["email", "ip", "card", "phone"]), text
    assert found[900]["base_sha256"] == EMPTY


def test_context_and_checksums_of_personal_data(documents, by_id):
    # Published example numbers, not those of real accounts.
    texts = ["Please call +442079460958 now", "Nothing here +442079460958 now", "IBAN GB82 WEST 1234 5698 7654 32 please", "GB83 WEST 1234 5698 7654 32"]
    found = by_id(find_personal_data(documents(list(enumerate(texts)))))
    assert found[0]["scored_spans"][0]["score"] > found[1]["scored_spans"][0]["score"]
    assert [found[i]["n_iban"] for i in range(4)] == [0, 0, 1, 0]


def test_accounts_in_a_row_are_all_found(documents, by_id):
    # Published example numbers, not those of real accounts.
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    texts = [" ".join(accounts), " ".join(reversed(accounts)), f"AB12 CDEF 1234 {accounts[0]}"]
    found = by_id(find_personal_data(documents(list(enumerate(texts)))))
    for i, text in enumerate(texts):
        spans = [text[s["start"] : s["end"]] for s in found[i]["scored_spans"] if s["kind"] == "iban"]
        assert spans == [a for a in sorted(accounts, key=text.find) if a in text]


def plain_hits(text, items):
    """Words hit and items found, by trying every window at every place."""
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found = cut(text), set(), set()
    for item, item_text in items:
        own = cut(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [2_000_000, 40])
def test_contamination_matches_brute_force(spark, documents, by_id, block_chars):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["the", "Of", "and", "é", "x1"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 9, 10, 14]) if i else 12)) for i in range(8)] + [(8, None), (9, " ,.")]
    texts = [some(rng.randrange(60)) for _ in range(60)] + [f"{some(5)}, {items[0][1].upper()}! {some(4)}", None, ""]
    docs = documents(list(enumerate(texts)))
    # Extra columns with names that differ only in case or are used inside must not disturb.
    docs = docs.select("*", F.lit(1).alias("TEXT"), F.lit(2).alias("found"), F.lit(3).alias("n_words"))
    found = by_id(contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_chars=block_chars))
    for i, text in enumerate(texts):
        n_words, n_hit, ids = plain_hits(text, items)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (n_words, n_hit, ids)
        assert found[i]["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_contaminated_documents_are_dropped_whole(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents([(1, f"Before. {passage} after"), (2, "clean"), (3, None), (2, "clean")])
    kept = drop_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id bigint, text string"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert drop_contaminated(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 4


def best_segmentation(word, scores):
    """(score, tokens) over every segmentation, by recursion from the end."""
    if not word:
        return 0.0, 0
    options = []
    for start in range(len(word)):
        score, n = best_segmentation(word[:start], scores)
        if word[start:] in scores:
            options.append((score + scores[word[start:]], n + 1))
        if start == len(word) - 1:
            size = len(word[-1].encode())
            options.append((score + size * BYTE_SCORE, n + size))
    return max(options, key=lambda o: (round(o[0], 9), -o[1]))


def test_token_counts_match_every_segmentation(documents, by_id):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    words = ["the", "therefore", "there", "thx", "x漢", "ation", "nations", "zq"]
    counts = WordCounts(scores, max_words=5)
    for word in words:
        counts.add({word, "▁" + word})
        assert counts.counts["▁" + word] == best_segmentation("▁" + word, scores)[1]
    found = by_id(count_tokens(documents([(1, "the therefore\n there"), (2, None), (3, "")])))
    assert found[1]["n_tokens"] == sum(best_segmentation("▁" + w, scores)[1] for w in ("the", "therefore", "there"))
    assert found[2]["n_tokens"] == found[3]["n_tokens"] == 0
