"""Near duplicates, repeated passages and packing against brute force, on made-up rows."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from kahu.llm import near_dedup
from kahu.llm.embedding_dedup import near_duplicate_vectors
from kahu.llm.line_dedup import dedup_lines, keep_first_passages
from kahu.llm.near_dedup import keep_one_of_each, near_duplicate_groups
from kahu.llm.packing import LETTERS, VOCABULARY_FILE, ChunkTokenizer, Lengths, best_fit, pack, place, reduce_instance, sequences


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_document_groups_match_brute_force(documents, by_id):
    rng = random.Random(8)
    rows = []
    for size, copies, edits in ((120, 40, 3), (60, 12, 1), (200, 30, 6), (3, 3, 0)):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        rows += [edited(rng, base, rng.randrange(edits + 1)) for _ in range(copies)]
        rows += [" ".join(base).upper()] * 3
    rows += [" ".join(f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 90))) for _ in range(60)] + [None, "", " \n"]
    rng.shuffle(rows)
    sets = [shingle_set(t) for t in rows]

    def groups(percent):
        linked = [
            (i, j)
            for i in range(len(rows))
            for j in range(i)
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        ]
        return components(range(len(rows)), linked)

    expected, removed = groups(85), groups(80)
    assert expected != removed
    docs = documents(list(enumerate(rows)))
    found = by_id(near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in range(len(rows))
    }
    kept = keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(removed.values()))


def test_texts_just_below_the_limit_do_not_meet_pair_by_pair(documents, by_id, monkeypatch):
    """Texts of a large group that are linked with few of the others, in one block and in several."""
    rng = random.Random(22)
    base = [f"w{i}" for i in range(300)]
    rows = [edited(rng, base, 3) for _ in range(150)]
    rows += [edited(rng, rows[rng.randrange(150)].split(), 1) for _ in range(20)]
    sets = [shingle_set(t) for t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = components(range(len(rows)), linked)
    pairs, verified = [], near_dedup.verified
    monkeypatch.setattr(near_dedup, "verified", lambda found, *rest: pairs.append(found.count()) or verified(found, *rest))
    for size in (near_dedup.BLOCK_BYTES, 20_000):
        monkeypatch.setattr(near_dedup, "BLOCK_BYTES", size)
        found = by_id(near_duplicate_groups(documents(list(enumerate(rows)))))
        assert {i: r["component_id"] for i, r in found.items()} == expected
    assert max(pairs) < 10 * len(rows)


def test_document_groups_of_odd_tables(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    rows = near_duplicate_groups(documents([(None, "a b"), (3, "a b"), (3, "a b"), (1, "A  b")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [("1", "1", True), ("3", "1", False), ("3", "1", False), ("None", "None", True)]


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = list(rng.normal(size=(150, 24)))
    for copies, noise in ((60, 0.05), (25, 0.15), (2, 0.01)):
        centre = rng.normal(size=24)
        vectors += list(centre + noise * rng.normal(size=(copies, 24)))
    vectors += [vectors[0]] * 4 + [vectors[1] * 1000]
    usable = np.array(vectors, np.float32).astype(float)
    units = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    expected = components(range(len(units)), np.argwhere(linked).tolist())
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(usable)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    for i in range(len(units)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), expected[i], expected[i] == i)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_close_clusters_and_small_groups_are_found_beside_a_large_one(spark):
    """Clusters larger than the lists that link with each other, and pairs beside a group of a third of all rows."""
    rng = np.random.default_rng(14)

    def around(centre, n, similarity):
        noise = rng.normal(size=(n, 64))
        noise -= np.outer(noise @ centre, centre)
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        return np.sqrt(similarity) * centre + np.sqrt(1 - similarity) * noise

    def direction():
        x = rng.normal(size=64)
        return x / np.linalg.norm(x)

    first = direction()
    second = around(first, 1, 0.97**2)[0]
    parts = [around(first, 20, 0.99), around(second, 20, 0.99), around(direction(), 300, 0.98)]
    parts += [around(direction(), 2, 0.97) for _ in range(150)] + [rng.normal(size=(260, 64))]
    units = np.concatenate(parts)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked[:20, 20:40].any()
    expected = components(range(len(units)), np.argwhere(linked).tolist())
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (linked[i].sum(), expected[i]) for i in range(len(units))}


def test_every_rare_pair_among_many_vectors_is_found(spark):
    """Two hundred linked pairs among fifty thousand vectors that point anywhere."""
    rng = np.random.default_rng(21)
    vectors = rng.normal(size=(50_200, 64))
    vectors[-200:] = vectors[:200] + 0.3 * rng.normal(size=(200, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.flatnonzero((units[-200:] * units[:200]).sum(1) >= 0.95)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = {(r.vec_id, r.component_id, r.n_links) for r in near_duplicate_vectors(table).filter("n_links > 0").collect()}
    assert found == {(i, i, 1) for i in linked} | {(50_000 + i, i, 1) for i in linked}


def brute_lines(texts, min_words):
    """Deletes every line that lies in a run of enough words with an earlier copy."""
    cut = [[(i, x.strip(" \t\r")) for i, x in enumerate((t or "").split("\n")) if x.strip(" \t\r")] for t in texts]
    seen, deleted = {}, defaultdict(set)
    for d, lines in enumerate(cut):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        deleted[d] |= {i for i, _ in lines[a:b]}
                    else:
                        seen[run] = d
    return ["\n".join(x for i, x in enumerate((t or "").split("\n")) if i not in deleted[d]) for d, t in enumerate(texts)]


@pytest.mark.parametrize("min_words", [4, 9])
def test_repeated_passages_match_brute_force(documents, by_id, min_words):
    rng = random.Random(10)
    pool = ["a b c", "d", "e f", " e f\t", "g h i j k l m n o p", "", "q r", "s t u v"]
    texts = ["\n".join(rng.choice([*pool, f"own{rng.random()} word"]) for _ in range(rng.randrange(1, 12))) for _ in range(40)]
    texts += ["\n".join(["z"] * 30)]
    found = by_id(dedup_lines(documents(list(enumerate(texts))), min_words))
    assert [found[i]["text"] for i in range(len(texts))] == brute_lines(texts, min_words)


def test_repeated_rows_do_not_disturb_passages(documents):
    rng = random.Random(15)
    pool = ["a b c", "d", "e f", "g h", "", "q r", "s t u v"]
    texts = ["\n".join(rng.choice([*pool, f"own{rng.random()} word"]) for _ in range(rng.randrange(3, 14))) for _ in range(40)]
    rows = list(enumerate(texts))
    found = {(r.doc_id, r.text) for r in dedup_lines(documents(rows + rows[::2] + rows[::4]), 7).collect()}
    assert found == set(enumerate(brute_lines(texts, 7)))


def test_passages_of_odd_tables(documents, by_id):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = documents([(2, passage), (1, f"{passage}\nown line"), (3, None), (4, ""), (5, f"x\n{passage}\ny")])
    kept = by_id(keep_first_passages(docs))
    assert {i: r["text"] for i, r in kept.items()} == {1: f"{passage}\nown line", 3: None, 4: "", 5: "x\ny"}
    assert kept[5]["n_chars"] == 3
    assert dedup_lines(documents([])).count() == 0


def test_packing_keeps_every_token(documents):
    rng = random.Random(11)
    words = ["the", "Über", "don't", "x1", "a-b", "<|endoftext|>", "漢字", "İx", "end.", "\xa0", "é"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 50, 700, 2500]))) for _ in range(80)] + [None, "", "Σας ΣΑΣ"]
    docs = documents(list(enumerate(texts)))
    packed = pack(docs, shard_pieces=30)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    full = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_sequence = defaultdict(list)
    for r in rows:
        ids = full[r.doc_id][r.start : r.start + r.length]
        assert r.start == 2048 * r.piece and len(ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        by_sequence[r.sequence_id].append((r.offset, ids))
    assert sum(r.length for r in rows) == sum(map(len, full.values()))
    joined = {s: [x for _, ids in sorted(parts) for x in ids] for s, parts in by_sequence.items()}
    for parts in by_sequence.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= 2048
    assert {r.sequence_id: r.ids for r in sequences(docs, packed).collect()} == joined
    assert pack(documents([])).count() == 0


def test_words_are_tokenized_once_whatever_marks_follow():
    """Made-up words and letters, some of which the tokenizer takes apart."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    plain, tokenizer = Tokenizer.from_file(vocabulary), ChunkTokenizer(vocabulary)

    def check(texts):
        for text, ids in zip(texts, tokenizer.ids(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0], text

    check(["wortel über, x\0! <|endoftext|>. it's", None, "", " \xa0 ", "don't\x1c a-b, İ, \u0959, \u095c!", "e\u0301, =\u0338"])
    letters = [c for c in map(chr, range(0x600)) if re.match(f"[{LETTERS}]", c)]
    check([f"{c}, a{c}{c}! ({c})" for c in letters])
    seen, encode = [], tokenizer.encode
    tokenizer.encode = lambda texts: seen.extend(texts) or encode(texts)
    check(["wortel! wortel, über... (über) wortel"])
    assert seen == ["...", "(über)"]


def test_shards_pack_as_well_as_the_whole(documents):
    """Two lengths that fill a sequence together, in equal number: no shard may get more of one."""
    texts = ["the " * n for n in (1499, 547) for _ in range(150)]
    packed = pack(documents(list(enumerate(texts))), shard_pieces=40)
    assert {r["length"] for r in packed.select("length").distinct().collect()} == {1500, 548}
    assert packed.select("sequence_id").distinct().count() <= 150 + 8


def fewest_bins(lengths, size):
    """The optimum, by trying every bin for every piece."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                put(i + 1, [*rest, room - lengths[i]])
        put(i + 1, [*rooms, size - lengths[i]])

    put(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    rng = random.Random(12)
    for _ in range(150):
        lengths = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 9))), reverse=True)
        left = Lengths(np.array(lengths))
        fixed = [group for group, n in reduce_instance(left, 20) for _ in range(n)]
        rest = [x for x in left.order for _ in range(left.left[x])]
        assert sorted([x for g in fixed for x in g] + rest) == sorted(lengths)
        assert all(sum(g) <= 20 for g in fixed)
        assert len(fixed) + fewest_bins(sorted(rest, reverse=True), 20) == fewest_bins(lengths, 20)
        assert sum(map(sum, best_fit(left, 20))) == sum(rest)


def test_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(13).integers(1, 2049, 20_000)
    number, _ = place(lengths, 2048)
    assert number.max() + 1 <= 1.01 * -(-lengths.sum() // 2048)
