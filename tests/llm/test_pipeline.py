"""The whole pipeline on a few documents, odd ones included. All texts are made up for this test."""

import random

import corpus_pipeline
from kahu.llm.language_id import identify, keep_identified
from kahu.llm.line_dedup import keep_first_passages

WORDS = {"xa": "balo tiru menga sopi laru teki nuva", "xb": "schwurz pfint grelch krampf zwist bruck"}
COLUMNS = "doc_id bigint, text string, lang string, n_chars bigint, TEXT string, language int"


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice("aeiou") for _ in range(n))


def tables(spark, folder, rows, item):
    docs = spark.createDataFrame([(i, text, lang, len(text or "")) for i, text, lang in rows], "doc_id bigint, text string, lang string, n_chars bigint")
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").coalesce(1).write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, prose(rng, lang, 60), lang) for i in range(120) for lang in [rng.choice(list(WORDS))]]
    item, passage = prose(rng, "xa", 15), prose(rng, "xb", 60)
    near = rows[3][1].rsplit(" ", 1)[0]
    special = [
        (200, near, "xa"),
        (201, f"{prose(rng, 'xa', 40)} {item} {prose(rng, 'xa', 40)}", "xa"),
        (202, f"{prose(rng, 'xb', 50)}\n{passage}", "xb"),
        (203, f"{prose(rng, 'xb', 50)}\n{passage}", "xb"),
        (204, None, "xa"),
        (205, "", None),
        (206, "123 456", None),
        (207, prose(rng, "xa", 9000), None),
        (5, rows[5][1], rows[5][2]),
    ]
    tables(spark, str(tmp_path), rows + special, item)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    pieces = [(r.doc_id, r.piece) for r in packed.collect()]
    assert len(pieces) == len(set(pieces))
    kept = {i for i, _ in pieces}
    assert kept == ({i for i, _, _ in rows} | {200, 202, 203, 207}) - {max(3, 200)}
    lengths = {r.doc_id: r["sum(length)"] for r in packed.groupBy("doc_id").sum("length").collect()}
    # The second copy of the passage is gone.
    assert lengths[203] < 0.7 * lengths[202]


def test_an_empty_table(spark, tmp_path):
    tables(spark, str(tmp_path), [], "some item")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlabelled_documents_and_clashing_names(spark):
    rng = random.Random(2)
    passage = prose(rng, "xa", 50)
    rows = [(i, f"{prose(rng, 'xb', 20)}\n{passage}", None, 7, "other", i) for i in range(3)] + [(9, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for stage in (keep_identified, keep_first_passages):
        docs = corpus_pipeline.staged(stage(docs), "test-stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")] and docs.count() == 4
    found = {tuple(r)[0]: tuple(r) for r in docs.collect()}
    assert [passage in found[i][1] for i in range(3)] == [True, False, False] and found[1][4] == "other"
    assert found[1][3] == len(found[1][1])


def test_more_languages_than_a_sample_has_room_for(documents, monkeypatch):
    import kahu.llm.language_id as model

    monkeypatch.setattr(model, "MOST_SAMPLED", 300)
    # Each language has words of its own.
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{k}": ["".join(rng.choices(letters, k=6)) for _ in range(4)] for k in range(230)}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(list(words) * 12)]
    found = {r.doc_id: r for r in identify(documents(rows)).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in rows if found[i].held_out]
    assert len({lang for _, lang in held}) > 200 and sum(a == b for a, b in held) > 0.9 * len(held)
