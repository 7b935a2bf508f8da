"""Severity model: class-weight laws, in-sample quality, probabilities, save and reload."""

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from kahu.operators import severity_model as M
from kahu.plans import model_jobs
from kahu.workspace import fresh_dir


def test_class_weight_laws(spark, small_dir):
    rows = model_jobs.class_weights(spark, small_dir).collect()
    totals = [r.n * r.weight for r in rows]
    assert max(totals) - min(totals) < 1e-6
    facts = model_jobs.training_table(spark, small_dir).count()
    assert abs(sum(totals) - facts) < 1e-6


def test_model_quality_probabilities_and_reload(spark, small_dir):
    coefficients = model_jobs.train_severity_model(spark, small_dir).collect()
    assert len(coefficients) == 4 * (len(M.FEATURES) + 1)
    metrics = model_jobs.evaluate_severity_model(spark, small_dir).first()
    assert metrics.accuracy >= 0.9
    for name in ["accuracy", "precision", "recall", "f1_score", "roc_auc"]:
        assert 0.0 <= metrics[name] <= 1.0
    assert metrics.log_loss >= 0.0

    scored = model_jobs.score_all_crashes(spark, small_dir).collect()
    assert len(scored) == model_jobs.training_table(spark, small_dir).count()
    for r in scored[:500]:
        probs = [r.prob_fatal, r.prob_serious, r.prob_minor, r.prob_no_injury]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-6)
        assert r.probability == max(probs)

    model = model_jobs.stored_model(spark, small_dir)
    path = fresh_dir(spark, "test-model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    facts = model_jobs.training_table(spark, small_dir).limit(200)
    a = [tuple(r) for r in M.score(model, facts).collect()]
    b = [tuple(r) for r in M.score(reloaded, facts).collect()]
    assert a == b


def test_evaluation_on_a_hand_made_case(spark):
    # Made-up facts for the test: labels follow the injury counts exactly.
    rows = []
    for i in range(40):
        fatal, serious, minor = (1, 0, 0) if i % 4 == 0 else (0, 1, 0) if i % 4 == 1 else (0, 0, 1) if i % 4 == 2 else (0, 0, 0)
        label = ["Fatal", "Serious", "Minor", "No Injury"][i % 4]
        rows.append((i % 3 + 1, i % 5 + 1, 1, 1, 1, fatal, serious, minor, int(label != "No Injury"), label))
    training = spark.createDataFrame(
        rows,
        "date_id bigint, location_id bigint, weather_id bigint, vehicle_id bigint, road_id bigint, "
        "fatalcount bigint, seriousinjurycount bigint, minorinjurycount bigint, anyinjury bigint, crashseverity string",
    )
    metrics = M.evaluate(M.fit(training), training).first()
    assert metrics.accuracy == 1.0
    assert metrics.precision == 1.0 and metrics.recall == 1.0 and metrics.f1_score == 1.0
    assert metrics.roc_auc > 0.99


def test_roc_area_is_exact_where_scores_lie_close_together(spark):
    # Made-up scores for the test: many within a thousandth of each other, some equal.
    draw = random.Random(5)
    labels = ["Fatal", "Minor", "Serious"]
    rows = [(draw.choice(labels), *(0.5 + draw.randrange(400) * 1e-6 for _ in labels)) for _ in range(600)]
    got = M.roc_areas(spark.createDataFrame(rows, "crashseverity string, prob_fatal double, prob_minor double, prob_serious double"), labels)
    for i, label in enumerate(labels):
        hits = [r[i + 1] for r in rows if r[0] == label]
        others = [r[i + 1] for r in rows if r[0] != label]
        expected = sum((a > b) + 0.5 * (a == b) for a in hits for b in others) / (len(hits) * len(others))
        assert math.isclose(got[i], expected, abs_tol=1e-12)


def test_training_rows_are_dealt_into_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_TASK", 500)
    rows = spark.range(0, 5000, numPartitions=1)
    spread = M.dealt(rows, 5000)
    sizes = [len(part) for part in spread.rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 5000 and max(sizes) < 1000
    assert sorted(r.id for r in spread.collect()) == list(range(5000))


def test_scores_that_tell_labels_apart_are_not_ranked_one_by_one(spark):
    # Made-up scores for the test: all different; only those around 0.5 belong to both kinds of rows.
    rows = [(0, i / 5000, i > 2500 or i == 2490) for i in range(5000)]
    counts = M.ranked_counts(spark.createDataFrame(rows, "label int, score double, hit boolean")).collect()
    assert sum(r.hits for r in counts) == 2500 and sum(r.others for r in counts) == 2500
    few = M.ranked_counts(spark.createDataFrame([(0, x + i * 1e-9, x > 0.5) for x in (0.1, 0.9) for i in range(1000)], "label int, score double, hit boolean"))
    assert sorted((r.hits, r.others) for r in few.collect()) == [(0, 1000), (1000, 0)]


@pytest.mark.parametrize("labels", [["Minor"], ["Fatal", "Minor"], ["Fatal", "Minor", "No Injury", "Serious"]])
def test_probabilities_are_those_of_the_trained_model(spark, labels):
    # Made-up facts for the test, with labels drawn at random and some values missing.
    draw = random.Random(6)
    rows = [(*(draw.choice([None, 1, 2, 3, 40]) for _ in M.FEATURES), draw.choice(labels)) for _ in range(300)]
    facts = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in M.FEATURES) + ", crashseverity string").coalesce(1)
    model = M.fit(facts)
    own = model.transform(M.prepare(facts)).select(vector_to_array("probability").alias("p")).collect()
    for got, expected in zip(M.score(model, facts).collect(), own, strict=True):
        assert [got[M.PROBABILITY_COLUMNS[x]] for x in labels] == pytest.approx(expected.p, abs=1e-12)
        assert got.predicted_crashseverity == labels[expected.p.index(max(expected.p))]
