"""Crash-severity classifier: class weights, training, evaluation and scoring.

The model is a four-class (multinomial) logistic regression predicting the
derived severity label of a fact from its nine numeric columns: the five
surrogate ids and the four injury measures. Classes are balanced with weights
``rows / (classes x rows in class)``; a NULL feature is replaced by that
feature's mean; features are standardized inside the solver and there is no
regularization.

The label is a function of three of the features (fatal, serious and minor
counts), so in-sample scores are high by construction and say nothing about
predictive skill; ``CONTEXT_FEATURES`` trains on the five ids alone to show
the skill the context carries.

Training runs on the whole training table through MLlib's distributed
optimizer; evaluation aggregates per-label counts (a confusion matrix of at
most 16 cells) and takes the areas under all ROC curves from rows counted by score, so
nothing but small summaries meets on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kahu.schemas import FACT_COLUMNS
from kahu.sources.tables import write_stage

FEATURES = list(FACT_COLUMNS)
CONTEXT_FEATURES = ["date_id", "location_id", "weather_id", "vehicle_id", "road_id"]
LABEL = "crashseverity"
# Output column per class, in report order.
PROBABILITY_COLUMNS = {
    "Fatal": "prob_fatal",
    "Serious": "prob_serious",
    "Minor": "prob_minor",
    "No Injury": "prob_no_injury",
}
MAX_ITER = 20
# The solver holds a partition's rows in memory, where they take far more than in the compact files of facts.
ROWS_PER_TASK = 1_000_000

METRICS_SCHEMA = "accuracy double, precision double, recall double, f1_score double, log_loss double, roc_auc double"
SCORED_SCHEMA = (
    "predicted_crashseverity string, probability double, prob_fatal double, prob_serious double, "
    "prob_minor double, prob_no_injury double, " + ", ".join(f"{c} bigint" for c in FACT_COLUMNS)
)


def class_weights(training: DataFrame) -> DataFrame:
    """(crashseverity, n, weight) so that every present label carries equal total weight."""
    counts = training.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    # One row per label (at most four), so a whole-table window is cheap here.
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    labels = F.count(F.lit(1)).over(everything)
    return counts.select(LABEL, "n", (total / (labels * F.col("n"))).cast("double").alias("weight"))


def _inputs(features: list[str]) -> list[str]:
    return [f"_in_{f}" for f in features]


def _imputed(features: list[str]) -> list[str]:
    return [f"_imp_{f}" for f in features]


def prepare(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Adds the model inputs (features as doubles under their own names); keeps every column."""
    return df.select("*", *[F.col(f).cast("double").alias(i) for f, i in zip(features, _inputs(features))])


def pipeline(features: list[str] = FEATURES) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc"),
            Imputer(inputCols=_inputs(features), outputCols=_imputed(features), strategy="mean"),
            VectorAssembler(inputCols=_imputed(features), outputCol="features"),
            LogisticRegression(
                family="multinomial",
                weightCol="weight",
                maxIter=MAX_ITER,
                regParam=0.0,
                standardization=True,
            ),
        ]
    )


def dealt(training: DataFrame, rows: int) -> DataFrame:
    """``training`` in partitions of about ``ROWS_PER_TASK`` rows, where its files would give larger ones."""
    parts = math.ceil(rows / ROWS_PER_TASK)
    return training.repartition(parts, F.rand(31)) if parts > training.rdd.getNumPartitions() else training


def fit(training: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    weights = class_weights(training).localCheckpoint()
    rows = weights.agg(F.sum("n")).first()[0] or 0
    prepared = prepare(dealt(training.select(*features, LABEL), rows), features)
    return pipeline(features).fit(prepared.join(F.broadcast(weights.select(LABEL, "weight")), LABEL))


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def coefficients(spark: SparkSession, model: PipelineModel, features: list[str] = FEATURES) -> DataFrame:
    """(crashseverity, feature, coefficient) for every class and feature, intercepts included."""
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for i, label in enumerate(labels_of(model)):
        for j, feature in enumerate(features):
            rows.append((label, feature, float(matrix[i][j])))
        rows.append((label, "intercept", float(intercepts[i])))
    return spark.createDataFrame(rows, f"{LABEL} string, feature string, coefficient double")


def with_probabilities(inputs: DataFrame, lr: LogisticRegressionModel, columns: list[str]) -> DataFrame:
    """``inputs`` with ``_p``, the model's probability of each class.

    Written as column expressions, which Spark compiles with the rest of the
    query; the model's own transformation makes several vectors for each row.
    """
    matrix, intercepts = lr.coefficientMatrix.toArray().tolist(), lr.interceptVector.toArray().tolist()
    if math.inf in intercepts:
        # Trained on a single label: it is certain.
        return inputs.withColumn("_p", F.array(*[F.lit(float(b == math.inf)) for b in intercepts]))
    margins = [reduce(add, [F.lit(w) * F.col(c) for w, c in zip(row, columns, strict=True)]) + F.lit(b) for row, b in zip(matrix, intercepts, strict=True)]
    places = range(len(margins))
    inputs = inputs.select("*", *[m.alias(f"_m{i}") for i, m in enumerate(margins)])
    # Relative to the largest margin, no exponential overflows.
    inputs = inputs.withColumn("_top", F.array_max(F.array(*[f"_m{i}" for i in places])))
    inputs = inputs.select("*", *[F.exp(F.col(f"_m{i}") - F.col("_top")).alias(f"_e{i}") for i in places])
    inputs = inputs.withColumn("_sum", reduce(add, [F.col(f"_e{i}") for i in places]))
    return inputs.withColumn("_p", F.array(*[F.col(f"_e{i}") / F.col("_sum") for i in places]))


def score(model: PipelineModel, facts: DataFrame, features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Predicted label, its probability, one probability per class, then the kept columns.

    The label indexer is only used in fitting, so unlabelled facts can be scored.
    """
    keep = list(FACT_COLUMNS) if keep is None else keep
    inputs = model.stages[1].transform(prepare(facts.select(*{*keep, *features}), features))
    labels = labels_of(model)
    index = {label: i for i, label in enumerate(labels)}
    probs = with_probabilities(inputs, model.stages[-1], _imputed(features)).select(*keep, "_p")
    best = F.array_max("_p")
    names = F.array(*[F.lit(label) for label in labels])
    return probs.select(
        F.element_at(names, F.array_position("_p", best).cast("int")).alias("predicted_crashseverity"),
        best.alias("probability"),
        *[
            (F.get(F.col("_p"), index[label]) if label in index else F.lit(0.0)).alias(column)
            for label, column in PROBABILITY_COLUMNS.items()
        ],
        *keep,
    )


# Equal steps of a score, within which rows are first counted.
SCORE_STEPS = 4096
AREA_PARTS = "label int, lowest double, hits bigint, others bigint, area double"


def area_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label of one sorted range of scores: its lowest score, its rows, and the pairs ranked right within it."""
    parts: dict[int, dict] = {}
    for batch in batches:
        labels, scores, all_hits, all_others = (batch.column(n).to_numpy() for n in ("label", "score", "hits", "others"))
        cuts = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(labels)], strict=True):
            if start == stop:
                continue
            hits, others = all_hits[start:stop], all_others[start:stop]
            label = int(labels[start])
            part = parts.setdefault(label, {"label": label, "lowest": float(scores[start]), "hits": 0, "others": 0, "area": 0.0})
            below = part["others"] + np.cumsum(others) - others
            part["area"] += float((hits * (below + others / 2.0)).sum())
            part["hits"] += int(hits.sum())
            part["others"] += int(others.sum())
    if parts:
        types = pa.schema([("label", pa.int32()), ("lowest", pa.float64()), ("hits", pa.int64()), ("others", pa.int64()), ("area", pa.float64())])
        yield pa.RecordBatch.from_pylist(list(parts.values()), schema=types)


def ranked_counts(rows: DataFrame) -> DataFrame:
    """(label, score, hits, others): rows of the label and other rows per score.

    A step of scores that holds only one of both kinds has no pairs to rank within it and
    counts as one score. So only the steps where they mix are counted score by score.
    """
    rows = rows.withColumn("step", F.floor(F.col("score") * SCORE_STEPS).cast("int"))
    counts = [F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("others")]
    steps = write_stage(rows.groupBy("label", "step").agg(F.min("score").alias("score"), *counts), "score-steps")
    mixed = (F.col("hits") > 0) & (F.col("others") > 0)
    single = rows.join(F.broadcast(steps.filter(mixed).select("label", "step")), ["label", "step"], "left_semi")
    return steps.filter(~mixed).drop("step").unionByName(single.groupBy("label", "score").agg(*counts))


def roc_areas(scored: DataFrame, labels: list[str]) -> list[float]:
    """The area under each label's ROC curve against all others, exactly; equal scores count half.

    The area is the share of (row of the label, other row) pairs in which the first scores
    higher. One sort of the counted scores serves all labels, and each range of scores
    sends one row per label to the driver, which adds the pairs across ranges.
    """
    if not labels:
        return []
    judged = F.array(*[F.struct(F.col(PROBABILITY_COLUMNS[x]).alias("score"), (F.col(LABEL) == x).alias("hit")) for x in labels])
    rows = scored.select(F.posexplode(judged).alias("label", "judged")).select("label", "judged.*")
    ranges = ranked_counts(rows).repartitionByRange("label", "score").sortWithinPartitions("label", "score")
    right, hits, others = [0.0] * len(labels), [0] * len(labels), [0] * len(labels)
    for part in sorted(ranges.mapInArrow(area_parts, AREA_PARTS).collect(), key=lambda r: (r.label, r.lowest)):
        right[part.label] += part.area + part.hits * others[part.label]
        hits[part.label] += part.hits
        others[part.label] += part.others
    return [r / (h * o) for r, h, o in zip(right, hits, others, strict=True)]


def evaluate(model: PipelineModel, training: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row: accuracy, macro precision, recall and F1, log loss and macro one-vs-rest ROC AUC.

    Every training row counts once, unweighted. One aggregation gives the confusion
    cells (with log-loss sums) per label and prediction, at most 16; counts by score
    give all ROC areas.
    """
    spark = training.sparkSession
    labelled = score(model, training, features, keep=[LABEL])
    labels = labels_of(model)
    prob_of_true = F.coalesce(*[F.when(F.col(LABEL) == label, F.col(PROBABILITY_COLUMNS[label])) for label in labels])
    cells = {
        (r[LABEL], r["predicted_crashseverity"]): (r["n"], r["loss"])
        for r in labelled.groupBy(LABEL, "predicted_crashseverity")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(-F.log(F.greatest(prob_of_true, F.lit(1e-300)))).alias("loss"))
        .collect()
    }
    rows = sum(n for n, _ in cells.values())

    precisions, recalls, f1s, ranked = [], [], [], []
    for label in sorted({t for t, _ in cells}):
        tp = cells.get((label, label), (0, 0.0))[0]
        predicted = sum(n for (_, q), (n, _) in cells.items() if q == label)
        actual = sum(n for (t, _), (n, _) in cells.items() if t == label)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        precisions.append(precision)
        recalls.append(recall)
        f1s.append(2 * precision * recall / (precision + recall) if precision + recall else 0.0)
        if label in labels and 0 < actual < rows:
            ranked.append(label)

    def mean(values):
        return float(sum(values) / len(values)) if values else None

    accuracy = sum(n for (t, q), (n, _) in cells.items() if t == q) / rows if rows else None
    log_loss = sum(loss for _, loss in cells.values()) / rows if rows else None
    row = (accuracy, mean(precisions), mean(recalls), mean(f1s), log_loss, mean(roc_areas(labelled, ranked)))
    return spark.createDataFrame([row], METRICS_SCHEMA)
