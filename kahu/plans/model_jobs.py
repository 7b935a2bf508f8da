"""Runnable severity-model jobs over a data folder holding ``crash_records``.

The training table and the stored model belong to one snapshot of the crash
table (they sit beside its star schema), so their surrogate-id features always
match the dimensions they were built with.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.functions.severity import DERIVED_SEVERITY_SQL
from kahu.operators import severity_model as M
from kahu.operators import star as S
from kahu.plans.star_jobs import current_star
from kahu.sources.tables import replace_table
from kahu.workspace import path_exists

MODEL_NAME = "crash_severity_model"


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    star = current_star(spark, data_dir)
    if not star.version("training_data"):
        S.write_training_data(star)
    return star.table("training_data")


def _model_path(spark: SparkSession, data_dir: str) -> str:
    return current_star(spark, data_dir).path(MODEL_NAME)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity label: fact rows and the weight that balances the labels."""
    return M.class_weights(training_table(spark, data_dir))


COEFFICIENT_SCHEMA = "crashseverity string, feature string, coefficient double"


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the whole training table, replace the stored model, return its weights.

    A snapshot with no facts has nothing to fit: no model is stored and no weights are returned.
    """
    training = training_table(spark, data_dir)
    if training.isEmpty():
        return spark.createDataFrame([], COEFFICIENT_SCHEMA)
    model = M.fit(training)
    model.write().overwrite().save(_model_path(spark, data_dir))
    return M.coefficients(spark, model)


def stored_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored model of the current snapshot, trained first if there is none."""
    path = _model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_severity_model(spark, data_dir)
    return PipelineModel.load(path)


def evaluate_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy, macro precision/recall/F1, log loss and macro ROC AUC (NULLs with no facts)."""
    training = training_table(spark, data_dir)
    if training.isEmpty():
        return spark.createDataFrame([(None,) * 6], M.METRICS_SCHEMA)
    return M.evaluate(stored_model(spark, data_dir), training)


def predict_severity_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Predictions for any ten facts, inputs passed through."""
    facts = current_star(spark, data_dir).fact().limit(n)
    if facts.isEmpty():
        return spark.createDataFrame([], M.SCORED_SCHEMA)
    return M.score(stored_model(spark, data_dir), facts)


def score_all_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fact and replace the stored predictions table."""
    star = current_star(spark, data_dir)
    path = star.path("crash_predictions")
    facts = star.fact()
    scored = spark.createDataFrame([], M.SCORED_SCHEMA) if facts.isEmpty() else M.score(stored_model(spark, data_dir), facts)
    return spark.read.schema(M.SCORED_SCHEMA).parquet(replace_table(scored, path))


# Share of the training table held out when judging the context-only model.
HOLDOUT = 0.2
SPLIT_SEED = 17


def severity_model_context_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the five context ids alone and score a held-out fifth of the facts.

    With the injury counts left out, the label is no longer a function of the
    inputs, so these scores show how much severity the crash context predicts.
    """
    training = training_table(spark, data_dir)
    fit_part, held_out = training.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SPLIT_SEED)
    fit_part, held_out = fit_part.checkpoint(eager=True), held_out.checkpoint(eager=True)
    if fit_part.isEmpty() or held_out.isEmpty():
        metrics = spark.createDataFrame([(None,) * 6], M.METRICS_SCHEMA)
    else:
        metrics = M.evaluate(M.fit(fit_part, M.CONTEXT_FEATURES), held_out, M.CONTEXT_FEATURES)
    return metrics.select(
        F.lit(",".join(M.CONTEXT_FEATURES)).alias("features"),
        F.lit(fit_part.count()).alias("rows_trained"),
        F.lit(held_out.count()).alias("rows_evaluated"),
        "*",
    )


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

CLASS_WEIGHTS_SQL = f"""
WITH f AS (
  SELECT {DERIVED_SEVERITY_SQL} AS crashseverity
  FROM crash_records
  WHERE crashyear IS NOT NULL AND crashfinancialstartyear IS NOT NULL
    AND crashlocation1 IS NOT NULL AND crashlocation2 IS NOT NULL
    AND weathera IS NOT NULL AND light IS NOT NULL
    AND bus IS NOT NULL AND carstationwagon IS NOT NULL AND motorcycle IS NOT NULL
    AND othervehicletype IS NOT NULL AND speedlimit IS NOT NULL AND roadsurface IS NOT NULL
    AND roadcharacter IS NOT NULL AND roadworks IS NOT NULL AND trafficcontrol IS NOT NULL
),
c AS (SELECT crashseverity, count(*) AS n FROM f GROUP BY 1)
SELECT crashseverity, n, CAST((SELECT sum(n) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * n) AS weight FROM c
"""
