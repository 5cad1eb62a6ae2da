"""Save default risk models alongside the tables, load them, and score with any model type.

A model is None when its training data was missing a class. That result is saved too, so a scoring
job never silently falls back to a stale model.
"""

import uuid
from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.models.forest import Forest
from lendloom.models.scorecard import TERMS_SCHEMA, Scorecard
from lendloom.operators.reshape import create_local_frame
from lendloom.sources.store import Table

Model = Scorecard | Forest | None

# Fallback score when there is no model; favours neither class.
NEUTRAL_SCORE = 0.5


def store_model(
    spark: SparkSession, model: Model, model_dir: str, name: str
) -> DataFrame:
    """Save or overwrite a model. Its table holds a scorecard's terms or a forest's path."""
    if isinstance(model, Forest):
        relative_path = f"{name}_trees/{uuid.uuid4().hex}"
        model.model.save(f"{model_dir}/{relative_path}")
        model_df = create_local_frame(spark, [[relative_path]], "files string")
    else:
        model_df = create_local_frame(
            spark, model.terms() if model else [], TERMS_SCHEMA
        )
    return Table(spark, model_dir, name).replace(model_df.coalesce(1))


def load_model(spark: SparkSession, model_dir: str, name: str) -> Model:
    """Load the latest model saved under ``name``."""
    model_rows = Table(spark, model_dir, name).read().collect()
    if not model_rows:
        return None
    if "files" in model_rows[0]:
        return Forest(
            RandomForestRegressionModel.load(f"{model_dir}/{model_rows[0].files}")
        )
    return Scorecard.from_terms(model_rows)


def with_scores(
    df: DataFrame, model: Model, fallback: float | None = NEUTRAL_SCORE
) -> DataFrame:
    """Add the model's ``score``, or the fallback if there is no model."""
    return (
        model.score(df)
        if model
        else df.withColumn("score", F.lit(fallback).cast("double"))
    )


def score_with_models(
    df: DataFrame, models: Sequence[Model], id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols``, the model index (``number``) and ``score`` per input row and model.

    The input is scanned once, and scorecards with the same scaling share standardised features.
    """
    scores, cols_by_scaling = [], {}
    for index, model in enumerate(models):
        if isinstance(model, Scorecard):
            if model.scaling not in cols_by_scaling:
                cols_by_scaling[model.scaling] = f"_inputs_{index}"
                df = df.withColumn(
                    cols_by_scaling[model.scaling], model.scaling.inputs()
                )
            scores.append(model.score_of(F.col(cols_by_scaling[model.scaling])))
        else:
            df = with_scores(df, model).withColumnRenamed("score", f"_score_{index}")
            scores.append(F.col(f"_score_{index}"))
    return df.select(*id_cols, F.posexplode(F.array(*scores)).alias("number", "score"))
