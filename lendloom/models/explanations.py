"""Reason codes and feature contributions for the default risk models.

Jobs explain the deployed model saved in ``model_dir``, or fit a new one if it is not given.
"""

from collections import defaultdict

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.functions.arrays import names
from lendloom.models.dataset import TRAINING_END, build_modelling_table
from lendloom.models.forest import Forest
from lendloom.models.scorecard import Scorecard
from lendloom.models.scoring import load_or_fit_forest, load_or_fit_scorecard
from lendloom.operators.grouping import summarize
from lendloom.operators.matrices import map_rows
from lendloom.operators.reshape import create_local_frame
from lendloom.scratch import materialize, scratch_folder
from lendloom.sources.schemas import CLIENT_ID

NUM_REASON_CODES = 3


def _rank_contributions(contributions: Column | str, by_size: bool) -> Column:
    """Sort features by descending contribution (absolute value if ``by_size``), then by name."""

    def to_sortable_struct(contribution: Column, feature: Column) -> Column:
        sort_key = -F.abs(contribution) if by_size else -contribution
        return F.struct(
            sort_key, feature.alias("feature"), contribution.alias("contribution")
        )

    return F.sort_array(F.zip_with(contributions, names(FEATURES), to_sortable_struct))


def _explode_contributions(rows: DataFrame, ranked: Column) -> DataFrame:
    return rows.select(CLIENT_ID, F.posexplode(ranked)).select(
        CLIENT_ID,
        (F.col("pos") + 1).alias("position"),
        "col.feature",
        "col.contribution",
    )


def reason_codes(
    rows: DataFrame, model: Scorecard, reasons: int = NUM_REASON_CODES
) -> DataFrame:
    """Return each client's top features by log-odds contribution, without a shuffle."""
    contributions = model.contributions(model.scaling.inputs())
    ranked = _rank_contributions(contributions, by_size=False)
    return _explode_contributions(rows, F.slice(ranked, 1, reasons))


def score_reason_codes(
    spark: SparkSession,
    input_dir: str,
    reasons: int = NUM_REASON_CODES,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the features that most increase each applicant's default risk score."""
    table = build_modelling_table(spark, input_dir, training_end)
    model = load_or_fit_scorecard(table, model_dir)
    if model is None:
        schema = (
            f"{CLIENT_ID} bigint, position int, feature string, contribution double"
        )
        return create_local_frame(spark, [], schema)
    return reason_codes(table, model, reasons)


def leaf_contributions(spark: SparkSession, forest: Forest) -> list[np.ndarray]:
    """Return a leaves-by-features matrix of decision path contributions for each tree.

    Spark ML exposes tree nodes only in a saved model, where node ids follow leaf index order.
    """
    model_path = f"{scratch_folder(spark)}/forest"
    forest.model.save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    predictions = {(node.treeID, node.id): node.prediction for node in nodes}
    contributions = defaultdict(lambda: np.zeros(len(FEATURES)))
    leaves_by_tree = defaultdict(list)
    for node in sorted(nodes, key=lambda node: (node.treeID, node.id)):
        node_contributions = contributions[node.treeID, node.id]
        if node.leftChild < 0:
            leaves_by_tree[node.treeID].append(node_contributions)
            continue
        for child in (node.treeID, node.leftChild), (node.treeID, node.rightChild):
            contributions[child] += node_contributions
            contributions[child][node.split.featureIndex] += (
                predictions[child] - node.prediction
            )
    return [
        np.array(leaves) / len(leaves_by_tree) for leaves in leaves_by_tree.values()
    ]


def with_forest_contributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score`` and ``contributions``; the score is the base rate plus the contributions.

    At each split on a row's decision path, the change in default rate is attributed to the split
    feature.
    """
    matrices = leaf_contributions(rows.sparkSession, forest)

    def sum_contributions(leaves: np.ndarray) -> np.ndarray:
        return sum(
            matrix[leaf_ids] for matrix, leaf_ids in zip(matrices, leaves.astype(int).T)
        )

    contributions = map_rows(vector_to_array("leaves"), sum_contributions)
    return (
        forest.score_with_leaves(rows)
        .withColumn("contributions", contributions)
        .drop("leaves")
    )


def default_feature_importance(
    spark: SparkSession,
    input_dir: str,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the random forest's features by importance, per applicant and overall.

    ``contribution`` is what a feature adds to the applicant's default probability, and
    ``position`` ranks it by absolute value. ``overall_importance`` is the mean absolute
    contribution across all applicants.
    """
    table = build_modelling_table(spark, input_dir, training_end)
    forest = load_or_fit_forest(table, model_dir)
    if forest:
        explained = with_forest_contributions(table, forest)
    else:
        explained = table.withColumn(
            "contributions", F.array_repeat(F.lit(0.0), len(FEATURES))
        )
    applicants = materialize(explained.select(CLIENT_ID, "contributions"))

    exploded = applicants.select(F.posexplode("contributions"))
    importances = summarize(exploded, "pos", overall_importance=F.avg(F.abs("col")))
    overall_ranking = importances.select(
        names(FEATURES)[F.col("pos")].alias("feature"),
        "overall_importance",
        F.row_number()
        .over(Window.orderBy(F.desc("overall_importance"), "pos"))
        .alias("overall_position"),
    )
    ranked = _explode_contributions(
        applicants, _rank_contributions("contributions", by_size=True)
    )
    return ranked.join(F.broadcast(overall_ranking), "feature").select(
        *ranked.columns, "overall_importance", "overall_position"
    )
