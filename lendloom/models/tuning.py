"""Hyperparameter tuning for the credit default model, using cross-validation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET
from lendloom.models.dataset import (
    HOLDOUT,
    TRAIN,
    TRAINING_END,
    build_modelling_table,
    exclude_fold,
    filter_split,
    with_folds,
)
from lendloom.models.forest import fit_forest
from lendloom.models.registry import Model, score_with_models, store_model, with_scores
from lendloom.models.scorecard import ScorecardConfig, fit_scorecards
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import create_local_frame, union_by_name
from lendloom.operators.separation import class_separation
from lendloom.scratch import materialize, output_folder
from lendloom.session import map_concurrently
from lendloom.sources.store import publish

BEST_MODEL = "best_default_model"
TUNING_FOLDS = 3

LOGISTIC, FOREST = "logistic", "forest"

LEADERBOARD_SCHEMA = (
    "position int, family string, settings string, class_weights string, "
    "mean_auc double, auc_stddev double, selected boolean, holdout_auc double"
)


@dataclass(frozen=True)
class Candidate:
    """A model family, its hyperparameters and whether to use balanced class weights."""

    family: str
    settings: Mapping[str, float]
    balanced: bool

    def describe(self) -> tuple[str, str, str]:
        """Return the family, settings and class weights formatted for the leaderboard."""
        return (
            self.family,
            json.dumps(self.settings),
            "balanced" if self.balanced else "natural",
        )


SEARCH_SPACE = tuple(
    Candidate(family, settings, balanced)
    for family, settings in [
        (LOGISTIC, {"penalty": 0.005}),
        (LOGISTIC, {"penalty": 0.05}),
        (LOGISTIC, {"penalty": 0.5}),
        (FOREST, {"trees": 30, "depth": 3}),
        (FOREST, {"trees": 30, "depth": 5}),
    ]
    for balanced in (True, False)
)

Trial = tuple[Candidate, int | None]


def fit_trials(train_df: DataFrame, trials: Sequence[Trial]) -> list[Model]:
    """Fit each candidate, excluding its validation fold. Logistic fits share passes over the data."""
    scorecard_configs = {
        index: ScorecardConfig(
            balanced=candidate.balanced, held_out_fold=fold, **candidate.settings
        )
        for index, (candidate, fold) in enumerate(trials)
        if candidate.family == LOGISTIC
    }
    scorecards = dict(
        zip(
            scorecard_configs,
            fit_scorecards(train_df, list(scorecard_configs.values())),
        )
    )

    def get_or_fit_model(index: int) -> Model:
        candidate, fold = trials[index]
        if index in scorecards:
            return scorecards[index]
        fold_train_df = exclude_fold(train_df, fold)
        return fit_forest(
            fold_train_df, balanced=candidate.balanced, **candidate.settings
        )

    return map_concurrently(train_df.sparkSession, get_or_fit_model, range(len(trials)))


def rank_candidates(
    train_df: DataFrame, candidates: Sequence[Candidate], folds: int
) -> list[tuple[Candidate, float | None, float | None]]:
    """Return each candidate with the mean and standard deviation of its per-fold AUC, best first."""
    folds_df = materialize(with_folds(train_df, folds))
    candidate_indices = range(len(candidates))
    fold_ids = range(1, folds + 1)
    models = fit_trials(folds_df, list(product(candidates, fold_ids)))
    scores = union_by_name(
        score_with_models(
            folds_df.where(f"fold = {fold}"),
            models[fold - 1 :: folds],
            [TARGET, "fold"],
        )
        for fold in fold_ids
    )
    fold_metrics = class_separation(scores, ["number", "fold"], "score", TARGET)
    summary = summarize(
        fold_metrics, "number", mean=F.avg("auc"), spread=F.stddev_samp("auc")
    )
    auc_stats = {index: (mean, stddev) for index, mean, stddev in summary.collect()}
    results = [
        (candidates[index], *auc_stats.get(index, (None, None)))
        for index in candidate_indices
    ]
    return sorted(results, key=lambda result: -(result[1] or 0.0))


def _holdout_auc(table: DataFrame, model: Model) -> float | None:
    scored = with_scores(filter_split(table, HOLDOUT), model)
    metrics = class_separation(scored, "split", "score", TARGET).first()
    return metrics.auc if metrics else None


def tune(
    table: DataFrame, folder: str, candidates: Sequence[Candidate], folds: int
) -> DataFrame:
    """Refit the best candidate on the full training set, save it and return the leaderboard.

    The search uses only training rows, so the selected model's holdout AUC is an unbiased estimate.
    """
    train_df = filter_split(table, TRAIN)
    (best_candidate, *best_auc_stats), *other_results = rank_candidates(
        train_df, candidates, folds
    )
    [best_model] = fit_trials(train_df, [(best_candidate, None)])
    store_model(table.sparkSession, best_model, folder, BEST_MODEL)
    rows = [
        (
            1,
            *best_candidate.describe(),
            *best_auc_stats,
            True,
            _holdout_auc(table, best_model),
        )
    ]
    for position, (candidate, *auc_stats) in enumerate(other_results, start=2):
        rows.append((position, *candidate.describe(), *auc_stats, False, None))
    return create_local_frame(table.sparkSession, rows, LEADERBOARD_SCHEMA)


def default_model_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    folds: int = TUNING_FOLDS,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Search model families, settings and class weights; store the best model and a leaderboard."""
    folder = output_folder(spark, output_dir)
    leaderboard = tune(
        build_modelling_table(spark, input_dir, training_end),
        folder,
        SEARCH_SPACE,
        folds,
    )
    return publish(leaderboard.coalesce(1), folder, "default_model_leaderboard")
