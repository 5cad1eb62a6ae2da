"""The interpretable default model: a penalised logistic regression on standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.labels import is_default
from lendloom.functions.arrays import array_sum, double_array_literal
from lendloom.models.dataset import ClassCounts
from lendloom.models.logistic import Objective, minimise
from lendloom.models.scaling import Scaling, feature_moments

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, coefficient double, center double, scale double"


@dataclass(frozen=True)
class Scorecard:
    """A fitted model with its input scaling. It scores with plain column expressions."""

    scaling: Scaling
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def from_terms(cls, terms: Sequence[Row]) -> "Scorecard":
        """Rebuild a model from the rows of ``terms``, in any order."""
        by_name = {row.term: row for row in terms}
        _, coefficients, centers, scales = zip(
            *(by_name[feature] for feature in FEATURES)
        )
        return cls(
            Scaling(centers, scales), coefficients, by_name[INTERCEPT].coefficient
        )

    def terms(self) -> list[tuple]:
        """The whole model as rows of ``TERMS_SCHEMA``."""
        features = zip(
            FEATURES, self.coefficients, self.scaling.centers, self.scaling.scales
        )
        return [*features, (INTERCEPT, self.intercept, None, None)]

    def contributions(self, inputs: Column) -> Column:
        """What each of a row's ``scaling.inputs`` adds to its log odds."""
        coefficients = double_array_literal(self.coefficients)
        return F.zip_with(
            inputs, coefficients, lambda value, coefficient: value * coefficient
        )

    def score_of(self, inputs: Column) -> Column:
        """The score for a row's ``scaling.inputs``, from 0 to 1; higher is riskier."""
        return 1 / (1 + F.exp(-self.intercept - array_sum(self.contributions(inputs))))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` to rows with packed features."""
        return rows.withColumn("score", self.score_of(self.scaling.inputs()))


@dataclass(frozen=True)
class ScorecardConfig:
    """How to fit a scorecard.

    The fit minimises the mean log loss plus ``penalty`` times the total of squared coefficients.
    If ``balanced``, that mean gives both classes the same weight. Nothing, not even the scaling,
    is learned from the rows whose ``fold`` is ``held_out_fold``.
    """

    features: Sequence[str] = FEATURES
    penalty: float = 0.05
    balanced: bool = True
    held_out_fold: int | None = None


def _training_stats(
    moments: Sequence[Row], fold: int | None
) -> tuple[ClassCounts, Scaling]:
    """The class sizes and the scaling of the rows outside a fold; of all rows if there is none."""
    groups = [group for group in moments if fold is None or group.fold != fold]
    sizes = (
        sum(
            group.rows
            for group in groups
            if group.pos == 0 and group.defaulted == defaulted
        )
        for defaulted in (False, True)
    )
    return ClassCounts(*sizes), Scaling.pooled(groups, len(FEATURES))


def fit_scorecards(
    train: DataFrame, recipes: Sequence[ScorecardConfig]
) -> list[Scorecard | None]:
    """Fit all recipes in the same passes over labelled rows; None where the rows lack a class."""
    folds = {recipe.held_out_fold for recipe in recipes}
    fold_of_row = F.col("fold") if folds - {None} else F.lit(0)
    moments = feature_moments(train, fold=fold_of_row, defaulted=is_default())
    prepared = {fold: _training_stats(moments, fold) for fold in folds}
    objectives = {}
    for number, recipe in enumerate(recipes):
        classes, scaling = prepared[recipe.held_out_fold]
        if all(classes):
            used = [feature in recipe.features for feature in FEATURES]
            weights = classes.row_weights(recipe.balanced)
            objectives[number] = Objective(
                scaling, used, weights, recipe.penalty, recipe.held_out_fold
            )

    models: list[Scorecard | None] = [None] * len(recipes)
    for number, optimum in zip(objectives, minimise(train, list(objectives.values()))):
        *coefficients, intercept = optimum.tolist()
        models[number] = Scorecard(objectives[number].scaling, coefficients, intercept)
    return models


def fit_scorecard(
    train: DataFrame, recipe: ScorecardConfig = ScorecardConfig()
) -> Scorecard | None:
    """Fit one scorecard, by default the class-balanced one on all 70 features."""
    return fit_scorecards(train, [recipe])[0]
