"""Out-of-sample evaluation of the default risk models."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import CLIENT_FEATURE_TABLES, FEATURES
from lendloom.features.labels import TARGET, is_default, is_labelled
from lendloom.features.loading import load_matrix
from lendloom.functions.flags import fill_missing_category
from lendloom.models.dataset import (
    HOLDOUT,
    TRAIN,
    TRAINING_END,
    build_modelling_table,
    pack_features,
    filter_split,
    with_folds,
)
from lendloom.models.registry import Model, score_with_models, with_scores
from lendloom.models.scorecard import ScorecardConfig, fit_scorecards
from lendloom.models.scoring import load_or_fit_scorecard
from lendloom.operators.reshape import (
    create_local_frame,
    union_by_name,
    aggregate_to_rows,
)
from lendloom.operators.separation import class_separation
from lendloom.scratch import materialize
from lendloom.sources.schemas import CLIENT_ID

NUM_FOLDS = 5
CUTOFF_PERCENTS = tuple(range(5, 100, 5))
GROUP_ATTRIBUTES = ("code_gender", "name_contract_type")


def _score_fold(df: DataFrame, fold: int, model: Model) -> DataFrame:
    """Return the labels and scores of one fold, using the model trained on the other folds."""
    fold_df = df.where(F.col("fold") == fold)
    return with_scores(fold_df, model).select(CLIENT_ID, TARGET, "fold", "score")


def default_cross_validation(
    spark: SparkSession, input_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each labelled application's out-of-fold score and the ROC AUC of its fold."""
    labelled = pack_features(load_matrix(spark, input_dir).where(is_labelled()))
    cv_df = materialize(with_folds(labelled, folds))
    fold_ids = range(1, folds + 1)
    models = fit_scorecards(
        cv_df, [ScorecardConfig(held_out_fold=fold) for fold in fold_ids]
    )
    scores = materialize(
        union_by_name(_score_fold(cv_df, *pair) for pair in zip(fold_ids, models))
    )
    auc_by_fold = class_separation(scores, "fold", "score", TARGET).select(
        "fold", F.col("auc").alias("fold_auc")
    )
    return scores.join(F.broadcast(auc_by_fold), "fold").select(
        *scores.columns, "fold_auc"
    )


def ablation_variants() -> dict[str, Sequence[str]]:
    """Return the feature sets to compare: all feature tables, each alone, and each left out."""
    variants = {"all": FEATURES}
    for table in CLIENT_FEATURE_TABLES:
        remaining = [name for name in FEATURES if name not in table.features]
        variants |= {
            f"only_{table.name}": table.features,
            f"without_{table.name}": remaining,
        }
    return variants


def feature_source_ablation(
    spark: SparkSession, input_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Compare holdout ROC AUC using all features, each source alone, and each source left out."""
    table = build_modelling_table(spark, input_dir, training_end)
    variants = ablation_variants()
    models = fit_scorecards(
        filter_split(table, TRAIN), list(map(ScorecardConfig, variants.values()))
    )
    scores = score_with_models(filter_split(table, HOLDOUT), models, [TARGET])
    metrics = class_separation(scores, "number", "score", TARGET)
    split_counts = Counter(dict(table.groupBy("split").count().collect()))
    fitted_variants = create_local_frame(
        spark,
        (
            (index, name, len(features), split_counts[TRAIN], split_counts[HOLDOUT])
            for index, (name, features) in enumerate(variants.items())
            if models[index]
        ),
        "number int, variant string, feature_count int, train_count bigint, holdout_count bigint",
    )
    auc_by_variant = metrics.select("number", F.col("auc").alias("holdout_auc"))
    return fitted_variants.join(auc_by_variant, "number", "left").drop("number")


def _score_holdout(
    spark: SparkSession, input_dir: str, training_end: str, model_dir: str | None
) -> DataFrame:
    """Score the holdout with a saved or newly fitted scorecard; return no rows without a model."""
    table = build_modelling_table(spark, input_dir, training_end)
    model = load_or_fit_scorecard(table, model_dir)
    return with_scores(filter_split(table, HOLDOUT), model).where(
        F.lit(model is not None)
    )


def cutoff_table(
    scored: DataFrame, percents: Sequence[int] = CUTOFF_PERCENTS
) -> DataFrame:
    """Compute metrics for all cutoffs in one pass. Scores at or above a cutoff are declined."""

    def count_exprs(percent: int) -> dict[str, Column]:
        is_declined = F.col("score") >= percent / 100
        return {
            "cutoff_percent": F.lit(percent),
            "holdout_count": F.count("*"),
            "default_count": F.count_if(is_default()),
            "declined_count": F.count_if(is_declined),
            "declined_defaults": F.count_if(is_declined & is_default()),
        }

    rates = {
        "precision": F.try_divide("declined_defaults", "declined_count"),
        "recall": F.try_divide("declined_defaults", "default_count"),
        "approved_default_rate": F.try_divide(
            F.expr("default_count - declined_defaults"),
            F.expr("holdout_count - declined_count"),
        ),
    }
    counts = aggregate_to_rows(scored, [count_exprs(percent) for percent in percents])
    return counts.where("holdout_count > 0").withColumns(rates)


def approval_cutoff_table(
    spark: SparkSession,
    input_dir: str,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Report decline counts, precision and recall per score cutoff on the holdout set."""
    return cutoff_table(_score_holdout(spark, input_dir, training_end, model_dir))


def quality_by_group(
    scored: DataFrame, attributes: Sequence[str] = GROUP_ATTRIBUTES
) -> DataFrame:
    """Compute the mean score and ROC AUC, overall and per category of each attribute."""
    categories = {
        "all": F.lit("all"),
        **{name: fill_missing_category(name) for name in attributes},
    }
    groups = F.map_from_arrays(F.lit(list(categories)), F.array(*categories.values()))
    exploded = scored.select(
        TARGET, "score", F.explode(groups).alias("attribute", "category")
    )
    return class_separation(
        exploded, ["attribute", "category"], "score", TARGET
    ).select(
        "attribute",
        "category",
        F.expr("good_count + default_count").alias("holdout_count"),
        "default_count",
        F.col("mean").alias("mean_score"),
        "auc",
    )


def model_quality_by_group(
    spark: SparkSession,
    input_dir: str,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare holdout ROC AUC and mean score across genders and contract types."""
    return quality_by_group(_score_holdout(spark, input_dir, training_end, model_dir))
