"""Incrementally apply bureau corrections to stored features and rescore with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import bureau, catalog
from lendloom.features.loading import load_feature_tables, load_matrix
from lendloom.functions.arrays import to_double_array
from lendloom.models.dataset import FEATURE_VALUES, pack_features, with_split
from lendloom.models.registry import Model, load_model, with_scores
from lendloom.models.scoring import DEFAULT_THRESHOLD, SCORECARD_MODEL, train_scorecard
from lendloom.operators.columns import filter_not_null
from lendloom.operators.joins import left_join_all, filter_by_keys
from lendloom.operators.reshape import union_by_name
from lendloom.plans.corrections import CreditTable
from lendloom.reports.impact import difference
from lendloom.scratch import materialize, output_folder
from lendloom.session import run_concurrently
from lendloom.sources.schemas import BUREAU, BUREAU_CORRECTIONS, CLIENT_ID, LOAN_ID
from lendloom.sources.store import KeyedTable, Table, cluster_by_keys
from lendloom.sources.tables import read_source

# Features that corrections to bureau credits can affect.
BUREAU_BLOCKS = (*catalog.BUREAU_FEATURES.features, *catalog.BUREAU_ROLLUP.features)


class RescoredApplications:
    """The stored feature matrix and scores, plus the state needed to update them incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.uncorrected = Table(spark, folder, "rescoring_uncorrected_matrix")
        self.loans = Table(spark, folder, "rescoring_loans")
        self.credits = CreditTable(spark, folder, "rescoring_credits")
        self.stale_clients = Table(spark, folder, "rescoring_stale_clients")
        self.matrix = KeyedTable(spark, folder, "rescoring_matrix", CLIENT_ID)
        self.changes = KeyedTable(spark, folder, "rescoring_changes", CLIENT_ID)

    def start_from(self, input_dir: str) -> None:
        """Write the uncorrected baseline: credits, loan features, matrix, model and scores."""
        spark = self.spark
        feature_table = catalog.LOAN_FEATURES
        loans = load_feature_tables(spark, input_dir, feature_table)[feature_table]
        matrix, _, _ = run_concurrently(
            spark,
            lambda: self.uncorrected.replace(
                load_matrix(spark, input_dir, extra=["decided_at"])
            ),
            lambda: self.loans.replace(cluster_by_keys(loans, LOAN_ID)),
            lambda: self.credits.start_from(read_source(spark, input_dir, BUREAU)),
        )
        if not Table(spark, self.folder, SCORECARD_MODEL).exists():
            train_scorecard(with_split(pack_features(matrix)), self.folder)
        self.matrix.replace(
            cluster_by_keys(_score_matrix(matrix, self.model()), CLIENT_ID)
        )
        self.stale_clients.replace(matrix.select(CLIENT_ID).limit(0))

    def model(self) -> Model:
        """Load the saved scorecard."""
        return load_model(self.spark, self.folder, SCORECARD_MODEL)

    def apply(self, corrections: DataFrame) -> None:
        """Rescore clients whose credits change. They stay marked stale until all writes finish."""
        pending = materialize(self.credits.pending(corrections))
        old_credits = filter_by_keys(self.credits.read(), pending, LOAN_ID)
        upserts = pending.where("change_type = 'upsert'")
        affected = union_by_name([old_credits, upserts, self.stale_clients.read()])
        stale = self.stale_clients.replace(
            filter_not_null(affected.select(CLIENT_ID), CLIENT_ID).distinct()
        )
        self.credits.apply(pending)

        credits = materialize(filter_by_keys(self.credits.read(), stale, CLIENT_ID))
        loans = filter_by_keys(self.loans.read(), credits, LOAN_ID)
        feature_dfs = [
            bureau.build_bureau_features(credits),
            bureau.aggregate_loans_by_client(credits, loans),
        ]
        before = filter_by_keys(self.uncorrected.read(), stale, CLIENT_ID)
        model = self.model()
        rebuilt = left_join_all(
            before.drop(*BUREAU_BLOCKS), feature_dfs, CLIENT_ID
        ).select(*before.columns)
        after = materialize(_score_matrix(rebuilt, model))
        run_concurrently(
            self.spark,
            lambda: self.matrix.upsert(after),
            lambda: self.changes.upsert(
                compare_scores(_score_matrix(before, model), after)
            ),
        )
        self.stale_clients.replace(stale.limit(0))


def _score_matrix(matrix: DataFrame, model: Model) -> DataFrame:
    packed = matrix.withColumn(FEATURE_VALUES, to_double_array(catalog.FEATURES))
    return with_scores(packed, model, fallback=None).drop(FEATURE_VALUES)


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed feature count, both scores and decision change per scored applicant."""
    old, new = (
        df.select(CLIENT_ID, to_double_array(BUREAU_BLOCKS), "score").toDF(
            CLIENT_ID, name, f"score_{name}"
        )
        for name, df in (("before", before), ("after", after))
    )
    changed = F.filter(
        F.zip_with("before", "after", difference), lambda diff: diff["changed"]
    )
    was_declined = F.col("score_before") >= DEFAULT_THRESHOLD
    is_declined = F.col("score_after") >= DEFAULT_THRESHOLD
    outcome = F.when(was_declined == is_declined, "unchanged").when(
        is_declined, "now_declined"
    )
    return filter_not_null(old.join(new, CLIENT_ID), "score_after").select(
        CLIENT_ID,
        F.size(changed).alias("changed_features"),
        "score_before",
        "score_after",
        outcome.otherwise("now_approved").alias("outcome"),
    )


def corrections_rescoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore applicants affected by bureau corrections and report which decisions would change.

    The first run in an output directory saves the uncorrected matrix, model and scores. Later runs
    need only new corrections and never refit. ``rescoring_matrix`` has the current features and
    score of every applicant; the result compares affected applicants with the uncorrected baseline.
    """
    state = RescoredApplications(spark, output_folder(spark, output_dir))
    if not state.stale_clients.exists():
        state.start_from(input_dir)
    state.apply(read_source(spark, input_dir, BUREAU_CORRECTIONS))
    return state.changes.read()
