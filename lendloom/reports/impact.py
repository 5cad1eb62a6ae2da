"""Per-feature impact of the data quality issues found by the audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.labels import TARGET, is_default, is_labelled
from lendloom.features.matrix import build_feature_matrix
from lendloom.features.point_in_time import build_point_in_time_matrix
from lendloom.functions.arrays import names, to_double_array
from lendloom.functions.flags import flag
from lendloom.functions.numeric import EPSILON
from lendloom.operators.grouping import summarize
from lendloom.reports.audits import normalize_for_deduplication
from lendloom.sources.schemas import CLIENT_ID, HISTORY_SOURCES
from lendloom.sources.tables import read_sources


def difference(built: Column, cleaned: Column) -> Column:
    """Return the absolute difference (``size``) and a ``changed`` flag ignoring rounding error."""
    abs_diff = F.abs(built - cleaned)
    is_changed = F.coalesce(
        abs_diff > EPSILON * (1 + F.abs(built)), ~built.eqNullSafe(cleaned)
    )
    return F.struct(is_changed.alias("changed"), abs_diff.alias("size"))


def compare_matrices(built: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count and average the changes per feature between two matrices of the same applications.

    The share of changed values is also reported per class. An issue that affects one class more
    than the other leaks label information, which a model would learn.
    """
    diffs_df = (
        built.select(CLIENT_ID, TARGET, to_double_array(FEATURES).alias("built"))
        .join(
            cleaned.select(CLIENT_ID, to_double_array(FEATURES).alias("cleaned")),
            CLIENT_ID,
        )
        .select(TARGET, F.zip_with("built", "cleaned", difference).alias("differences"))
        .select(TARGET, F.posexplode_outer("differences"))
    )
    is_changed = F.col("col.changed")
    stats_df = summarize(
        diffs_df,
        "pos",
        application_count=F.count("*"),
        changed_count=F.count_if(is_changed),
        mean_change=F.avg(F.when(is_changed, F.col("col.size"))),
        good_changed_share=F.avg(
            F.when(is_labelled() & ~is_default(), flag(is_changed))
        ),
        default_changed_share=F.avg(F.when(is_default(), flag(is_changed))),
    )
    return stats_df.select(names(FEATURES)[F.col("pos")].alias("feature"), "*").drop(
        "pos"
    )


def feature_leakage_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how each feature changes when history unavailable at decision time is excluded."""
    tables = read_sources(spark, input_dir)
    return compare_matrices(
        build_feature_matrix(tables), build_point_in_time_matrix(tables)
    )


def resent_row_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how each feature changes when redelivered history rows are deduplicated."""
    tables = read_sources(spark, input_dir)
    deduplicated = {
        source: normalize_for_deduplication(tables[source]).distinct()
        for source in HISTORY_SOURCES
    }
    return compare_matrices(
        build_feature_matrix(tables), build_feature_matrix(tables | deduplicated)
    )
