"""Exploratory analysis of applicant attributes and the default label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET, is_labelled, outcome_aggregates
from lendloom.features.previous_applications import is_refused
from lendloom.functions.aggregates import any_flag
from lendloom.functions.flags import fill_missing_category
from lendloom.operators.bootstrap import (
    NUM_RESAMPLES,
    mean_with_bootstrap,
    mean_with_interval,
)
from lendloom.operators.columns import conform, filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import left_join_all, lookup_join
from lendloom.sources.dictionaries import with_descriptions
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    COLUMNS_DESCRIPTION,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    PLACEHOLDER,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendloom.sources.tables import read_source, read_sources

ATTRIBUTES = ("name_contract_type", "code_gender")

_INCOME_NAMES = {"value_count": "income_count", "mean": "mean_income"}


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count defaults and non-defaults to measure class imbalance."""
    df = APPLICATION.conform(read_source(spark, input_dir, APPLICATION), TARGET)
    counts_df = summarize(
        filter_not_null(df, TARGET), TARGET, application_count=F.count("*")
    )
    count = F.col("application_count")
    return counts_df.withColumn(
        "share", count / F.sum(count).over(Window.partitionBy())
    )


def category_share_by_class(
    spark: SparkSession, input_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each category's percentage within each label class, with the attribute's description.

    Class totals include applications with a null category.
    """
    tables = read_sources(spark, input_dir, APPLICATION, COLUMNS_DESCRIPTION)
    schema = {TARGET: "int", **dict.fromkeys(attributes, "string")}
    labelled_df = filter_not_null(
        conform(tables[APPLICATION], schema, APPLICATION.name), TARGET
    )
    categories_df = labelled_df.unpivot(
        TARGET, list(attributes), "column_name", "category"
    )
    counts_df = summarize(
        filter_not_null(categories_df, "category"),
        ["column_name", TARGET, "category"],
        application_count=F.count("*"),
    )
    totals_df = counts_df.join(
        summarize(labelled_df, TARGET, class_total=F.count("*")), TARGET
    )
    enriched_df = with_descriptions(
        totals_df.withColumn("table_name", F.lit(APPLICATION.name)),
        tables[COLUMNS_DESCRIPTION],
    )
    return enriched_df.select(
        F.col("column_name").alias("attribute"),
        TARGET,
        "category",
        "application_count",
        "class_total",
        (100 * F.col("application_count") / F.col("class_total")).alias("percent"),
        "description",
    )


def _read_known_categories(
    spark: SparkSession, input_dir: str, category: str, value: str
) -> DataFrame:
    schema = {category: "string", value: "double"}
    df = conform(read_source(spark, input_dir, APPLICATION), schema, APPLICATION.name)
    return df.where(F.col(category) != PLACEHOLDER)


def mean_by_category(
    spark: SparkSession,
    input_dir: str,
    category: str = "name_contract_type",
    value: str = "amt_income_total",
) -> DataFrame:
    """Average an application column per known category, with a normal 95% confidence interval."""
    return mean_with_interval(
        _read_known_categories(spark, input_dir, category, value), category, value
    )


def mean_income_by_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean income per known gender, with a normal 95% confidence interval."""
    means_df = mean_by_category(spark, input_dir, "code_gender", "amt_income_total")
    return means_df.withColumnsRenamed(_INCOME_NAMES)


def mean_income_bootstrap(
    spark: SparkSession, input_dir: str, resamples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute mean income per known gender, with a bootstrap 95% CI because income is skewed."""
    df = _read_known_categories(spark, input_dir, "code_gender", "amt_income_total")
    means_df = mean_with_bootstrap(
        df, "code_gender", "amt_income_total", resamples, seed
    )
    return means_df.withColumnsRenamed(_INCOME_NAMES)


def default_rate_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute default rates by contract type, gender and previous refusal, with all subtotals.

    ``level`` is the grouping ID, with one bit per rolled-up dimension: 4, 2 and 1 respectively.
    """
    tables = read_sources(spark, input_dir, APPLICATION, PREVIOUS_APPLICATION)
    refusals_df = summarize(
        PREVIOUS_APPLICATION.conform(
            tables[PREVIOUS_APPLICATION], CLIENT_ID, "name_contract_status"
        ),
        CLIENT_ID,
        refusal=F.when(any_flag(is_refused()) == 1, "refused").otherwise(
            "never_refused"
        ),
    )
    labelled_df = APPLICATION.conform(tables[APPLICATION]).where(is_labelled())
    dimensions = [*ATTRIBUTES, "refusal"]
    measures = [measure.alias(name) for name, measure in outcome_aggregates().items()]
    return (
        left_join_all(labelled_df, [refusals_df], CLIENT_ID)
        .withColumns({name: fill_missing_category(name) for name in ATTRIBUTES})
        .fillna("no_history", "refusal")
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *measures)
        .fillna("(all)", dimensions)
        .select(
            "level", *dimensions, "application_count", "default_count", "default_rate"
        )
    )


def history_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count applicants and defaults, grouped by which history tables cover the applicant."""
    tables = read_sources(spark, input_dir)
    credits_df = BUREAU.conform(tables[BUREAU], CLIENT_ID, LOAN_ID)
    reported_loans_df = BUREAU_BALANCE.conform(
        tables[BUREAU_BALANCE], LOAN_ID
    ).distinct()
    history_by_flag = {
        "has_bureau": credits_df,
        "has_balance": lookup_join(credits_df, reported_loans_df, LOAN_ID, "left_semi"),
        "has_previous": tables[PREVIOUS_APPLICATION],
        "has_pos": tables[POS_CASH_BALANCE],
        "has_installments": tables[INSTALLMENTS_PAYMENTS],
    }
    flag_dfs = [
        conform(df, {CLIENT_ID: "bigint"}).distinct().withColumn(flag_name, F.lit(True))
        for flag_name, df in history_by_flag.items()
    ]
    applicants_df = left_join_all(
        APPLICATION.conform(tables[APPLICATION], CLIENT_ID, TARGET), flag_dfs, CLIENT_ID
    )
    return summarize(
        applicants_df.fillna(False), list(history_by_flag), **outcome_aggregates()
    )
