"""Data quality audits for referential integrity, duplicate keys, leakage and feature ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import catalog
from lendloom.features.loading import load_feature_tables
from lendloom.features.point_in_time import EVENT_OFFSETS
from lendloom.functions.aggregates import total
from lendloom.functions.flags import flag
from lendloom.functions.numeric import EPSILON
from lendloom.operators.columns import conform, require_columns, filter_not_null
from lendloom.operators.grouping import AggSpec, merge_aggregates, summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import union_by_name, to_long, aggregate_to_rows
from lendloom.operators.running import totals_as_of
from lendloom.operators.skew import aggregate_with_skew_handling
from lendloom.scratch import materialize
from lendloom.sources.deliveries import LINE_KEY
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    CLIENT_HISTORY_SOURCES,
    CONTRACT_ID,
    HISTORY_SOURCES,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    Source,
    Tables,
)
from lendloom.sources.tables import read_sources

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    CLIENT_ID: (APPLICATION, CLIENT_HISTORY_SOURCES),
    LOAN_ID: (BUREAU, (BUREAU_BALANCE,)),
    CONTRACT_ID: (PREVIOUS_APPLICATION, (POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS)),
}

# Columns that should uniquely identify a row in each history table.
NATURAL_KEYS = {
    BUREAU: (LOAN_ID,),
    BUREAU_BALANCE: (LOAN_ID, "months_balance"),
    PREVIOUS_APPLICATION: (CONTRACT_ID,),
    POS_CASH_BALANCE: (CONTRACT_ID, "months_balance"),
    INSTALLMENTS_PAYMENTS: (CONTRACT_ID, "num_instalment_number"),
}

# Features that should lie between 0 and 1.
RATIO_FEATURES = (
    "bureau_active_debt_ratio",
    "bureau_balance_dpd_ratio",
    "bureau_balance_dpd_ratio_weighted_mean",
    "prev_approval_ratio",
    "prev_refused_ratio",
    "pos_dpd_ratio",
    "pos_dpd_def_ratio",
    "pos_installment_progress_mean",
)

# Time offsets that should not fall after the application date.
OFFSET_FEATURES = (
    "bureau_days_credit_most_recent",
    "bureau_balance_most_recent_month",
    "prev_days_decision_most_recent",
    "pos_months_most_recent",
)

# Nearly all history rows are distinct, so grouping by every column holds all of a task's rows in memory.
AUDITED_ROWS_PER_TASK = 200_000

_ARRIVAL_AGGS: AggSpec = {"rows": "sum", "future": "sum"}


def check_referential_integrity(
    tables: Tables, key: str, parent: Source, children: Sequence[Source]
) -> DataFrame:
    """Return integrity metrics per child table. Keys are unioned and counted to avoid a join."""
    sources = (parent, *children)
    all_keys = union_by_name(
        source.conform(tables[source], key).withColumn("member", F.lit(index))
        for index, source in enumerate(sources)
    )
    source_index = F.col("member")
    counts = {
        source.name: F.count_if(source_index == index)
        for index, source in enumerate(sources)
    }
    has_key = F.isnotnull(key)
    parent_rows = F.col(parent.name)
    is_orphan = has_key & (parent_rows == 0)
    is_ambiguous = has_key & (parent_rows > 1)

    def build_child_metrics(child: Source) -> dict[str, Column]:
        child_rows = F.col(child.name)
        return {
            "child_table": F.lit(child.name),
            "key_column": F.lit(key),
            "parent_table": F.lit(parent.name),
            "child_rows": total(child_rows),
            "null_key_rows": total(F.when(~has_key, child_rows)),
            "orphan_rows": total(F.when(is_orphan, child_rows)),
            "orphan_keys": F.count_if(is_orphan & (child_rows > 0)),
            "ambiguous_rows": total(F.when(is_ambiguous, child_rows)),
            "childless_keys": F.count_if(has_key & ~is_orphan & (child_rows == 0)),
        }

    return aggregate_to_rows(
        summarize(all_keys, key, **counts),
        [build_child_metrics(child) for child in children],
    )


def key_integrity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count history rows with a null, orphaned or ambiguous foreign key, for every relationship."""
    tables = read_sources(spark, input_dir)
    return union_by_name(
        check_referential_integrity(tables, key, *relationship)
        for key, relationship in FOREIGN_KEYS.items()
    )


def normalize_for_deduplication(table: DataFrame) -> DataFrame:
    """Drop ingestion metadata and convert NaNs to null so resent rows become exact duplicates."""
    payload = table.drop("received_at", *LINE_KEY)
    return conform(
        payload, {name.lower(): data_type for name, data_type in payload.dtypes}
    )


def count_duplicate_keys(table: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Summarise a table's duplicate keys in one row, separating exact duplicates from conflicts.

    Rows are shuffled once, by the first key column (the loan or contract ID). Rows sharing that ID
    are similar, so they compress well together.
    """
    require_columns(table, keys, name)

    def count_rows_per_key(records: DataFrame) -> DataFrame:
        distinct_records = summarize(records, records.columns, copies=F.count("*"))
        return summarize(
            distinct_records, keys, rows=F.sum("copies"), contents=F.count("*")
        )

    key_counts = aggregate_with_skew_handling(
        normalize_for_deduplication(table),
        keys[0],
        count_rows_per_key,
        rows_per_task=AUDITED_ROWS_PER_TASK,
    )
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    row_count = F.col("rows")
    return summarize(
        key_counts,
        [],
        table_name=F.lit(name),
        row_count=total(row_count),
        null_key_rows=total(F.when(~has_key, row_count)),
        key_count=F.count_if(has_key),
        repeated_keys=F.count_if(has_key & (row_count > 1)),
        conflicting_keys=F.count_if(has_key & (F.col("contents") > 1)),
        resent_rows=total(F.when(has_key, row_count - F.col("contents"))),
    )


def repeated_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate and conflicting history rows, which inflate features as all rows are aggregated."""
    tables = read_sources(spark, input_dir, *HISTORY_SOURCES)
    return union_by_name(
        count_duplicate_keys(tables[source], source.name, keys)
        for source, keys in NATURAL_KEYS.items()
    )


def _arrivals(tables: Tables, source: Source, key: str) -> DataFrame:
    """Map each history row to an arrival event, flagged ``future`` if dated after the application."""
    offset_columns = [EVENT_OFFSETS[source]]
    if source is INSTALLMENTS_PAYMENTS:
        offset_columns.append("days_entry_payment")
    is_future = F.expr(" OR ".join(f"{offset} > 0" for offset in offset_columns))
    history = filter_not_null(
        source.conform(tables[source], key, "received_at", *offset_columns), key
    )
    return history.withColumns(
        {"table_name": F.lit(source.name), "rows": F.lit(1), "future": flag(is_future)}
    ).drop(*offset_columns)


def _direct_arrivals(tables: Tables, decisions: DataFrame) -> DataFrame:
    arrivals = union_by_name(
        _arrivals(tables, source, CLIENT_ID) for source in CLIENT_HISTORY_SOURCES
    )
    arrival_counts = merge_aggregates(
        arrivals, [CLIENT_ID, "table_name", "received_at"], _ARRIVAL_AGGS
    )
    is_late = flag(F.col("received_at") > F.col("decided_at"))
    return lookup_join(
        arrival_counts, decisions, CLIENT_ID, "inner", keys_from=arrivals
    ).withColumns({f"late_{name}": is_late * F.col(name) for name in _ARRIVAL_AGGS})


def _balance_arrivals(tables: Tables, decisions: DataFrame) -> DataFrame:
    """Count late-arriving balances per client and loan: the total minus the count at decision time."""
    arrivals = _arrivals(tables, BUREAU_BALANCE, LOAN_ID)
    client_loans = filter_not_null(
        BUREAU.conform(tables[BUREAU], CLIENT_ID, LOAN_ID), LOAN_ID
    )
    loan_decisions = materialize(
        lookup_join(
            client_loans.distinct(), decisions, CLIENT_ID, "inner", client_loans
        )
    )
    as_of_totals = totals_as_of(
        loan_decisions, arrivals, LOAN_ID, "decided_at", "received_at", _ARRIVAL_AGGS
    )
    as_of_totals = as_of_totals.withColumnsRenamed(
        {name: f"seen_{name}" for name in _ARRIVAL_AGGS}
    )
    loan_totals = merge_aggregates(arrivals, [LOAN_ID, "table_name"], _ARRIVAL_AGGS)
    has_decision = flag(F.isnotnull("decided_at"))
    return lookup_join(
        as_of_totals, loan_totals, LOAN_ID, "inner", keys_from=loan_decisions
    ).withColumns(
        {
            f"late_{name}": has_decision * (F.col(name) - F.zeroifnull(f"seen_{name}"))
            for name in _ARRIVAL_AGGS
        }
    )


def leakage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find applicants with future-dated or late-arriving history relative to the decision time."""
    tables = read_sources(spark, input_dir)
    decisions = APPLICATION.conform(tables[APPLICATION], CLIENT_ID, "decided_at")
    future_rows = F.sum("future")
    late_rows = F.sum("late_rows")
    return summarize(
        union_by_name(
            [_direct_arrivals(tables, decisions), _balance_arrivals(tables, decisions)]
        ),
        [CLIENT_ID, "table_name"],
        row_count=F.sum("rows"),
        future_rows=future_rows,
        late_rows=late_rows,
        leaking_rows=future_rows + late_rows - F.sum("late_future"),
    ).where("leaking_rows > 0")


def out_of_range_values(features: DataFrame, table: catalog.FeatureTable) -> DataFrame:
    """Return one row per out-of-range feature value, with the ``rule`` it violates."""
    columns_to_check = [
        name for name in table.features if name in (*RATIO_FEATURES, *OFFSET_FEATURES)
    ]
    value = F.col("value")
    is_ratio = F.col("feature").isin(*RATIO_FEATURES)
    violated_rule = (
        F.when(is_ratio & (value < -EPSILON), "below_zero")
        .when(is_ratio & (value > 1 + EPSILON), "above_one")
        .when(~is_ratio & (value > 0), "after_application")
    )
    unpivoted = to_long(features, [table.key], columns_to_check).withColumnRenamed(
        table.key, "key_value"
    )
    return filter_not_null(
        unpivoted.select(
            F.lit(table.name).alias("table_name"), "*", violated_rule.alias("rule")
        ),
        "rule",
    )


def feature_sanity_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ratio values outside [0, 1] and time offsets that fall after the application date."""
    tables_to_check = [
        table
        for table in catalog.FEATURE_TABLES
        if {*RATIO_FEATURES, *OFFSET_FEATURES} & set(table.features)
    ]
    tables = load_feature_tables(spark, input_dir, *tables_to_check)
    return union_by_name(
        out_of_range_values(features, table) for table, features in tables.items()
    )
