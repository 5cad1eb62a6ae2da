"""Monthly roll rates and severe delinquency probabilities for external loans."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.bureau import delay_level
from lendloom.functions.arrays import double_array_literal, names
from lendloom.functions.numeric import epoch_micros, is_whole_number
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import last_per_group, summarize
from lendloom.operators.series import max_per_step
from lendloom.sources.schemas import BUREAU_BALANCE, LOAN_ID
from lendloom.sources.tables import read_source

# Delinquency levels, followed by closed and unknown.
STATES = ("0", "1", "2", "3", "4", "5", "C", "X")
WORST, CLOSED, UNKNOWN = "5", "C", "X"
HORIZON_MONTHS = 12
MONTH = "months_balance"


def reported_states(bureau_balance: DataFrame) -> DataFrame:
    """Return loan records with an integer month, encoding ``state`` as an index into ``STATES``."""
    balances = BUREAU_BALANCE.conform(
        bureau_balance, *BUREAU_BALANCE.required, "received_at"
    )
    level = F.col("level")
    state_index = (
        F.when(level.isin(*range(6)), level.cast("int"))
        .when(F.col("status") == CLOSED, STATES.index(CLOSED))
        .otherwise(STATES.index(UNKNOWN))
    )
    return (
        filter_not_null(balances, LOAN_ID)
        .where(is_whole_number(MONTH))
        .withColumn("level", delay_level())
        .select(LOAN_ID, MONTH, "received_at", state_index.alias("state"))
    )


def monthly_states(bureau_balance: DataFrame) -> DataFrame:
    """Return ``state`` per loan and month, with the next record's ``next_month`` and ``next_state``.

    Each month is deduplicated to its latest record, breaking ties by highest state index. Both sort
    keys are encoded in one number, because a numeric max is much cheaper than a struct max.
    """
    sort_key = epoch_micros("received_at") * len(STATES) + F.col("state")
    deduplicated = max_per_step(
        reported_states(bureau_balance), LOAN_ID, MONTH, "winner", sort_key
    )
    state = F.get(names(STATES), F.pmod("winner", F.lit(len(STATES))).cast("int"))
    loan_window = Window.partitionBy(LOAN_ID).orderBy(MONTH)
    return deduplicated.select(LOAN_ID, MONTH, state.alias("state")).withColumns(
        {
            "next_month": F.lead(MONTH).over(loan_window),
            "next_state": F.lead("state").over(loan_window),
        }
    )


def roll_rates(months: DataFrame) -> DataFrame:
    """Compute the transition count and roll rate for each state pair across consecutive months."""
    transitions = months.where(
        F.col("next_month") == F.col(MONTH) + 1
    ).withColumnsRenamed({"state": "from_state", "next_state": "to_state"})
    counts = summarize(
        transitions, ["from_state", "to_state"], transition_count=F.count("*")
    )
    from_state_total = F.sum("transition_count").over(Window.partitionBy("from_state"))
    return counts.withColumn("roll_rate", F.col("transition_count") / from_state_total)


def worst_state_probabilities(
    rates: Mapping[tuple[str, str], float], months: int = HORIZON_MONTHS
) -> dict[str, tuple[float, float]]:
    """Return each state's probability of reaching the worst state within ``months`` and eventually.

    The roll rates define a Markov chain in which the worst and closed states are absorbing.
    """
    num_states = len(STATES)
    worst_index = STATES.index(WORST)
    transition_matrix = np.zeros((num_states, num_states))
    for (from_state, to_state), rate in rates.items():
        if from_state not in (WORST, CLOSED):
            transition_matrix[STATES.index(from_state), STATES.index(to_state)] = rate
    transition_matrix[worst_index, worst_index] = 1.0
    horizon_probs = np.linalg.matrix_power(transition_matrix, months)[
        :, worst_index
    ].clip(0, 1)

    # Exclude states that cannot reach the worst state so the linear system is non-singular.
    at_risk = np.linalg.matrix_power(transition_matrix, num_states)[:, worst_index] > 0
    at_risk[worst_index] = False
    lifetime_probs = np.eye(num_states)[worst_index]
    lifetime_probs[at_risk] = np.linalg.solve(
        np.eye(at_risk.sum()) - transition_matrix[np.ix_(at_risk, at_risk)],
        transition_matrix[at_risk, worst_index],
    )
    return dict(
        zip(
            STATES,
            zip(horizon_probs.tolist(), lifetime_probs.clip(horizon_probs, 1).tolist()),
        )
    )


def status_roll_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between delinquency levels for external loans."""
    return roll_rates(monthly_states(read_source(spark, input_dir, BUREAU_BALANCE)))


def severe_delinquency_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each external loan's probability of reaching the worst state before it closes."""
    balances = read_source(spark, input_dir, BUREAU_BALANCE)
    state_pair_rows = roll_rates(monthly_states(balances)).collect()
    rates = {(row.from_state, row.to_state): row.roll_rate for row in state_pair_rows}
    horizon_probs, lifetime_probs = zip(*worst_state_probabilities(rates).values())
    latest_states = last_per_group(
        reported_states(balances), LOAN_ID, [MONTH, "received_at", "state"]
    )
    state_index = F.col("state")
    return latest_states.select(
        LOAN_ID,
        names(STATES)[state_index].alias("state"),
        double_array_literal(horizon_probs)[state_index].alias("severe_12m"),
        double_array_literal(lifetime_probs)[state_index].alias("severe_ever"),
    )
