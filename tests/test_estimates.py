"""Tests for approximation error bounds and Markov chain projections."""

from collections import defaultdict

import pytest

from lendloom.portfolio.roll_rates import (
    worst_state_probabilities,
    severe_delinquency_probability,
)
from lendloom.reports import estimates
from lendloom.reports.exploration import mean_income_bootstrap
from lendloom.sources.schemas import CLIENT_HISTORY_SOURCES
from tests.brute_force import is_within_rank_error
from tests.support import assert_rows, run_reference_sql, collect_rows, run_sql

EXACT_DISTINCT_CLIENTS_SQL = """
SELECT coalesce(name, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT sk_id_curr)
FROM ({})
WHERE sk_id_curr IS NOT NULL
GROUP BY CUBE (name, month)
HAVING count(*) > 0
""".format(
    " UNION ALL ".join(
        f"SELECT '{source.name}' AS name, strftime(received_at, '%Y-%m') AS month, sk_id_curr "
        f"FROM {source.name}"
        for source in CLIENT_HISTORY_SOURCES
    )
)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_clients_is_exact_at_low_cardinality(spark, folder):
    expected = run_sql(EXACT_DISTINCT_CLIENTS_SQL, folder)
    assert_rows(
        estimates.approx_distinct_clients(spark, folder), collect_rows(expected)
    )


def test_approx_distinct_clients_ignores_duplicates_at_high_cardinality(
    spark, tmp_path
):
    for copies, source in enumerate(CLIENT_HISTORY_SOURCES, start=1):
        spark.range(0, 100_000 * copies, numPartitions=copies + 1).selectExpr(
            "id % 100000 AS sk_id_curr",
            "TIMESTAMP_NTZ '2025-01-31 23:59:59' AS received_at",
        ).write.parquet(str(tmp_path / f"{source.name}.parquet"))
    rows = estimates.approx_distinct_clients(spark, str(tmp_path)).collect()
    assert list({row.client_estimate for row in rows}) == [
        pytest.approx(100_000, rel=0.03)
    ]


def test_delay_percentiles_are_within_rank_error(spark, folder):
    payments = run_reference_sql("payments", folder).to_pandas()
    delays = (payments.days_entry_payment - payments.days_instalment).dropna()
    delays_by_client = dict(list(delays.groupby(payments.sk_id_curr)))
    rows = estimates.approx_client_delay_percentiles(spark, folder).collect()
    assert sorted(row.sk_id_curr for row in rows) == sorted(delays_by_client)
    for client_id, count, median, p90 in rows:
        assert count == len(delays_by_client[client_id])
        assert is_within_rank_error(
            delays_by_client[client_id], median, 0.5, error=0.01
        )
        assert is_within_rank_error(delays_by_client[client_id], p90, 0.9, error=0.01)


def test_bootstrap_reports_exact_counts_and_means(spark, folder):
    expected = [
        row[:3]
        for row in collect_rows(run_reference_sql("mean_income_by_gender", folder))
        if row[1]
    ]
    assert_rows(
        mean_income_bootstrap(spark, folder).drop("ci_low", "ci_high"), expected
    )


def test_severe_delinquency_matches_markov_chain_iteration(spark, folder):
    rates = collect_rows(run_reference_sql("status_roll_rates", folder))

    def compute_absorption_probabilities(num_steps):
        probs = {"5": 1.0}
        for _ in range(num_steps):
            previous_probs = probs
            probs = defaultdict(float, {"5": 1.0})
            for from_state, to_state, _, rate in rates:
                if from_state not in "5C":
                    probs[from_state] += rate * previous_probs.get(to_state, 0.0)
        return probs

    probs_12m = compute_absorption_probabilities(12)
    lifetime_probs = compute_absorption_probabilities(10_000)
    monthly_states = sorted(collect_rows(run_reference_sql("monthly_states", folder)))
    latest_states = {loan_id: state for loan_id, _, state in monthly_states}
    assert_rows(
        severe_delinquency_probability(spark, folder),
        [
            (loan_id, state, probs_12m[state], lifetime_probs[state])
            for loan_id, state in latest_states.items()
        ],
    )


def test_worst_state_probability_is_zero_when_unreachable():
    rates = {
        ("0", "0"): 1.0,
        ("1", "0"): 0.5,
        ("1", "2"): 0.25,
        ("1", "5"): 0.25,
        ("C", "5"): 1.0,
    }
    probs = worst_state_probabilities(rates)
    assert probs["1"] == (0.25, 0.25) and probs["5"] == (1, 1)
    assert probs["0"] == probs["2"] == probs["C"] == (0, 0)
