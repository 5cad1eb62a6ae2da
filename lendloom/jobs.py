"""Job registry. A job is a public function whose first parameters are ``spark, input_dir``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lendloom.models import (
    anomalies,
    backtest,
    evaluation,
    explanations,
    monitoring,
    rescoring,
    risk_curve,
    scoring,
    segments,
    tuning,
)
from lendloom.plans import (
    backfills,
    build_run,
    corrections,
    csv_loads,
    extra_features,
    feature_tables,
    narrowing,
    rollup_refresh,
    wide_loads,
)
from lendloom.portfolio import contracts, delinquency, exposure, roll_rates, settlement
from lendloom.reports import (
    audits,
    client_summaries,
    delivery_checks,
    estimates,
    exploration,
    impact,
    inspection,
    profiling,
    row_signals,
    screening,
)
from lendloom.streaming import applications, bureau, csv_ingest, payments

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS_BY_TOPIC = {
    "Feature tables": discover_jobs(
        feature_tables, build_run, extra_features, narrowing
    ),
    "Backfills and incremental updates": discover_jobs(
        backfills, corrections, rollup_refresh
    ),
    "Delivered files": discover_jobs(csv_loads, wide_loads, delivery_checks),
    "Profiles and audits": discover_jobs(profiling, audits, impact),
    "Exploration": discover_jobs(exploration, inspection),
    "Feature screening and estimates": discover_jobs(screening, estimates),
    "Portfolio": discover_jobs(
        contracts, settlement, roll_rates, delinquency, exposure
    ),
    "Default models": discover_jobs(
        scoring, evaluation, tuning, explanations, monitoring, risk_curve
    ),
    "Models over time": discover_jobs(backtest, rescoring),
    "Segments and anomalies": discover_jobs(segments, anomalies),
    "Streams": discover_jobs(csv_ingest, applications, payments, bureau),
    "Row-level signals": discover_jobs(row_signals),
    "Client summaries": discover_jobs(client_summaries),
}

JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
