"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lendloom.operators.reshape import create_local_frame
from lendloom.sources.schemas import Source
from lendloom.sources.store import COMMIT_METADATA_FILE, Table
from lendloom.sql_definitions import definition

TOLERANCE = 1e-9
NAN = float("nan")

# Disable broadcast joins and AQE partition coalescing so small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_CREDIT_SCHEMA = (
    "sk_id_curr int64, sk_id_bureau int64, credit_active string, days_credit double, "
    "amt_credit_sum double, amt_credit_sum_debt double, amt_credit_max_overdue double, "
    "credit_type string, received_at timestamp[us]"
)

# Storage schema of each input table, using Arrow type names.
TABLE_SCHEMAS = {
    "application": "sk_id_curr int64, target int32, name_contract_type string, code_gender string, "
    "amt_income_total double, amt_credit double, days_birth int64, remark string, "
    "decided_at timestamp[us]",
    "bureau": _CREDIT_SCHEMA,
    "bureau_balance": "sk_id_bureau int64, months_balance double, status string, "
    "received_at timestamp[us]",
    "previous_application": "sk_id_curr int64, sk_id_prev int64, name_contract_status string, "
    "days_decision double, amt_application double, amt_credit double, amt_annuity double, "
    "cnt_payment double, amt_down_payment double, name_contract_type string, "
    "received_at timestamp[us]",
    "pos_cash_balance": "sk_id_curr int64, sk_id_prev int64, months_balance double, sk_dpd double, "
    "sk_dpd_def double, cnt_instalment double, cnt_instalment_future double, "
    "name_contract_status string, received_at timestamp[us]",
    "installments_payments": "sk_id_curr int64, sk_id_prev int64, days_instalment double, "
    "days_entry_payment double, amt_instalment double, amt_payment double, "
    "num_instalment_number int64, received_at timestamp[us]",
    "bureau_corrections": "correction_id int64, change_type string, issued_at timestamp[us], "
    + _CREDIT_SCHEMA,
    "csv_lines": "file_name string, line_no int64, line_text string",
    "columns_description": "entry_no int64, table_name string, column_name string, "
    "description string",
    "dictionary_files": "file_name string, file_bytes binary",
}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = pa.schema(
        tuple(field.split()) for field in TABLE_SCHEMAS[name].split(", ")
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            directory / f"{name}.parquet",
            write_statistics=False,
        )
    return str(directory)


def write_csv_files(directory: Path, lines: Iterable[tuple[str, int, str]]) -> str:
    """Write (file name, line number, text) tuples to CSV files and return the directory path."""
    for file_name, file_lines in groupby(sorted(lines), key=lambda line: line[0]):
        path = directory / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{text}\n" for _, _, text in file_lines), encoding="utf-8"
        )
    return str(directory)


def make_source_frame(
    spark: SparkSession, source: Source, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame containing only the source's required columns."""
    return create_local_frame(spark, rows, source.schema())


@contextmanager
def stopped_at_write(
    table: str, number: int = 1, finished: bool = False
) -> Iterator[None]:
    """Inject a failure at the n-th write to a table and assert that the job raises it.

    The write is left uncommitted unless `finished` is true.
    """
    original_write, written_tables = Table._write, []

    def write_then_fail(self: Table, *args, **kwargs):
        commit = original_write(self, *args, **kwargs)
        written_tables.append(self.name)
        if self.name != table or written_tables.count(table) < number:
            return commit
        if not finished:
            Path(commit.path.removeprefix("file:"), COMMIT_METADATA_FILE).unlink()
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, input_dir: str | Path) -> pa.Table:
    """Run the named reference SQL definition against the tables in `input_dir`."""
    return run_sql(definition(name), input_dir)


def count_broadcasts(df: DataFrame) -> int:
    """Count the broadcast exchanges in a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so floating-point error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.6e}") for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, rows: Iterable[Sequence], tolerance: float = TOLERANCE
) -> None:
    """Assert that a result contains exactly the given rows, ignoring order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    expected = [
        tuple(
            float(value) if is_float and value is not None else value
            for value, is_float in zip(row, float_mask, strict=True)
        )
        for row in rows
    ]
    assert table.num_rows == len(
        expected
    ), f"{table.num_rows} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(collect_rows(table), key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that two results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in result.schema]
        for result in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_rows(actual, collect_rows(expected), tolerance)
