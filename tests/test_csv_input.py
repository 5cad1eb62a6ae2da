"""Tests for jobs that read CSV files from disk. All data, including corrupt files, is synthetic."""

import csv
import gzip
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendloom.functions.csv_text import NULL_TOKENS
from lendloom.operators.columns import MissingColumnsError
from lendloom.plans import csv_loads, feature_tables
from lendloom.plans.narrowing import narrow_types
from lendloom.plans.wide_loads import csv_profile_and_narrow
from lendloom.reports import delivery_checks
from lendloom.reports.profiling import describe_columns
from lendloom.session import session_settings
from lendloom.sources.csv_files import read_lines
from lendloom.sources.csv_tables import read_csv_table
from lendloom.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    write_csv_files,
)

BALANCE_HEADER = "SK_ID_BUREAU,MONTHS_BALANCE,STATUS"


@pytest.mark.parametrize(
    "job",
    [
        csv_loads.typed_table_load,
        csv_loads.csv_installments_features,
        csv_loads.csv_feature_matrix,
        delivery_checks.required_columns_check,
    ],
)
def test_csv_directory_input_matches_csv_lines_table(spark, tmp_path, awkward_dir, job):
    input_dir = write_csv_files(
        tmp_path / "new files", generate_edge_case_rows()["csv_lines"]
    )
    assert_same_rows(
        job(spark, input_dir), run_reference_sql(job.__name__, awkward_dir)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["", *(f"line {i}" * (i % 4) for i in range(500)), "last"]
    (tmp_path / "x").mkdir()
    (tmp_path / "x/windows.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "x/packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, str(tmp_path))
    file_names = ["x/windows.csv", "x/packed.csv.gz"]
    assert_rows(
        lines_df,
        [(name, *line) for name in file_names for line in enumerate(lines, start=1)],
    )


def test_invalid_files_and_lines_are_quarantined_with_reason(spark, tmp_path, out):
    valid_file = "bureau_balance/good.csv"
    invalid_file = "bureau_balance/bad.csv"
    raw_lines = [BALANCE_HEADER, '1, -2 ,"C"', "", '1,"-3', "1,2,3,4", "x,1d,NA", "2"]
    lines = [
        (valid_file, line_no, text) for line_no, text in enumerate(raw_lines, start=1)
    ]
    input_dir = write_csv_files(
        tmp_path / "in",
        [*lines, (invalid_file, 1, "SK_ID_BUREAU"), (invalid_file, 2, "1")],
    )
    assert_rows(
        csv_loads.typed_table_load(spark, input_dir, out, source="bureau_balance"),
        [
            (valid_file, 2, 1, -2, "C"),
            (valid_file, 6, None, None, None),
            (valid_file, 7, 2, None, None),
        ],
    )
    assert_rows(
        read_table(spark, out, "bureau_balance_quarantine"),
        [
            (valid_file, 4, "invalid_quoting", '1,"-3'),
            (valid_file, 5, "too_many_fields", "1,2,3,4"),
        ],
    )
    assert_rows(
        read_table(spark, out, "bureau_balance_rejected_files"),
        [
            (
                invalid_file,
                "bureau_balance",
                "missing_columns",
                "MONTHS_BALANCE,STATUS",
                1,
            )
        ],
    )
    assert feature_tables.bureau_balance_features(spark, out).count() == 2


def test_feature_jobs_reject_csv_with_missing_columns(spark, tmp_path):
    lines = [
        ("bureau_balance/a.csv", 1, BALANCE_HEADER),
        ("bureau_balance/b.csv", 1, "STATUS"),
    ]
    with pytest.raises(
        MissingColumnsError, match="b.csv.*MONTHS_BALANCE, SK_ID_BUREAU"
    ):
        feature_tables.bureau_balance_features(spark, write_csv_files(tmp_path, lines))


def test_feature_jobs_fail_on_malformed_lines(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text(f"{BALANCE_HEADER}\n1,0,C\n1,2,3,4\n")
    with pytest.raises(ValueError, match="Line 3 .*too_many_fields"):
        feature_tables.bureau_balance_features(spark, str(tmp_path))


def test_typed_load_accepts_single_source_directory(spark, tmp_path, awkward_dir):
    input_dir = write_csv_files(tmp_path, generate_edge_case_rows()["csv_lines"])
    loaded_df = csv_loads.typed_table_load(spark, f"{input_dir}/bureau/")
    assert_same_rows(loaded_df, run_reference_sql("typed_table_load", awkward_dir))


def test_schema_inference_treats_null_tokens_as_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'id,a.b,code,note\n1,NA,1d,"x, ""y"""\n2,2.5,7,null\n'
    )
    df = read_csv_table(spark, str(tmp_path / "t.csv"))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(df, [(1, None, "1d", 'x, "y"'), (2, 2.5, "7", None)])


def parse_dictionary_entries(files: dict[str, bytes]) -> list[tuple]:
    entries = []
    for name, content in files.items():
        buffer = io.StringIO(content.decode("cp1252", errors="replace"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        for entry_no, record in enumerate(records, start=1):
            fields = dict(zip(header, record))
            values = (
                fields.get(column, "") for column in ("Table", "Row", "Description")
            )
            entries.append(
                (name, entry_no, *(None if v in NULL_TOKENS else v for v in values))
            )
    return entries


def test_dictionary_scan_from_directory_preserves_all_characters(spark, tmp_path):
    files = {
        "all bytes.csv": b'Description,Row\r\n"' + bytes(range(35, 256)) + b'",A\r\n',
        "breaks.csv": b"\nRow,X,Table,Description\n\n"
        b'A,,NA,"one\r\n\r\n""two"", 3"\r\n B \nA,1,t,d,e',
        "header_only.csv": b"Table,Row,Description\n",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_rows(
        delivery_checks.encoded_csv_scan(spark, str(tmp_path)),
        parse_dictionary_entries(files),
    )


def test_dictionary_scan_reads_files_from_table(spark, small_dir, empty_dir):
    table = pq.read_table(Path(small_dir, "dictionary_files.parquet"))
    files = dict(zip(table["file_name"].to_pylist(), table["file_bytes"].to_pylist()))
    assert_rows(
        delivery_checks.encoded_csv_scan(spark, small_dir),
        parse_dictionary_entries(files),
    )
    assert delivery_checks.encoded_csv_scan(spark, empty_dir).isEmpty()


WIDE_BALANCES_CSV = (
    "\ufeffsk_id_bureau,Months_Balance,STATUS,NOTE,Score\n"
    '1,0,C,"two\nlines, ""quoted""",7\n'
    "2,-1,0,NA,8\n"
)


def test_full_table_load_preserves_extra_columns_and_multiline_fields(
    spark, tmp_path, out
):
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put/bureau_balance.csv").write_text(
        WIDE_BALANCES_CSV, encoding="utf-8"
    )
    expected = [(1, 0, "C", 'two\nlines, "quoted"', 7), (2, -1, "0", None, 8)]
    narrowed_df = narrow_types(spark, f"{tmp_path}/in put", table="bureau_balance")
    assert narrowed_df.columns[3:5] == ["note", "score"]
    assert_rows(narrowed_df.drop("stored_types"), expected)

    profile_df = csv_profile_and_narrow(spark, f"{tmp_path}/in put", out)
    assert_rows(
        profile_df.where("column_name IN ('NOTE', 'SCORE')").drop("source"),
        [
            ("NOTE", "string", "string", 2, 1, None, None, 19),
            ("SCORE", "bigint", "tinyint", 2, 0, 7, 8, None),
        ],
    )
    assert_rows(read_table(spark, out, "bureau_balance"), expected)


def test_read_table_merges_schemas_across_csv_files(spark, tmp_path):
    (tmp_path / "bureau_balance").mkdir()
    (tmp_path / "bureau_balance/a.csv").write_text(f"{BALANCE_HEADER}\n1,0,C\n2\n")
    extra_column_csv = b"STATUS,X,MONTHS_BALANCE,SK_ID_BUREAU\r\n5,x,-1,3\r\n"
    (tmp_path / "bureau_balance/b.csv.gz").write_bytes(gzip.compress(extra_column_csv))
    expected = [(1, 0, "C", None), (2, None, None, None), (3, -1, "5", "x")]
    assert_rows(read_table(spark, str(tmp_path), "bureau_balance"), expected)


@pytest.mark.parametrize(
    "line, error", [("777000.0,0,C", "777000.0"), ('1,0,"C', "quoting")]
)
def test_invalid_ids_and_unclosed_quotes_raise(spark, tmp_path, line, error):
    (tmp_path / "bureau_balance.csv").write_text(f"{BALANCE_HEADER}\n{line}\n2,0,C\n")
    with pytest.raises(ValueError, match=error):
        feature_tables.bureau_balance_features(spark, str(tmp_path))


def test_column_description_uses_first_dictionary_entry(spark, tmp_path, awkward_dir):
    header = b"Table,Row,Description\n"
    first_entries = (
        b"application_train.csv,TARGET,\x93late\x94 \x80\nbureau.csv,DAYS_CREDIT,NA\n"
    )
    (tmp_path / "a.csv").write_bytes(header + first_entries)
    (tmp_path / "b.csv").write_bytes(header + b"bureau.csv,DAYS_CREDIT,second\n")
    descriptions_df = describe_columns(spark, awkward_dir, str(tmp_path)).where(
        "entry_count > 0"
    )
    assert_rows(
        descriptions_df.drop("filled_count"),
        [("application", "target", 1, "“late” €"), ("bureau", "days_credit", 2, None)],
    )
    lookup_df = delivery_checks.dictionary_lookup(
        spark, str(tmp_path), None, "bureau", "DAYS_CREDIT"
    )
    assert_rows(lookup_df, [("bureau", "DAYS_CREDIT", 2, "a.csv", 2, None)])


def test_dictionary_lookup_covers_all_input_columns(spark, small_dir):
    table = pq.read_table(Path(small_dir, "dictionary_files.parquet")).sort_by(
        "file_name"
    )
    entries = parse_dictionary_entries(dict(collect_rows(table)))
    fields = collect_rows(run_reference_sql("csv_schema_inference", small_dir))
    expected = []
    for source, column in {
        (file.split("/")[0], column) for file, _, column, *_ in fields
    }:
        matches = [
            entry for entry in entries if entry[2:4] == (f"{source}.csv", column)
        ]
        file, entry_no, _, _, description = matches[0] if matches else [None] * 5
        expected.append((source, column, len(matches), file, entry_no, description))
    assert_rows(delivery_checks.dictionary_lookup(spark, small_dir), expected)
