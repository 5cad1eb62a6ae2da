"""Tests for the command-line interface."""

import pytest

from lendloom import cli
from lendloom.jobs import JOBS
from lendloom.sources.tables import read_table


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return cli.main


def test_report_accepts_options_and_writes_table_named_after_job(
    spark, main, small_dir, out
):
    spec = '{"days_credit": ["max"]}'
    main(
        [
            "bureau_stats_by_status",
            "--input",
            small_dir,
            "--output",
            out,
            "--spec",
            spec,
        ]
    )
    columns = read_table(spark, out, "bureau_stats_by_status").columns
    assert columns == ["sk_id_curr", "active_days_credit_max", "closed_days_credit_max"]


def test_missing_input_exits_with_error_message(main, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["bureau_features", "--input", str(tmp_path)])
    assert (
        exc_info.value.code == 1 and "No table named bureau" in capsys.readouterr().err
    )


def test_options_are_parsed_using_job_parameter_types():
    command = "installments_backfill --input here --cutoffs 0 -30 --rebuild"
    args = cli.build_parser().parse_args(command.split())
    assert (args.cutoffs, args.rebuild) == ([0, -30], True)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
