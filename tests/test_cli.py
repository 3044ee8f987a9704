from __future__ import annotations

from datetime import datetime

import pytest

from hailscope.cli import build_parser, main
from hailscope.plans.catalog import discover_queries
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.made_up import trip, write


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_query_parameters_become_typed_options():
    def parse_query_args(command):
        return build_parser().parse_args(
            ["query", *command.split(), "--data", "tables"]
        )

    export_args = parse_query_args("trip_slice_export --month 2 --no-weekend")
    publish_args = parse_query_args(
        "week_ahead_forecast_publish --issued-at 2024-02-26T06:00"
    )
    assert (export_args.month, export_args.weekend, publish_args.issued_at) == (
        2,
        False,
        datetime(2024, 2, 26, 6),
    )


def test_spark_conf_requires_key_value_format(capsys):
    show_args = ["show", "--table", "somewhere"]
    assert build_parser().parse_args(["--conf", "a=b=c", *show_args]).conf == [
        ("a", "b=c")
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--conf", "a", *show_args])
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_query_accepts_custom_months_and_saves_result(spark, tmp_path, open_table):
    write(tmp_path / "july.parquet", [trip("2025-07-31"), trip("2025-08-01")])
    command = (
        "query out_of_period_trips --monthly-tables july --period 2025-07-01 2025-08-01"
    )
    assert (
        main(
            [*command.split(), "--data", str(tmp_path), "--save-as", open_table().path]
        )
        == 0
    )
    assert collect_sorted_tuples(open_table().read(), "first_request") == [
        (datetime(2025, 8, 1),)
    ]


def test_clean_command_accepts_files_and_limits(spark, odd_tables, tmp_path, capsys):
    trips_path = write(
        tmp_path / "june.parquet", [trip(trip_miles=9.0), trip(trip_miles=11.0)]
    )
    path_args = [
        "--trips",
        trips_path,
        "--zones",
        f"{odd_tables}/zones.parquet",
        "--output",
        str(tmp_path),
    ]
    assert main(["clean", *path_args, "--max-miles", "10"]) == 0
    valid_df = load(spark, f"{tmp_path}/cleaning/trips/outcome=kept")
    assert collect_sorted_tuples(valid_df, "trip_miles") == [(9.0,)]

    assert main(["show", "--table", f"{tmp_path}/cleaning/trips"]) == 0
    assert "distance" in capsys.readouterr().out


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, open_table, capsys
):
    trips_path = write(tmp_path / "june.parquet", [trip()], "trip_miles double")
    assert (
        main(["merge-months", "--trips", trips_path, "--table", open_table().path]) == 1
    )
    assert (
        "june.parquet lacks the column(s) request_datetime" in capsys.readouterr().err
    )


def test_score_command_uses_model_saved_by_train_command(spark, odd_tables, open_table):
    common_args = ["--data", odd_tables, "--model", open_table("model").path]
    score_args = [
        "score",
        *common_args,
        "--output",
        open_table().path,
        "--hours",
        *["2024-03-01"] * 2,
    ]
    assert main(score_args) == 1
    assert (
        main(["train", *common_args, "--cutoff", "2024-01-15"]) == main(score_args) == 0
    )
    scored_df = open_table("table/scored_forecasts").read()
    assert (
        collect_sorted_tuples(scored_df, "hour_start", "trips")
        == [(datetime(2024, 3, 1), None)] * 10
    )
