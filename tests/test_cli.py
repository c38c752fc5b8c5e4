from unittest import mock

import pytest

from airledger import cli
from airledger.catalog import REPORTS
from airledger.plans.refresh import daily_table
from airledger.sources import csv_scan
from airledger.sources.http import Client
from airledger.tables import WEATHER
from tests.support import (
    TOKEN,
    FakeServer,
    make_estimate_service,
    read_csv_records,
    collect_sorted_rows,
    list_data_files,
    write_files,
)

WEATHER_CSV = "name,time_date,weather_temperature,weather_windSpeed\na,2024-03-01 10:00:00,4,10\na,junk,5,1\n"


def run(*arguments) -> int:
    return cli.main([str(argument) for argument in arguments])


def test_help_lists_commands_and_reports_have_docstrings(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert "partition-enrich" in capsys.readouterr().out
    assert all(report.__doc__ for report in REPORTS.values())


@pytest.mark.parametrize("command", ["partition weather", "load-new weather", "clean"])
def test_uniform_line_ends_flag_skips_full_line_ending_scan(spark, tmp_path, command):
    raw_dir = write_files(tmp_path / "raw", {"x/a.csv": WEATHER_CSV})
    with mock.patch.object(
        csv_scan, "inspect_files", wraps=csv_scan.inspect_files
    ) as inspect_spy:
        assert (
            run(*command.split(), raw_dir, tmp_path / "out", "--uniform-line-ends") == 0
        )
    assert inspect_spy.call_args.kwargs["line_check"] == "start"
    output_files = list_data_files(tmp_path / "out").values()
    assert sum(len(read_csv_records(path)[1:]) for path in output_files) == 2


def test_uploads_are_partitioned_landed_reported_and_streamed(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"x/a.csv": WEATHER_CSV})
    assert run("partition", "weather", raw_dir, tmp_path / "days") == 0
    assert len(list_data_files(tmp_path / "days")) == 2

    assert run("land", "weather", raw_dir, tmp_path / "data") == 0
    assert (
        run(
            "report",
            "daily_weather_summary",
            tmp_path / "data",
            "--output",
            tmp_path / "summary",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "summary")), "name", "max_wind_kmh"
    ) == [("a", 36.0)]

    assert (
        run(
            "stream",
            "clean-weather",
            tmp_path / "data/weather_readings.parquet",
            tmp_path / "live",
        )
        == 0
    )
    assert (
        sum(
            len(read_csv_records(path)) - 1
            for path in list_data_files(tmp_path / "live/export").values()
        )
        == 2
    )


def test_enrich_configures_service_from_cli_options(spark, tmp_path, monkeypatch):
    service, server = make_estimate_service(
        tmp_path / "calls", {"2024-03-01": {"A": 7}}
    )
    monkeypatch.setattr(cli, "Client", lambda **options: Client(server, **options))
    monkeypatch.setattr(
        cli, "token_from_environment", lambda env_var: lambda: f"{TOKEN} from {env_var}"
    )
    raw_dir = write_files(
        tmp_path / "raw", {"date=2024-03-01/a.csv": 'location_name\n"s, A"\n'}
    )

    assert (
        run(
            "enrich",
            raw_dir,
            tmp_path / "out",
            "--endpoint",
            service.endpoint,
            "--token-variable",
            "T",
        )
        == 0
    )
    assert read_csv_records(tmp_path / "out/date=2024-03-01/a.csv")[1] == [
        "s, A",
        "2024-03-01",
        "A",
        "7",
    ]
    assert server.requests()[0]["headers"]["Authorization"] == f"Bearer {TOKEN} from T"


def test_date_partitions_are_loaded_rebuilt_and_compacted(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"x/a.csv": WEATHER_CSV})
    assert run("load-new", "weather", raw_dir, tmp_path / "loaded") == 0
    assert "date=2024-03-01/run_no=1" in str(list_data_files(tmp_path / "loaded"))
    assert run("clean", f"{raw_dir}/*/*", tmp_path / "export") == 0
    assert len(list_data_files(tmp_path / "export")) == 1

    assert run("land", "weather", raw_dir, tmp_path / "data") == 0
    partitioned_dir = tmp_path / "days"
    assert (
        run(
            "reload-days",
            "weather",
            tmp_path / "data",
            partitioned_dir,
            "--since",
            "2024-03-01",
        )
        == 0
    )
    original_keys = sorted(list_data_files(partitioned_dir))
    assert (
        run(
            "compact",
            partitioned_dir,
            "--schema",
            WEATHER.schema,
            "--output",
            tmp_path / "old",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "old"))) == [
        (key,) for key in original_keys
    ]


def test_service_commands_read_and_write_parquet(spark, tmp_path, monkeypatch):
    def respond(request):
        if "/todos" not in request.url:
            return 200, (
                WEATHER_CSV if "/files/" in request.url else '{"info": [{"name": "A"}]}'
            )
        return 200, '[{"id": 7}]' if "?" in request.url else '{"id": 7, "title": "t"}'

    def read_output_rows(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    server = FakeServer(tmp_path / "calls", respond)
    monkeypatch.setattr(cli, "Client", lambda **options: Client(server, **options))
    base_url = "https://example.invalid"
    keys_path = str(tmp_path / "keys")
    id_exprs = [
        f"1L AS {name}_id" for name in ("user", "todo", "draft", "download", "request")
    ]
    value_exprs = [
        "'t' AS title",
        "true AS completed",
        f"'{base_url}/files/1' AS url",
        "'k' AS object_key",
    ]
    spark.range(1).selectExpr(*id_exprs, *value_exprs).write.parquet(keys_path)

    for subcommand, column in {
        "by-user": "id",
        "by-id": "found",
        "create": "status",
    }.items():
        assert (
            run(
                "todos",
                subcommand,
                f"{base_url}/todos",
                keys_path,
                tmp_path / subcommand,
            )
            == 0
        )
        assert read_output_rows(subcommand, column) == [
            ({"id": 7, "found": True, "status": 200}[column],)
        ]
    assert run("estimates", tmp_path / "today", "--endpoint", base_url) == 0
    assert read_output_rows("today/entries", "city") == [("A",)]
    assert run("clean-downloads", keys_path, tmp_path / "export") == 0
    assert len(list_data_files(tmp_path / "export")) == 1
    bucket = write_files(tmp_path / "bucket", {"k": "hello"})
    assert run("read-objects", keys_path, bucket, "--output", tmp_path / "texts") == 0
    assert read_output_rows("texts", "content") == [("hello",)]


def test_type_days_and_refresh_days_write_output(spark, tmp_path, small_tables):
    raw_dir = write_files(tmp_path / "raw", {"x/a.csv": WEATHER_CSV})
    assert run("type-days", "weather", raw_dir, tmp_path / "typed") == 0
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert collect_sorted_rows(typed_df, "weather_temperature") == [(4,), (5,)]

    assert run("refresh-days", small_tables, tmp_path / "cities") == 0
    assert not daily_table(spark, str(tmp_path / "cities")).read().isEmpty()


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert (
        run("check", write_files(tmp_path, {"x/a.csv": WEATHER_CSV}), "--strict") == 1
    )
    assert "object_key='x/a.csv', problem='no_location_name'" in capsys.readouterr().err
    assert run("enrich", tmp_path / "x", tmp_path / "out") == 1
    assert run("check", tmp_path / "x", "--output", tmp_path) == 1
    assert (tmp_path / "x/a.csv").exists()
