from __future__ import annotations

from datetime import timedelta

import pytest

from furrow import cli
from furrow.catalog import INPUT_TABLES, INPUT_TOPICS
from furrow.plans import get_default_settings
from tests.support.expected import PLANS
from tests.support.tables import at, read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("3", 3),
        ("false", False),
        ("[30, 35.5]", [30, 35.5]),
        ("1.5h", timedelta(minutes=90)),
        ("2026-06-02", at(days=1)),
        ("2026-06-01T02:00+02:00", at()),
        ("heuristic", "heuristic"),
    ],
)
def test_parse_setting_infers_type(text, value):
    assert cli.parse_setting(text) == value


def test_default_settings_round_trip():
    for value in (
        value
        for plan in PLANS.values()
        for value in get_default_settings(plan).values()
    ):
        expected = list(value) if isinstance(value, range | tuple) else value
        assert cli.parse_setting(cli.format_setting(value)) == expected


def test_string_setting_is_not_parsed_as_timestamp(spark, awkward, tmp_path):
    args = [
        "--data",
        awkward,
        "--work",
        f"{tmp_path}/work",
        "--set",
        "topic=2026-06-01",
    ]
    for run_name in ("first", "again"):
        cli.main(
            ["run", "sensor_avro_publish", *args, "--output", f"{tmp_path}/{run_name}"]
        )
    assert (
        spark.read.parquet(f"{tmp_path}/again").count()
        == spark.read.parquet(f"{tmp_path}/first").count()
        > 0
    )
    assert (tmp_path / "work" / "2026-06-01").is_dir()


def test_list_describes_every_plan(capsys):
    cli.main(["list"])
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == PLANS.keys()
    )


def test_describe_shows_default_settings(capsys):
    cli.main(["describe", "sensor_stuck_probes"])
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "  min_readings=4",
        "  min_duration=1h",
    ]


def test_run_applies_setting_and_path_overrides(spark, awkward, tmp_path):
    path_args = [
        "--data",
        awkward,
        "--work",
        f"{tmp_path}/work",
        "--at",
        f"sensor-alerts={tmp_path}/alerts",
    ]
    setting_args = ["--set", "max_temperature=45", "--set", "min_humidity=0"]
    cli.main(
        [
            "run",
            "sensor_alert_stream",
            *path_args,
            *setting_args,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    readings = read_rows(awkward, "sensor_telemetry")
    expected = sum(
        (reading.temperature or 0) > 45 or (reading.humidity or 0) < 0
        for reading in readings
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("alerts", "result")
    ] == [expected] * 2


def test_run_prints_result(awkward, capsys):
    cli.main(["run", "revenue_by_category", "--data", awkward])
    assert "total_revenue" in capsys.readouterr().out


def test_run_rejects_unknown_setting(awkward, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "revenue_by_category", "--data", awkward, "--set", "colour=red"]
        )
    assert "no setting colour" in capsys.readouterr().err


def test_every_plan_uses_input_path_overrides(awkward, tmp_path):
    path_args = [
        f"--at={name}={tmp_path}/elsewhere" for name in (*INPUT_TABLES, *INPUT_TOPICS)
    ]
    for name in PLANS:
        with pytest.raises(FileNotFoundError, match="elsewhere"):
            cli.main(["run", name, "--data", awkward, *path_args])
