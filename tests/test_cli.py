"""Test the command-line interface and its configuration file."""

from pathlib import Path

import pytest

from curbwatch.cli import main
from curbwatch.plans.catalog import all_plans
from tests.made_up import event, sensor
from tests.support import assert_same_rows, list_data_files

EXAMPLE = Path(__file__).parents[1] / "examples" / "batch.toml"


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_plans())


def test_run_forwards_job_specific_options(spark, city, tmp_path):
    period_args = ["--since", "2024-03-01", "--until", "2024-03-01T02:00"]
    data_dir = city(sensors=[sensor()]).data_dir
    main(
        [
            "run",
            "sensor_availability",
            data_dir,
            *period_args,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), [("a", 7200, 0, 0, 1.0, 0)]
    )


@pytest.mark.usefixtures("spark")
def test_missing_data_dir_exits_with_concise_error(tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(["run", "validate_zones", f"{tmp_path}/nowhere"])


def test_stream_processes_available_warehouse_data(city, tmp_path, capsys):
    warehouse = city(traffic_events=[event(incident_type="ROADWORK")])
    for option in ("--once", "--show"):
        main(["stream", "traffic_alerts", warehouse.data_dir, str(tmp_path), option])
    assert "ROADWORK" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_batch_reads_paths_and_formats_from_config(tmp_path):
    (tmp_path / "sensors").write_text(
        '[{"latitude": 1, "longitude": 2, "status": "OFFLINE"}]'
    )
    feeds = ("sensors", "weather", "traffic", "zones")
    for name in ("weather", "traffic.csv", "zones"):
        (tmp_path / name).write_text("header\n")
    lines = ["[input]", *(f'{feed} = "{tmp_path}/{feed}"' for feed in feeds)]
    lines += ["[output]", f'path = "{tmp_path}/out"', 'formats = ["orc"]']
    (tmp_path / "batch.toml").write_text("\n".join(lines))
    main(["batch", f"{tmp_path}/batch.toml"])
    output_dirs = {Path(name).parts[:2] for name in list_data_files(tmp_path / "out")}
    assert output_dirs == {("enriched", "orc"), ("alerts", "orc"), ("daily_agg", "orc")}


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ("zones =", "zone =", "lacks the setting 'zones'"),
        ('["parquet", "json"]', "[]", "at least one format"),
        ('["parquet", "json"]', '"json"', "must be a list"),
        ('"parquet", ', '"json", ', "must not repeat"),
        ('"spark.sql.shuffle.partitions"', "spark.sql.shuffle.partitions", "in quotes"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(tmp_path, old, new, message):
    (tmp_path / "batch.toml").write_text(EXAMPLE.read_text().replace(old, new))
    with pytest.raises(SystemExit, match=message):
        main(["batch", f"{tmp_path}/batch.toml"])
