"""Tests for the file readers. The malformed input files are synthetic."""

import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from curbwatch import schemas
from curbwatch.plans import ingest
from curbwatch.sources import files
from curbwatch.sources.tables import table_path
from tests.made_up import at, event, sensor, read_table_rows
from tests.support import assert_same_rows, physical_plan

TRAFFIC_CSV = "header\nfrom-csv,a,20240304120000,3,40.0,LOW,NONE\n"


def parse_sensor_registry(content: str) -> list[tuple]:
    """Parse a registry file into expected rows, using Python's JSON parser as the reference."""
    if not content.strip():
        return []
    try:
        parsed, _ = json.JSONDecoder().raw_decode(content.lstrip())
    except ValueError:
        parsed = {}

    def cast_field(name: str, value: object) -> object:
        if name in ("latitude", "longitude"):
            return (
                float(value)
                if isinstance(value, int | float) or value == "NaN"
                else None
            )
        return None if value is None else str(value)

    def to_row(record: dict) -> tuple:
        fields = {
            name: cast_field(name, record.get(name)) for name in schemas.SENSORS.names
        }
        date_match = re.fullmatch(
            r"([0-9]{4})([0-9]{2})([0-9]{2})", fields["installation_date"] or ""
        )
        try:
            return (
                *fields.values(),
                date_match and datetime(*map(int, date_match.groups())).date(),
            )
        except ValueError:
            return *fields.values(), None

    return [
        to_row(record) for record in (parsed if isinstance(parsed, list) else [parsed])
    ]


def test_registry_reader_parses_first_json_value_of_each_file(spark, any_dir):
    archived_files = read_table_rows(any_dir, "sensor_files")
    expected = [
        row for file in archived_files for row in parse_sensor_registry(file["content"])
    ]
    assert_same_rows(ingest.read_sensors_json(spark, any_dir), expected)


def test_registry_reader_supports_json_lines(spark, tmp_path):
    path = tmp_path / "sensors.json"
    path.write_text("\n".join(json.dumps(sensor(sensor_id)) for sensor_id in "abc"))
    assert files.read_sensors(spark, str(path), multiline=False).count() == 3


def test_malformed_field_is_nulled_and_rest_of_row_is_preserved(spark, tmp_path):
    path = tmp_path / "zones.csv"
    lines = [
        "",
        "any;header",
        'z1,"Quai, Été",PARK,41 200,"38,4",Nord,extra',
        "",
        "z2, padded ",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    assert_same_rows(
        files.read_zones(spark, str(path)),
        [
            ("z1", "Quai, Été", "PARK", None, None, "Nord"),
            ("z2", " padded ", *[None] * 4),
        ],
    )


@pytest.mark.parametrize(
    ("configured", "sibling"),
    [
        ("traffic.parquet", "traffic.csv"),
        ("traffic.parquet/", "traffic.csv"),
        ("traffic", "traffic.csv"),
        ("traffic.parquet.old", "traffic.parquet.old.csv"),
    ],
)
def test_missing_parquet_falls_back_to_sibling_csv(
    spark, tmp_path, configured, sibling
):
    (tmp_path / sibling).write_text(TRAFFIC_CSV)
    assert (
        files.read_traffic(spark, f"{tmp_path}/{configured}").first().event_id
        == "from-csv"
    )


@pytest.mark.parametrize("name", ["traffic_events", "traffic_ev*"])
def test_parquet_takes_precedence_over_sibling_csv(spark, city, name):
    data_dir = city(traffic_events=[event(event_id="from-parquet")]).data_dir
    Path(data_dir, "traffic_events.csv").write_text(TRAFFIC_CSV)
    events = files.read_traffic(spark, table_path(data_dir, name))
    assert_same_rows(events.select("event_id"), [("from-parquet",)])


@pytest.mark.parametrize(
    "spoil",
    [
        lambda path: path.write_text("this is no Parquet file"),
        lambda path: pq.write_table(pa.table({"vehicle_count": ["many"]}), path),
    ],
    ids=["corrupt", "wrongly typed"],
)
def test_invalid_parquet_raises_instead_of_falling_back(spark, tmp_path, spoil):
    (tmp_path / "traffic.csv").write_text(TRAFFIC_CSV)
    spoil(tmp_path / "traffic.parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_traffic(spark, f"{tmp_path}/traffic.parquet").collect()


def test_read_traffic_raises_when_both_formats_are_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="traffic.csv"):
        files.read_traffic(spark, f"{tmp_path}/traffic.parquet")


def test_scan_uses_predicate_pushdown_and_column_pruning(city):
    plan = physical_plan(city().events.select("day"))
    assert "GreaterThanOrEqual(vehicle_count,0)" in plan
    assert "LessThanOrEqual(avg_speed,200.0)" in plan
    assert (
        "struct<sensor_id:string,timestamp:string,vehicle_count:int,avg_speed:double>"
        in plan
    )
    assert plan.count("make_timestamp_ntz") == 1


def test_read_traffic_reads_subdirectories_recursively(spark, city, tmp_path):
    for hour in range(2):
        city(traffic_events=[event(time=at(hour))]).traffic.write.parquet(
            f"{tmp_path}/t/d/{hour}"
        )
    events = files.read_traffic(spark, f"{tmp_path}/t")
    assert_same_rows(events.select("event_ts"), [(at(0),), (at(1),)])
