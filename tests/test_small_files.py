"""Tests for restoring and reading large numbers of small files, using synthetic data."""

import gzip
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from curbwatch import schemas
from curbwatch.maintenance.compaction import compact_traffic
from curbwatch.plans import ingest
from curbwatch.sources import files
from tests.made_up import make_archive_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    physical_plan,
)


def test_lines_longer_than_parser_buffer_are_not_truncated(spark, tmp_path):
    buffer_size = int(files.CSV_OPTIONS["inputBufferSize"])
    names = [
        "n" * length + " "
        for length in [*range(buffer_size - 30, buffer_size + 3), 5 * buffer_size]
    ]
    lines = [f'z,{name},"a,b",7,1.5,end ' for name in names]
    (tmp_path / "zones.csv").write_text("\n".join(["header", *lines]))
    expected = [("z", name, "a,b", 7, 1.5, "end ") for name in names]
    assert_same_rows(files.read_zones(spark, str(tmp_path)), expected)


@pytest.fixture
def many_files(city) -> str:
    """Return a warehouse directory whose traffic archive has 640 single-event files."""
    contents = (f"header\ne{i},a,20240304120000,1,2.0,LOW,NONE" for i in range(640))
    return city(traffic_files=make_archive_rows(*contents)).data_dir


def test_small_csv_files_are_packed_into_few_partitions(spark, many_files):
    events = ingest.read_traffic_csv_fallback(spark, many_files)
    assert events.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert (
        assert_matches_sql(events, ingest.READ_TRAFFIC_CSV_FALLBACK_SQL, many_files)
        == 640
    )


def test_small_registry_files_are_packed_into_few_partitions(spark, tmp_path):
    for i in range(640):
        (tmp_path / f"{i}.json").write_text(f'[{{"sensor_id": "s{i}"}}]')
    sensors = files.read_sensors(spark, str(tmp_path))
    assert sensors.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert_same_rows(sensors.select("sensor_id"), [(f"s{i}",) for i in range(640)])


def test_compaction_avoids_per_file_hadoop_writer(
    spark, many_files, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "text")
    summary = ingest.traffic_csv_to_parquet(spark, many_files, str(tmp_path))
    assert_same_rows(summary, [("2024-03-04", 640, 640, 640, 1)])
    assert len(list_data_files(tmp_path)) == 1


def test_compaction_avoids_per_file_csv_reader(spark, many_files, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    summary = ingest.traffic_csv_to_parquet(spark, many_files)
    assert_same_rows(summary, [("2024-03-04", 640, 640, 640, 1)])
    (plan,) = plans
    assert "Scan csv" not in plan


def test_compacted_file_has_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    event_ids = (random.Random(seed).randbytes(2000).hex() for seed in range(5000))
    (tmp_path / "traffic.csv").write_text("\n".join(["header", *event_ids]))
    compact_traffic(spark, f"{tmp_path}/traffic.csv", f"{tmp_path}/traffic.parquet")
    (metadata,) = map(pq.read_metadata, tmp_path.glob("traffic.parquet/part-*"))
    assert metadata.num_rows == 5000 and metadata.num_row_groups > 1


def generate_corrupt_csv(seed: int, pieces: int = 120) -> bytes:
    """Generate deliberately malformed CSV bytes from `pieces` randomly chosen tokens."""
    characters = ',,,,,,"""\n\n\r \t\\#\x00a7é😀\ufeff\uffff\u2028\x85'
    text_tokens = [*characters, "\r\n", "1.5", "NaN", "<", "e>"]
    byte_tokens = [token.encode() for token in text_tokens] + [b"\xff", b"\xe2\x82"]
    prefix = ["", "\ufeff", "\ufeff \r\n\n", "header\n\ufeff"][seed % 4]
    return prefix.encode() + b"".join(
        random.Random(seed).choices(byte_tokens, k=pieces)
    )


@pytest.mark.parametrize("folder, most_named", [(".", 10), (".", 1), ("gateway=7", 10)])
def test_read_traffic_csv_matches_spark_csv_reader_on_mixed_files(
    spark, tmp_path, monkeypatch, folder, most_named
):
    monkeypatch.setattr(files, "_WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(files, "_MOST_NAMED_FILES", most_named)
    contents = {f"{seed}.csv": generate_corrupt_csv(seed) for seed in range(200)} | {
        "empty.csv": b"",
        "noncharacters.csv": 'header\n\ufdd0\uffff,"\ufdd1,\ufeff",<0>'.encode(),
        "_hidden.csv": generate_corrupt_csv(0),
        "large [1] {a,b} 100%20*.csv": generate_corrupt_csv(1, pieces=2000),
        "packed.csv.gz": gzip.compress(generate_corrupt_csv(2)),
    }
    (tmp_path / folder).mkdir(exist_ok=True)
    for name, content in contents.items():
        (tmp_path / folder / name).write_bytes(content)
    expected = (
        spark.read.schema(schemas.TRAFFIC)
        .options(**files.CSV_OPTIONS)
        .csv(str(tmp_path))
    )
    actual = files.read_traffic_csv(spark, str(tmp_path))
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)
