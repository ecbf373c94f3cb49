"""Tests for table maintenance jobs, covering idempotency and out-of-order data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from curbwatch.maintenance.change_feed import AlertChangeFeed
from curbwatch.maintenance.compaction import compact_traffic
from curbwatch.maintenance.daily_table import DailyZoneTable
from curbwatch.maintenance.retention import TrafficStore
from curbwatch.maintenance.upserts import EventTable, RegistryTable
from curbwatch.plans import ingest, upkeep
from curbwatch.plans.warehouse import Warehouse
from curbwatch.sources.files import read_traffic
from tests.made_up import at, event, reading, sensor
from tests.support import assert_matches_sql, assert_same_rows, list_data_files


def test_late_rows_rewrite_only_affected_partitions(spark, city, tmp_path):
    cutoff = at(days=2)
    warehouse = city(
        sensors=[sensor("a"), sensor("b", zone_id="south")],
        weather_readings=[
            reading("a"),
            reading("a", temperature=25.0, received_at=cutoff),
        ],
        traffic_events=[event("a"), event("b"), event("b", at(days=3))],
    )
    table = DailyZoneTable(spark, str(tmp_path))
    table.refresh(
        warehouse.readings, warehouse.events, warehouse.sensor_zones, until=cutoff
    )
    unaffected_partition = tmp_path / "data/day=2024-03-04/zone_id=south"
    files_before = list_data_files(unaffected_partition)
    for _ in range(2):
        assert_same_rows(
            upkeep.daily_zone_late_refresh(
                spark, warehouse.data_dir, str(tmp_path), cutoff
            ),
            [
                ("north", date(2024, 3, 4), 2, 1, 20.0, 40.0, 10, "REVISED"),
                ("south", date(2024, 3, 4), 0, 1, None, 40.0, 10, "KEPT"),
                ("south", date(2024, 3, 7), 0, 1, None, 40.0, 10, "NEW"),
            ],
        )
        assert files_before and list_data_files(unaffected_partition) == files_before


def test_traffic_upsert_handles_out_of_order_and_duplicate_batches(
    spark, messy_dir, tmp_path
):
    traffic = Warehouse(spark, messy_dir).traffic
    table = EventTable(spark, str(tmp_path))
    for bucket in (1, 0, 1):
        table.merge(traffic.filter(pmod(F.hash("received_at"), lit(2)) == bucket))
    assert_matches_sql(table.read(), upkeep.TRAFFIC_EVENTS_UPSERT_SQL, messy_dir)


def test_registry_load_does_not_overwrite_merged_updates(spark, messy_dir, tmp_path):
    warehouse = Warehouse(spark, messy_dir)
    table = RegistryTable(spark, str(tmp_path), buckets=3)
    table.merge(warehouse.updates)
    table.load(warehouse.sensors)
    assert_matches_sql(table.read(), upkeep.SENSOR_REGISTRY_UPSERT_SQL, messy_dir)
    table.merge(warehouse.updates)
    assert_matches_sql(table.read(), upkeep.SENSOR_REGISTRY_UPSERT_SQL, messy_dir)


def test_compaction_refuses_to_overwrite_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        compact_traffic(spark, f"{tmp_path}/feed/csv", f"{tmp_path}/feed/")


def test_quarantine_stores_full_rows_from_latest_run(spark, city, messy_dir, tmp_path):
    invalid_row = reading(temperature=None, pressure=101.3)
    warehouse = city(weather_readings=[invalid_row, reading(pressure=float("nan"))])
    ingest.quarantine_rejects(spark, messy_dir, str(tmp_path))
    index = ingest.quarantine_rejects(spark, warehouse.data_dir, str(tmp_path))
    assert_same_rows(
        index, [("weather", invalid_row["reading_id"], "temperature,pressure")]
    )
    quarantined = spark.read.parquet(f"{tmp_path}/weather")
    assert_same_rows(quarantined, [(*invalid_row.values(), "temperature,pressure")])


def test_daily_table_handles_lagging_feed_ties_and_out_of_order_rows(
    spark, city, tmp_path
):
    table, hours = DailyZoneTable(spark, str(tmp_path)), []
    for new_hours in ([8], [9, 10, 11], [11, 1]):
        hours += new_hours
        traffic = [event(time=at(hour)) for hour in hours]
        warehouse = city(
            sensors=[sensor()], weather_readings=[reading()], traffic_events=traffic
        )
        table.refresh(warehouse.weather, warehouse.traffic, warehouse.sensor_zones)
        assert_same_rows(
            table.read(at(0)).select("readings", "events"), [(1, len(hours))]
        )


def test_expired_events_are_rolled_up_once_despite_redelivery(spark, city, tmp_path):
    early = [event(time=at(1)), event(time=at(7), event_id="fresh")]
    late = [
        event(time=at(5), received_at=at(7), avg_speed=10.0, traffic_density="CRITICAL")
    ]
    store = TrafficStore(spark, str(tmp_path))
    for batch, hour in ((early, 0), (early + late, 6), (late, 6)):
        store.add(city(traffic_events=batch).traffic, horizon=at(hour))
    night_rollup = ("SLOT", "a", at(0), None, 2, 20, 25.0, 1)
    assert_same_rows(
        store.read(), [night_rollup, ("RAW", "a", at(7), "fresh", 1, 10, 40.0, 0)]
    )
    files_before = list_data_files(tmp_path / "data/slot_day=2024-03-04")
    store.add(
        city(traffic_events=[event(time=at(-1), received_at=at(8))]).traffic, at(6)
    )
    assert list_data_files(tmp_path / "data/slot_day=2024-03-04") == files_before
    store.add(city().traffic, horizon=at(24))
    assert_same_rows(store.read().groupBy("tier").sum("events"), [("SLOT", 4)])


def test_change_feed_emits_changes_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_alert_source(*sensor_ids: str | None):
        defaults = dict.fromkeys(
            ("zone_id", "date", "reading_id", "event_id", "alert_type"), "x"
        )
        df = spark.createDataFrame(zip(sensor_ids), "sensor_id string")
        return lambda: df.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )

    def crash(*_):
        raise OSError("made-up crash")

    def read_changes_after(run_id: int):
        return feed.changes_after(run_id).select(
            "sensor_id", "old_rows", "new_rows", "change"
        )

    feed = AlertChangeFeed(spark, str(tmp_path))
    new_source = make_alert_source(None, "b", "b", "c")
    feed.publish(make_alert_source(None, "a", "b"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr("curbwatch.maintenance.change_feed.touch", crash)
        feed.publish(new_source)
    assert read_changes_after(0).isEmpty()
    for _ in range(2):
        feed.publish(new_source)
        expected = [
            ("a", 1, 0, "WITHDRAWN"),
            ("b", 1, 2, "RECOUNTED"),
            ("c", 0, 1, "ADDED"),
        ]
        assert_same_rows(read_changes_after(0), expected)
    assert read_changes_after(1).isEmpty()
