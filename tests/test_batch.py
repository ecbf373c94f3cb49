"""Test the batch job, from raw input files to its three output datasets."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest
from curbwatch.operators.alerts import generate_alerts
from curbwatch.operators.enrichment import enrich, enriched_alerts
from curbwatch.operators.joins import many_to_many_join
from curbwatch.session import clone_session
from tests.made_up import at, event, reading, sensor
from tests.support import assert_same_rows

DAY = "2024-03-04"


def write_csv(path: Path, rows: list[dict]) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([rows[0].keys(), *(row.values() for row in rows)])
    return str(path)


def test_highest_priority_rule_determines_alert_type(spark):
    cases = [
        ("OFFLINE", 1, "CRITICAL", "ACCIDENT", "SENSOR_OFFLINE"),
        ("MAINTENANCE", 1, "CRITICAL", "ACCIDENT", "SENSOR_MAINTENANCE"),
        ("ACTIVE", 1, "CRITICAL", "ACCIDENT", "WEATHER_EXTREME"),
        ("ACTIVE", 0, "CRITICAL", "ACCIDENT", "TRAFFIC_CRITICAL"),
        ("ACTIVE", 0, "HIGH", "ACCIDENT", "ACCIDENT"),
        (None, None, None, "ROADWORK", "ROADWORK"),
        ("offline", 0, "critical", "JAM", "JAM"),
    ]
    non_alerting_rows = [("ACTIVE", 0, "CRITICAL ", "jam"), (None, None, None, None)]
    df = spark.createDataFrame(
        [case[:-1] for case in cases] + non_alerting_rows,
        "status string, weather_alert int, traffic_density string, incident_type string",
    )
    assert_same_rows(generate_alerts(df), cases)


def test_inputs_are_filtered_to_alert_candidates_before_join(city, monkeypatch):
    def spy_join(readings, events, *args, **kwargs):
        join_input_counts.update(readings=readings.count(), events=events.count())
        return many_to_many_join(readings, events, *args, **kwargs)

    sensor_ids = ("calm", "hot", "down", "jammed")
    warehouse = city(
        sensors=[*map(sensor, sensor_ids), sensor("down", status="OFFLINE")],
        weather_readings=[*map(reading, sensor_ids), reading("hot", temperature=40.0)],
        traffic_events=[*map(event, sensor_ids)] * 10
        + [event("jammed", incident_type="JAM")],
    )
    feeds = warehouse.feeds.validated()
    join_input_counts = {}
    expected = generate_alerts(enrich(feeds))
    monkeypatch.setattr("curbwatch.operators.enrichment.many_to_many_join", spy_join)
    assert_same_rows(enriched_alerts(feeds), expected)
    assert join_input_counts == {"readings": 3, "events": 21}
