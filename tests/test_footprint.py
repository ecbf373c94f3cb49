"""Test the disk and memory usage of jobs: file compression, shuffle count and bounded task size."""

import uuid
from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from curbwatch import session
from curbwatch.maintenance.change_feed import AlertChangeFeed
from curbwatch.operators.enrichment import enrich
from curbwatch.plans.catalog import all_plans, get_reference_sql
from curbwatch.plans.warehouse import Warehouse
from curbwatch.streaming.job import StreamJob
from tests.made_up import at, event, reading, sensor
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
)

PLANS = all_plans()


@pytest.fixture
def town(city) -> Warehouse:
    """Build a warehouse with six sensors in one zone, each with a reading and a jam on two days."""
    sensor_times = [
        (sensor_id, at(12, days=day)) for sensor_id in "abcdef" for day in (-2, -1)
    ]
    return city(
        sensors=[sensor(sensor_id, zone_id="ZN-01") for sensor_id in "abcdef"],
        weather_readings=[reading(*sensor_time) for sensor_time in sensor_times],
        traffic_events=[
            event(*sensor_time, incident_type="JAM") for sensor_time in sensor_times
        ],
    )


def run_and_verify_plan(name: str, warehouse: Warehouse, output_dir: Path) -> None:
    result = PLANS[name](warehouse.spark, warehouse.data_dir, str(output_dir))
    assert (
        assert_matches_sql(result, get_reference_sql(PLANS[name]), warehouse.data_dir)
        > 0
    )


def test_enrich_by_date_uses_one_partition_per_low_volume_date(town):
    enriched_df = enrich(town.feeds.validated(), by_date=True)
    date_partitions = set(
        enriched_df.selectExpr("date", "spark_partition_id()").collect()
    )
    assert (
        len(date_partitions)
        == len({partition_id for _, partition_id in date_partitions})
        == 2
    )


def collect_rows_and_max_stage_tasks(
    name: str, warehouse: Warehouse
) -> tuple[list, int]:
    """Run a plan without AQE partition coalescing; return its rows and maximum tasks per stage."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    sc = warehouse.spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = PLANS[name](
            session.clone_session(warehouse.spark, no_coalesce_conf), warehouse.data_dir
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize(
    "name",
    [
        "traffic_volume_forecast",
        "feed_quality_daily",
        "reporting_gaps",
        "stuck_temperature_runs",
    ],
)
def test_task_count_grows_when_input_exceeds_target_partition_size(
    town, monkeypatch, name
):
    expected, baseline_tasks = collect_rows_and_max_stage_tasks(name, town)
    partition_bytes = Path(
        town.data_dir, "weather_readings.parquet"
    ).stat().st_size // (3 * baseline_tasks)
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", partition_bytes)
    actual, scaled_tasks = collect_rows_and_max_stage_tasks(name, town)
    assert scaled_tasks >= 2 * baseline_tasks
    assert_same_rows(actual, expected)


def test_density_model_trains_on_all_examples_in_small_partitions(town, monkeypatch):
    original_fit = DecisionTreeClassifier.fit
    fit_calls = []

    def spy_fit(classifier, training_df):
        fit_calls.append((training_df.count(), training_df.rdd.getNumPartitions()))
        return original_fit(classifier, training_df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", spy_fit)
    monkeypatch.setitem(
        session._SMALL_TASK_BYTES, "spark.sql.files.maxPartitionBytes", 300
    )
    PLANS["density_label_model"](town.spark, town.data_dir)
    ((num_examples, num_partitions),) = fit_calls
    assert num_examples == 12 and num_partitions > 2


@pytest.mark.parametrize(
    "name",
    [
        "stream_alert_cooldown",
        "stream_daily_zone",
        "stream_incident_sessions",
        "stream_traffic_alerts",
        "stream_zone_traffic_windows",
    ],
)
def test_backfill_splits_history_into_batches_without_sorting(town, monkeypatch, name):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    def replay_to_landing_only(job, history):
        assert list(job.landing.replay(history)) == [0, 1]
        for feed, df in history.items():
            assert_same_rows(job.landing.landed(feed), df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(StreamJob, "replay", replay_to_landing_only)
    PLANS[name](town.spark, town.data_dir)
    assert min(writer_limits) > 2


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_zone",
        "stream_incident_sessions",
        "stream_traffic_alerts",
        "stream_zone_traffic_windows",
    ],
)
def test_outlier_arrival_time_does_not_skew_backfill_batches(
    city, tmp_path, monkeypatch, name
):
    timestamps = [at(days=-4000), *(at(hour) for hour in range(19))]
    warehouse = city(
        sensors=[sensor("a")],
        weather_readings=[reading("a", timestamp) for timestamp in timestamps],
        traffic_events=[
            event("a", timestamp, incident_type="JAM") for timestamp in timestamps
        ],
    )
    original_catch_up = StreamJob.catch_up
    landed_counts = []

    def spy_catch_up(job):
        landed_counts.append(job.landing.landed("traffic").count())
        original_catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", spy_catch_up)
    run_and_verify_plan(name, warehouse, tmp_path)
    assert landed_counts == [10, 20]


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name", ["stream_traffic_alerts", "stream_zone_traffic_windows"]
)
def test_stream_hash_joins_large_registry_without_sorting(
    spark, messy_dir, tmp_path, monkeypatch, capsys, name
):
    original_await_termination = StreamingQuery.awaitTermination
    plans = []

    def await_and_capture_plan(query):
        original_await_termination(query)
        query.explain()
        plans.append(capsys.readouterr().out)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_capture_plan)
    run_and_verify_plan(name, Warehouse(spark, messy_dir), tmp_path)
    assert len(plans) == 2
    assert all("ShuffledHashJoin" in plan and "Sort" not in plan for plan in plans)


def test_change_feed_reads_latest_run_without_shuffle(spark, tmp_path):
    columns = ["sensor_id", "zone_id", "date", "reading_id", "event_id", "alert_type"]
    jam, accident = (
        ("a", "north", "2024-03-04", "r", "e", alert_type)
        for alert_type in ("JAM", "ACCIDENT")
    )
    feed = AlertChangeFeed(spark, str(tmp_path))
    feed.publish(lambda: spark.createDataFrame([jam, accident, accident], columns))
    feed.publish(lambda: spark.createDataFrame([jam, jam, accident, accident], columns))
    assert "Exchange" not in physical_plan(feed.changes_after(0))
    assert_same_rows(feed.changes_after(0), [(*jam, 1, 2, "RECOUNTED")])
