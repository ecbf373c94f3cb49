"""Tests for streaming jobs across micro-batches, restarts and crash recovery."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import starmap
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, input_file_name

from curbwatch.functions.clock import timestamp_ntz_literal
from curbwatch.plans import live
from curbwatch.plans.catalog import all_plans, get_reference_sql
from curbwatch.plans.warehouse import Warehouse
from curbwatch.session import clone_session
from curbwatch.streaming.ingest import summarize_ingest
from curbwatch.streaming.job import StreamJob, run_with_periodic_restart
from curbwatch.streaming.landing import FEED_TABLES
from tests.made_up import at, event, append_table_file, reading, sensor
from tests.support import assert_matches_sql, assert_same_rows, list_data_files

TABLE_JOBS = [name for name in live.LIVE_JOBS if name != "weather_file_ingest"]


def remove_last_checkpoint_commit(job: StreamJob) -> None:
    """Simulate a crash after the last micro-batch was written but before its checkpoint commit."""
    commits_dir = Path(job.path, "checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def crashed_replays(
    request, spark, messy_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected jobs' output after five batches, the second processed twice."""
    cutoffs = [at(days=-4), at(days=6), at(days=6, hours=9), at(days=7)]
    batch_index = sum(
        (col("received_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )

    def replay_with_crash(name: str, work_dir: Path):
        warehouse = Warehouse(spark, messy_dir)
        job = live.live_job(
            live.LIVE_JOBS[name], warehouse, f"{work_dir}/job", f"{work_dir}/landing"
        )
        for step in range(len(cutoffs) + 1):
            for table in map(FEED_TABLES.get, job.FEEDS):
                batch_df = warehouse.table(table).filter(batch_index == step)
                batch_df.write.parquet(f"{job.landing.path}/{table}.parquet/{step}")
            job.catch_up()
            if step == 1:
                remove_last_checkpoint_commit(job)
        return job.read()

    selected_tests = (
        item for item in request.session.items if "crashed_replays" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(replay_with_crash, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_output_is_unaffected_by_batch_boundaries_and_crash(
    crashed_replays, messy_dir, name
):
    sql = get_reference_sql(all_plans()[f"stream_{name}"])
    assert assert_matches_sql(crashed_replays[name].result(), sql, messy_dir) > 0


@pytest.fixture
def job_named(city, tmp_path):
    """Return a factory that builds a named job with an empty landing directory and sensors a and b."""
    warehouse = city(sensors=[sensor("a"), sensor("b")])
    return lambda name: live.live_job(
        live.LIVE_JOBS[name], warehouse, f"{tmp_path}/job", f"{tmp_path}/landing"
    )


def process_feeds(job: StreamJob, **feeds: list[dict]):
    for feed, rows in feeds.items():
        append_table_file(job.landing.path, FEED_TABLES[feed], rows)
    job.catch_up()
    return job.read()


def test_silence_alarm_stays_open_until_sensor_reports_again(job_named):
    job = job_named("silence_alarms")
    assert process_feeds(
        job, weather=[reading("a", at(0))], traffic=[event("b", at(36))]
    ).isEmpty()
    open_alarms = [("a", at(0), at(36), None)]
    assert_same_rows(
        process_feeds(job, traffic=[event(None, at(36, seconds=1))]), open_alarms
    )
    assert_same_rows(process_feeds(job, traffic=[]), open_alarms)
    closed_alarms = process_feeds(job, traffic=[event("a", at(40), vehicle_count=-1)])
    assert_same_rows(closed_alarms, [("a", at(0), at(36), at(40))])


def test_late_event_merges_two_incident_sessions(job_named):
    job = job_named("incident_sessions")
    events = [event("a", at(hour), incident_type="JAM") for hour in (0, 5)]
    assert process_feeds(job, traffic=events).count() == 2
    late_event = event(
        "a", at(2.5), incident_type="JAM", avg_speed=3.0, received_at=at(50.5)
    )
    assert_same_rows(
        process_feeds(job, traffic=[late_event]), [("a", "JAM", at(0), at(5), 3, 3.0)]
    )


def test_unmatched_reading_is_visible_immediately_and_replaced_on_match(job_named):
    job = job_named("weather_traffic_join")
    unmatched_df = process_feeds(job, weather=[reading("a", at(1), reading_id="r")])
    assert_same_rows(unmatched_df.select("reading_id", "event_id"), [("r", None)])
    process_feeds(
        job,
        weather=[reading("b", at(70), reading_id="other")],
        traffic=[event("a", at(70))],
    )
    joined_df = process_feeds(
        job, traffic=[event("a", at(23), event_id="e", received_at=at(71))]
    )
    assert_same_rows(
        joined_df.select("reading_id", "event_id"), [("r", "e"), ("other", None)]
    )


def test_future_timestamp_does_not_expire_current_readings(job_named):
    job = job_named("weather_dedupe")
    process_feeds(job, weather=[reading("a"), reading("b", timestamp="20360207062815")])
    process_feeds(job, weather=[reading("b", at(13))])
    deduplicated_df = process_feeds(
        job, weather=[reading("a", received_at=at(14)), reading("a", at(14))]
    )
    assert_same_rows(
        deduplicated_df.select("event_ts"), [(at(12),), (at(13),), (at(14),)]
    )


def test_dedupe_evicts_state_once_duplicates_can_no_longer_be_accepted(job_named):
    job = job_named("weather_dedupe")
    process_feeds(job, weather=[reading("a", at(hour)) for hour in range(7)] * 100)
    process_feeds(job, weather=[reading("a", at(days=5))])
    append_table_file(job.landing.path, "weather_readings", [reading("a", at(days=6))])
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.recentProgress[0].stateOperators[0].numRowsRemoved == 7
    assert job.read().count() == 9


def test_running_job_picks_up_new_files(job_named):
    job = job_named("traffic_alerts")
    query = job.start("100 milliseconds")
    try:
        append_table_file(
            job.landing.path,
            "traffic_events",
            [event(), event(incident_type="ACCIDENT")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().select("zone_id", "alert_type"), [("north", "ACCIDENT")]
    )


def test_files_are_ingested_exactly_once_across_a_crash(spark, job_named, messy_dir):
    job = job_named("weather_file_ingest")
    job.replay({"weather": Warehouse(spark, messy_dir).table("weather_files")}, steps=3)
    remove_last_checkpoint_commit(job)
    job.catch_up()
    assert_matches_sql(
        summarize_ingest(job.read()), live.STREAM_WEATHER_FILE_INGEST_SQL, messy_dir
    )
    assert list_data_files(f"{job.table_path}/destination=clean/date=2024-02-29")
    assert job.read().filter("(destination = 'clean') != (reasons IS NULL)").isEmpty()


def test_repeated_backfill_ingests_only_new_rows(spark, city, tmp_path):
    rows = [reading("a", at(hour), temperature=float(hour)) for hour in range(5)]
    for row_count in (3, 5, 5):
        data_dir = city(weather_readings=rows[:row_count]).data_dir
        latest_df = live.stream_latest_weather(spark, data_dir, str(tmp_path))
        assert_same_rows(
            latest_df.select("temperature", "readings"), [(row_count - 1.0, row_count)]
        )


@pytest.mark.parametrize("name", ["stream_traffic_alerts", "stream_daily_zone"])
def test_repeated_backfill_handles_ties_duplicates_and_lagging_feed(
    spark, city, tmp_path, name
):
    hours = {"first": 8, "tied": 8, "later": 9}
    jam_events = [
        event(time=at(hours[key]), event_id=key, incident_type="JAM") for key in hours
    ]
    plan = all_plans()[name]
    for traffic in (jam_events[:1], [*jam_events, jam_events[0]]):
        warehouse = city(
            sensors=[sensor()], weather_readings=[reading()], traffic_events=traffic
        )
        assert_matches_sql(
            plan(spark, warehouse.data_dir, str(tmp_path)),
            get_reference_sql(plan),
            warehouse.data_dir,
        )


def test_hot_key_is_spread_across_tasks_when_job_starts_with_no_data(
    spark, city, tmp_path
):
    def make_skewed_feeds(day: int, hour: int) -> dict[str, list[dict]]:
        sensor_times = [
            (sensor_id, at(hour, days=day, seconds=i))
            for i, sensor_id in enumerate(skewed_ids)
        ]
        return {
            "weather": [*starmap(reading, sensor_times)],
            "traffic": [*starmap(event, sensor_times)],
        }

    regular_ids = [f"s{i}" for i in range(200)]
    skewed_ids = ["hot"] * 100 + regular_ids
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "16"})
    warehouse = Warehouse(
        session, city(sensors=[*map(sensor, ["hot", *regular_ids])]).data_dir
    )
    job_type = live.LIVE_JOBS["weather_traffic_join"]
    job = live.live_job(job_type, warehouse, f"{tmp_path}/job", f"{tmp_path}/landing")
    job.catch_up()
    process_feeds(job, **make_skewed_feeds(0, 1))
    second_batch = {
        feed: rows + make_skewed_feeds(1, 1)[feed]
        for feed, rows in make_skewed_feeds(0, 2).items()
    }
    pairs_per_day = (
        process_feeds(job, **second_batch).groupBy(dayofmonth("day")).count()
    )
    assert_same_rows(pairs_per_day, [(4, 200 * 200 + 4 * 200), (5, 100 * 100 + 200)])
    pairs_df = spark.read.parquet(job.table_path).filter("kind = 'pair'")
    rows_per_task = pairs_df.groupBy("day", input_file_name()).count()
    max_task_shares = (
        rows_per_task.groupBy("day").agg(F.max("count") / F.sum("count")).collect()
    )
    assert max(share for _, share in max_task_shares) < 0.2


def test_periodic_restart_picks_up_new_sensors_and_spreads_new_hot_key(spark, tmp_path):
    def make_feeds(day: int, sensor_ids: list[str]) -> dict[str, list[dict]]:
        sensor_times = [
            (sensor_id, at(1, days=day, seconds=i))
            for i, sensor_id in enumerate(sensor_ids)
        ]
        return {
            "weather": [*starmap(reading, sensor_times)],
            "traffic": [*starmap(event, sensor_times)],
        }

    regular_ids = [f"s{i}" for i in range(200)]
    skewed_ids = ["hot"] * 100 + ["new", *regular_ids]
    batches = [
        make_feeds(0, ["hot", *regular_ids]),
        make_feeds(1, skewed_ids),
        make_feeds(2, skewed_ids),
    ]
    registry_updates = [["hot", *regular_ids], ["new"], []]
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "16"})
    warehouse = Warehouse(session, f"{tmp_path}/town")
    jobs = []

    def create_job() -> StreamJob:
        append_table_file(
            warehouse.data_dir, "sensors", [*map(sensor, registry_updates.pop(0))]
        )
        for feed, rows in batches.pop(0).items():
            append_table_file(warehouse.data_dir, FEED_TABLES[feed], rows)
        jobs.append(
            live.live_job(
                live.LIVE_JOBS["weather_traffic_join"], warehouse, f"{tmp_path}/job"
            )
        )
        return jobs[-1]

    run_with_periodic_restart(
        create_job, "1 hour", renew_seconds=0, is_wanted=lambda: bool(batches)
    )
    pairs_per_day = jobs[-1].read().groupBy(dayofmonth("day")).count()
    assert_same_rows(
        pairs_per_day, [(4, 201), (5, 100 * 100 + 201), (6, 100 * 100 + 201)]
    )
    pairs_df = spark.read.parquet(jobs[-1].table_path).filter(
        "kind = 'pair' AND day = '2024-03-06'"
    )
    rows_per_task = [
        row_count
        for _, row_count in pairs_df.groupBy(input_file_name()).count().collect()
    ]
    assert max(rows_per_task) / sum(rows_per_task) < 0.2
    assert not session.streams.active


def test_periodic_restart_propagates_query_failure(job_named):
    job = job_named("traffic_alerts")
    append_table_file(job.landing.path, "traffic_events", [event()])
    # Deliberately corrupt the input files so the query fails.
    for path in Path(job.landing.path).rglob("*-*.parquet"):
        path.write_text("no Parquet at all")
    with pytest.raises(StreamingQueryException):
        run_with_periodic_restart(lambda: job, "100 milliseconds")


def test_join_uses_no_state_store_and_does_not_read_finalized_days(job_named):
    job = job_named("weather_traffic_join")
    assert process_feeds(job, weather=[reading("unregistered")]).isEmpty()
    process_feeds(job, weather=[reading("a")], traffic=[event("a")])
    assert not Path(job.checkpoint_path, "state").exists()
    finalized_files = {
        path: path.read_bytes() for path in Path(job.table_path).rglob("part-*")
    }
    for path in finalized_files:
        path.write_text("deliberately corrupted for the test")
    append_table_file(job.landing.path, "weather_readings", [reading("a", at(days=5))])
    append_table_file(job.landing.path, "traffic_events", [event("a", at(days=5))] * 2)
    job.catch_up()
    for path, content in finalized_files.items():
        path.write_bytes(content)
    assert_same_rows(job.read().groupBy(dayofmonth("day")).count(), [(4, 1), (9, 2)])
