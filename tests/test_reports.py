"""Report tests using hand-computed expected rows and exact boundary values."""

from datetime import date

from curbwatch.plans import climate, feed_quality, fleet_health, maps, roads
from tests.made_up import make_archive_rows, at, event, reading, sensor, make_zone
from tests.support import assert_same_rows

DAY = date(2024, 3, 4)


def update(sensor_id: str, hours: float, **fields: object) -> dict:
    return sensor(sensor_id, **fields) | {"received_at": at(hours)}


def test_delay_uses_exact_speeds_and_surveyed_lengths(spark, city):
    speeds = [0.0, 2.4, *[30.4] * 7, 55.0]
    lengths = [0.4, 0.6, 0.0, float("nan")]
    warehouse = city(
        sensors=[sensor()],
        traffic_events=[event(avg_speed=speed) for speed in speeds],
        road_segments=[{"sensor_id": "a", "length_km": length} for length in lengths],
    )
    # Each event covers 10 vehicles on a 0.5 km segment, and the free-flow speed is 30.4 km/h.
    delay_hours = 5 / 1 + 5 / 2.4 - 10 / 30.4
    expected = [("north", DAY, 100, delay_hours, 1 + delay_hours / (50 / 30.4))]
    assert_same_rows(roads.congestion_delay_daily(spark, warehouse.data_dir), expected)


def test_repeated_deliveries_ignores_files_without_records(spark, city):
    empty_files = ["", "id\n", "\nid\n \n"]
    warehouse = city(
        weather_files=make_archive_rows(
            *["id\r\n\r\na\r\nb\r\n"] * 3, *empty_files * 2, "id\nc"
        ),
        sensor_files=make_archive_rows(*["[]", "[{}, {}][{}]", '[{"cut'] * 2),
    )
    duplicates = feed_quality.repeated_deliveries(spark, warehouse.data_dir).drop(
        "digest", "bytes"
    )
    assert_same_rows(duplicates, [("weather", 3, 0, 2, 4), ("sensors", 2, 1, 4, 2)])


def test_registry_conflicts_lists_differing_columns(spark, city):
    warehouse = city(
        sensors=[
            *map(sensor, "aabc"),
            sensor("b", status="OFFLINE"),
            sensor("d", zone_id="south"),
        ],
        city_zones=[make_zone(), make_zone("south"), make_zone("south", district=None)],
    )
    expected = [("a", 2, ""), ("b", 2, "status"), ("d", 2, "district")]
    assert_same_rows(
        feed_quality.registry_conflicts(spark, warehouse.data_dir), expected
    )


def test_sensor_moves_ignores_jitter_and_flags_placeholder_coordinates(spark, city):
    updates = [
        update("a", 1, latitude=48.0001),
        update("a", 2, latitude=48.0011),
        update("a", 3, latitude=48.0011, zone_id="south"),
        update("b", 4, latitude=90.0),
    ]
    warehouse = city(
        sensors=[sensor("a"), sensor("b", latitude=89.0)], sensor_updates=updates
    )
    assert_same_rows(
        fleet_health.sensor_moves(spark, warehouse.data_dir),
        [
            ("a", at(2), "north", "north", 111, False),
            ("a", at(3), "north", "south", 0, False),
            ("b", at(4), "north", "north", 111_195, True),
        ],
    )


def test_daily_totals_use_sensor_zone_as_of_end_of_day(spark, city):
    warehouse = city(
        sensors=[sensor()],
        sensor_updates=[update("a", 47, zone_id="south")],
        traffic_events=[event(time=at(hour)) for hour in (1, 25, 26)],
    )
    totals = roads.daily_zone_as_of(spark, warehouse.data_dir).select(
        "zone_id", "day", "events"
    )
    assert_same_rows(totals, [("north", DAY, 1), ("south", date(2024, 3, 5), 2)])


def test_clock_faults_tolerates_clock_up_to_one_minute_ahead(spark, city):
    warehouse = city(
        weather_readings=[
            reading(sensor_id, at(seconds=60), received_at=at(0)) for sensor_id in "ab"
        ],
        traffic_events=[
            event("b", at(seconds=61), received_at=at(0)),
            event("c", timestamp="20360207062815"),
        ],
    )
    faults = fleet_health.sensor_clock_faults(spark, warehouse.data_dir)
    assert_same_rows(faults, [("b", 2, 1, 61, 0), ("c", 1, 0, None, 1)])


def test_road_icing_uses_twelve_hour_rain_lookback(spark, city):
    frost_readings = [reading(time=at(hour), temperature=-1.0) for hour in (12, 13)]
    frost_readings += [reading(time=at(14), temperature=-2.0, humidity=90.0)]
    warehouse = city(
        sensors=[sensor()],
        weather_readings=[reading(time=at(0), rainfall=0.1), *frost_readings],
        traffic_events=[event(incident_type="ACCIDENT")],
    )
    assert_same_rows(
        roads.road_icing_hours(spark, warehouse.data_dir),
        [
            ("north", at(12), "WET_ROAD", -1.0, 10, 1),
            ("north", at(14), "HOAR_FROST", -2.0, 0, 0),
        ],
    )


def test_congestion_episode_allows_gaps_of_up_to_three_hours(spark, city):
    last = at(6, seconds=1)
    critical = [
        event(time=time, traffic_density="CRITICAL") for time in (at(0), at(3), last)
    ]
    warehouse = city(traffic_events=[*critical, event(time=at(9, seconds=1))])
    assert_same_rows(
        roads.congestion_episodes(spark, warehouse.data_dir),
        [
            ("a", at(0), at(3), None, 2, 20, 40.0),
            ("a", last, last, at(9, seconds=1), 1, 10, 40.0),
        ],
    )


def test_accident_windows_include_start_and_exclude_end(spark, city):
    speeds = {at(seconds=-1): 99.0, at(0): 60.0, at(4, seconds=-1): 20.0}
    traffic = [event(time=time, avg_speed=speed) for time, speed in speeds.items()]
    traffic += [event(time=at(hour), incident_type="ACCIDENT") for hour in (2, 4)]
    impact = roads.accident_speed_impact(spark, city(traffic_events=traffic).data_dir)
    assert_same_rows(impact, [("a", at(2), 1, 2, 60.0, 30.0, 0.5)])


def test_gaps_of_up_to_six_hours_are_interpolated(spark, city):
    warehouse = city(
        weather_readings=[reading(time=at(h), temperature=float(h)) for h in (0, 6, 13)]
    )
    expected = [("a", at(hour), float(hour), 0 < hour < 6) for hour in (*range(7), 13)]
    assert_same_rows(
        climate.hourly_temperature_fill(spark, warehouse.data_dir), expected
    )


def test_reporting_gaps_excludes_interval_of_exactly_one_hour(spark, city):
    seconds = (0, 10, 20, 30, 3630, 7231)
    warehouse = city(
        traffic_events=[event(time=at(seconds=second)) for second in seconds]
    )
    expected = [("traffic", "a", at(seconds=3630), at(seconds=7231), 3601, 10)]
    assert_same_rows(fleet_health.reporting_gaps(spark, warehouse.data_dir), expected)


def test_open_outages_are_right_censored_at_cutoff(spark, city):
    updates = [update(sensor_id, 0, status="OFFLINE") for sensor_id in "ab"]
    updates += [
        update("a", 0.5, status="MAINTENANCE"),
        update("a", 1.5),
        update("b", 5),
    ]
    updates += [update("c", 7, status="OFFLINE"), update("c", 10), update("d", 1)]
    sensors = [*map(sensor, "abc"), sensor("d", status="OFFLINE")]
    warehouse = city(sensors=sensors, sensor_updates=updates)
    assert_same_rows(
        fleet_health.repair_time_survival(spark, warehouse.data_dir, at(10)).drop(
            "sensor_type"
        ),
        [(2, 3, 1, 0, 2 / 3), (3, 2, 0, 1, 2 / 3), (5, 1, 1, 0, 0.0)],
    )


def test_response_post_between_two_locations_covers_both(spark, city):
    latitudes = {"a": 48.0, "b": 48.015, "c": 48.03, "far": 49.0}
    warehouse = city(
        sensors=[
            sensor(sensor_id, latitude=latitude)
            for sensor_id, latitude in latitudes.items()
        ],
        traffic_events=[
            event(sensor_id, incident_type="ACCIDENT") for sensor_id in latitudes
        ]
        * 2,
    )
    assert_same_rows(
        maps.response_post_siting(spark, warehouse.data_dir),
        [(1, "b", 48.015, 11.0, 3, 3, 0.75), (2, "far", 49.0, 11.0, 1, 1, 1.0)],
    )
