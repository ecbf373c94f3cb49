"""A small synthetic city dataset with deliberately corrupt rows, duplicates and boundary values.

Timestamps fall on a half-hour grid, so many gaps exactly equal a job's threshold and many rows tie.
They cover a leap day, a skipped daylight-saving hour and the start of the last week. The data is
skewed: one sensor produces a third of the rows.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from curbwatch import schemas
from tests.made_up import (
    make_archive_rows,
    event,
    reading,
    sensor,
    format_device_timestamp,
    make_zone,
)

NAN, INF = float("nan"), float("inf")

_SENSOR_IDS = [f"S-{index:02}" for index in range(30)]
# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_SENSOR_IDS = [None, "", " S-01", "s-01", "S" * 300, "￮", "\U0001f6a6"]
_ZONES = ["ZN-01", "ZN-04/B", "ZN-05"]
_EDGE_CASE_ZONES = [None, "", " ZN-01", "007", "a=b%20", "unlisted"]
_EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (90.0, 10.0),
    (90.0, -170.0),
    (-10.0, 180.0),
    (-10.0, -179.999),
    (90.5, 11.0),
    (NAN, 11.0),
    (48.0, None),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024031002",
    "20240230101500",
    "20240310240000",
    "20240310101560",
    "+0240310101500",
    "2024031010150 ",
    "202403101015001",
    "2024-03-10 10:",
    "20240310-1",
    "20000101000000",
    "20360207062815",
    "19691231235959",
    "15821010120000",
]
_TICK = timedelta(microseconds=1)
_DELAY_LIMITS = [
    timedelta(minutes=-10),
    timedelta(hours=1),
    timedelta(hours=2),
    timedelta(hours=48),
]
_EDGE_CASE_DELAYS = [
    limit + offset
    for limit in _DELAY_LIMITS
    for offset in (-_TICK, timedelta(0), _TICK)
]


class _RandomDataGenerator(random.Random):
    def mostly(
        self,
        typical_values: Sequence,
        edge_cases: Sequence,
        edge_case_rate: float = 0.15,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def moment(self) -> datetime:
        start = self.choice([datetime(2024, 2, 28, 12), datetime(2024, 3, 9, 18)])
        return start + timedelta(
            minutes=30 * self.randrange(80), seconds=self.mostly([0], [1, -1])
        )

    def sender(self) -> str | None:
        return self.mostly(
            _SENSOR_IDS[:1] * 14 + _SENSOR_IDS[:27],
            [*_EDGE_CASE_SENSOR_IDS, "stranger"],
        )

    def timing(self) -> dict:
        event_time = self.moment()
        return {
            "time": event_time,
            "timestamp": self.mostly(
                [format_device_timestamp(event_time)], _EDGE_CASE_TIMESTAMPS, 0.06
            ),
            "received_at": event_time
            + self.mostly([timedelta(0)], _EDGE_CASE_DELAYS, 0.25),
        }

    def sensor(self, sensor_id: str | None) -> dict:
        street_coordinates = [
            (48 + 0.0012 * step, 10.9995 + 0.0001 * step) for step in range(40)
        ]
        latitude, longitude = self.mostly(
            street_coordinates, _EDGE_CASE_COORDINATES, 0.25
        )
        return sensor(
            sensor_id,
            sensor_type=self.choice(["TRAFFIC", "TEMPERATURE", None]),
            zone_id=self.mostly(_ZONES, _EDGE_CASE_ZONES, 0.25),
            installation_date=self.choice(
                ["20240229", "20230229", "2023051", "20230517 ", None]
            ),
            latitude=latitude,
            longitude=longitude,
            status=self.mostly(
                ["ACTIVE"] * 3 + list(schemas.STATUSES), [None, "active"], 0.08
            ),
        )

    def reading(self) -> dict:
        return reading(
            self.sender(),
            temperature=self.mostly(
                [-3.5, 0.0, 5.0, 5.0, 35.0, 36.5], [None, NAN, -0.0, 60, 61]
            ),
            humidity=self.mostly([0.0, 55.5, 100.0], [None, NAN, 100.5], 0.05),
            pressure=self.mostly([990.0, 1013.5], [None, NAN, INF, 800.0]),
            wind_speed=self.mostly([3.0, 3.0, 50.0, 50.5], [None, NAN, INF, -1.0]),
            rainfall=self.mostly(
                [0.0, 0.0, 1.0, 2.5], [None, NAN, INF, -0.0, -1.0], 0.3
            ),
            **self.timing(),
        )

    def event(self) -> dict:
        return event(
            self.sender(),
            vehicle_count=self.mostly([0, 7, 7, 120], [None, -1, 2**31 - 1], 0.08),
            avg_speed=self.mostly(
                [0.0, 12.5, 48.0, 200.0], [None, NAN, -INF, 200.5], 0.08
            ),
            traffic_density=self.mostly(
                [*schemas.DENSITIES, "CRITICAL"], [None, "", "critical"]
            ),
            incident_type=self.mostly(
                ["NONE"] * 4 + list(schemas.INCIDENTS), [None, "JAM "]
            ),
            **self.timing(),
        )

    def segment(self, segment_id: int) -> dict:
        length = self.mostly([0.07, 0.5, 1.0], [None, NAN, INF, 0.0, -1.0], 0.3)
        return {
            "segment_id": segment_id,
            "sensor_id": self.sender(),
            "length_km": length,
        }

    def with_repeats(self, rows: list[dict], key: str) -> list[dict]:
        """Add exact duplicates and rows with a duplicate or null key."""
        rekeyed_rows = [
            row | {key: self.mostly([self.choice(rows)[key]], [None])}
            for row in self.sample(rows, len(rows) // 8)
        ]
        return rows + rekeyed_rows + self.sample(rows, len(rows) // 8)

    def csv_files(self, rows: list[dict], columns: Sequence[str]) -> list[dict]:
        def format_row(row: dict) -> str:
            cells = [
                "" if row[column] in (None, INF, -INF) else row[column]
                for column in columns
            ]
            cells = ["NaN" if cell != cell else str(cell) for cell in cells]
            malformed = [
                cells[:4],
                [*cells, "extra"],
                [*cells[:3], '"3,5"', *cells[4:]],
                [],
                columns,
            ]
            return ",".join(
                self.mostly([cells, [f'"{cell}"' for cell in cells]], malformed)
            )

        def format_file(file_rows: list[dict]) -> str:
            header = self.choice([[",".join(columns)], ["", "renamed;header"], []])
            return self.choice(["\n", "\r\n"]).join(
                header + [format_row(row) for row in file_rows]
            )

        files = [format_file(rows[offset::4]) for offset in range(4)]
        return make_archive_rows(*files, files[0], "", ",".join(columns))


def _make_json_files(sensors: list[dict]) -> list[dict]:
    records = [
        {name: value for name, value in row.items() if value == value}
        for row in sensors
    ]
    schema_mismatch = records[1] | {
        "installation_date": 20230517,
        "latitude": "n/a",
        "extra": {"a": [1]},
    }
    return make_archive_rows(
        json.dumps([*records[:20], schema_mismatch, *records[20:]], indent=1),
        json.dumps(records[:3], indent=1)[:-40],
        "\n".join(map(json.dumps, records[3:6])),
        json.dumps(records[6:8]) + json.dumps(records[8:10]),
        "[]",
        "",
    )


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all warehouse tables deterministically from ``seed``."""
    rng = _RandomDataGenerator(seed)
    sensors = [
        sensor(_SENSOR_IDS[0], zone_id="ZN-01"),
        *map(rng.sensor, _SENSOR_IDS + _EDGE_CASE_SENSOR_IDS),
    ]
    updates = [
        rng.sensor(rng.sender()) | {"received_at": rng.moment()} for _ in range(150)
    ]
    updates += [
        rng.sensor("new") | {"received_at": datetime(2024, month, 18)}
        for month in (1, 3, 4)
    ]
    # Every fifth sensor reports only traffic events.
    weather = [rng.reading() for _ in range(700)]
    weather = [row for row in weather if row["sensor_id"] not in _SENSOR_IDS[4::5]]
    traffic = [rng.event() for _ in range(1200)]
    zones = [
        make_zone("ZN-01"),
        make_zone("ZN-01"),
        make_zone(
            "ZN-04/B",
            zone_name=" Quai d'Été",
            population=0,
            area_km2=NAN,
            district=None,
        ),
        make_zone("ZN-04/B", zone_name=None, population=0, area_km2=INF),
        make_zone("ZN-05", zone_name="", zone_type="PARK", district=None),
        make_zone("", zone_type="park"),
        make_zone("007", population=-1),
        make_zone("a=b%20", area_km2=0.0, population=None),
        make_zone("deserted"),
        make_zone(None),
    ]
    return {
        "sensors": rng.with_repeats(sensors, "sensor_id"),
        "sensor_updates": rng.with_repeats(updates, "sensor_id"),
        "city_zones": zones,
        "weather_readings": rng.with_repeats(weather, "reading_id"),
        "traffic_events": rng.with_repeats(traffic, "event_id"),
        "sensor_files": _make_json_files(sensors),
        "weather_files": rng.csv_files(weather[:150], schemas.WEATHER.names),
        "traffic_files": rng.csv_files(traffic[:150], schemas.TRAFFIC.names),
        "zone_files": rng.csv_files(zones, schemas.ZONES.names),
        "road_segments": [rng.segment(segment_id) for segment_id in range(40)],
    }
