"""Test data builders. All data is synthetic, including the deliberately malformed text."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delayline import schemas
from tests import wire

MIDNIGHT = int(datetime(2024, 3, 4, tzinfo=UTC).timestamp())

ROUTE_IDS = ["1", "01", "1e1", "7a", "7A", "7A ", "É", "～", "\U0001f68c"]
TRIP_IDS = [f"t{number}" for number in range(14)]
STOP_IDS = [f"s{number}" for number in range(12)]

# Towns on the prime meridian, on the antimeridian, and around the North Pole.
TOWN_COORDINATES = [(51.48, -0.002), (-16.8, 179.998), (89.9985, 30.0)]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-03-04 00:00:00 UTC."""
    return datetime.fromtimestamp(MIDNIGHT + seconds, UTC)


def create_dataframe(spark: SparkSession, ddl: str | StructType, rows) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a dataset table. Omitted line numbers and record IDs default to the row number."""
    schema = to_arrow_schema(schemas.TABLES[name])
    id_cols = [
        key
        for key in ("line_no", "msg_id", "poll_id", "blob_id")
        if key in schema.names
    ]
    records = [
        {**dict.fromkeys(id_cols, row_number), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in schemas.TABLES}


class _EdgeCaseGenerator(random.Random):
    """Generates low-cardinality data in which ties and boundary values are common.

    IDs are skewed towards the first value in each list.
    """

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def some(self, ids: list[str]) -> str | None:
        return self.maybe(ids[0] if self.random() < 0.3 else self.choice(ids))

    def epoch(self) -> int:
        """Return an epoch near midnight, the service day start, a peak hour or the DST change."""
        day, hour = self.choice(
            [(0, 3), (1, 0), (1, 8), (5, 0), (6, 5), (6, 17), (8, 7)]
        )
        jitter = self.randint(-14, 14) * 30 + self.choice([0, 0, 0, 1, 29])
        return (
            MIDNIGHT
            + day * 86400
            + hour * 3600
            + jitter
            + self.choice([0, 0, 0, 0, 1020])
        )

    def delay(self) -> int | None:
        extreme = self.choice([86400, -(2**31), 2**31 - 1])
        typical = self.choice([-90, 0, 0, 30, 60, 61, 300, 301, 600, 900])
        return self.maybe(extreme if self.random() < 0.01 else typical)

    def place(self) -> tuple[float | None, float | None]:
        if self.random() < 0.1:
            return self.choice(
                [(0.0, 0.0), (None, 3.0), (91.0, 0.0), (math.nan, 1.0), (0.0, 5.0)]
            )
        latitude, longitude = (
            TOWN_COORDINATES[0]
            if self.random() < 0.6
            else self.choice(TOWN_COORDINATES)
        )
        longitude_step = 60.0 if latitude > 89 else 0.002
        longitude += longitude_step * self.choice([0, 0, 0, 1, 2, 3])
        return (
            latitude - 0.001 * self.choice([0, 0, 0, 1, 4]),
            (longitude + 180) % 360 - 180,
        )

    def sent(self, rows: list[dict]) -> list[dict]:
        """Simulate delivery with out-of-order IDs, late arrivals, resends and exact duplicates."""
        rows = rows + self.sample(rows, len(rows) // 10)
        ids = self.sample(range(-len(rows), len(rows)), len(rows))
        latencies = [0, 0, 0.5, 30, 30.001, 90, 700, 86400]
        rows = [
            {
                **row,
                "msg_id": msg_id,
                "received_at": timestamp_at(
                    row["poll_epoch"] - MIDNIGHT + self.choice(latencies)
                ),
            }
            for row, msg_id in zip(rows, ids)
        ]
        return rows + self.sample(rows, len(rows) // 10)

    def lines(self, rows: list[dict]) -> list[dict]:
        line_numbers = self.sample(range(3 * len(rows)), len(rows))
        return [{**row, "line_no": line_no} for row, line_no in zip(rows, line_numbers)]

    def event(self, event_type: str) -> dict:
        return {
            "event_type": event_type,
            "route_id": self.some([*ROUTE_IDS, "", "7a "]),
            "trip_id": self.some([*TRIP_IDS, " T1", ""]),
            "poll_epoch": self.epoch(),
        }

    def prediction(self) -> dict:
        fields = {
            "stop_id": self.some([*STOP_IDS, "S1"]),
            "delay_seconds": self.delay(),
        }
        return {**self.event("trip_update"), **fields}

    def position(self) -> dict:
        latitude, longitude = self.place()
        speed = self.maybe(
            self.choice([-1.0, -0.0, 0.0, 0.5, 7.25, 7.5, 50.0, 255.0, math.nan])
        )
        fields = {
            "latitude": latitude,
            "longitude": longitude,
            "bearing": 90.0,
            "speed": speed,
        }
        return {**self.event("vehicle_position"), **fields}

    def trip_updates(self) -> list[dict]:
        return self.sent([self.prediction() for _ in range(2500)])

    def vehicle_positions(self) -> list[dict]:
        base_row = {
            **self.position(),
            "trip_id": "waits",
            "latitude": 1.0,
            "longitude": 1.0,
        }
        midnight_epochs = [MIDNIGHT + offset for offset in (-90, 0, 30, 121, 211, 240)]
        stationary_rows = [
            {**base_row, "poll_epoch": epoch} for epoch in midnight_epochs
        ]
        return self.sent([self.position() for _ in range(900)] + stationary_rows)

    def damaged(self, fields: dict) -> str | None:
        fields = {name: value for name, value in fields.items() if value == value}
        if self.random() < 0.2:
            fields[self.choice(list(fields))] = self.choice(
                ["5", 5.5, 2**31, 7, True, None, ""]
            )
        if self.random() < 0.05:
            del fields[self.choice(list(fields))]
        text = json.dumps({**fields, "source": {"route_id": "relay"}})
        malformed = [
            None,
            "",
            "ping",
            "{}",
            "null",
            "7",
            text[:-1],
            text[:25],
            f"[{text}]",
            text * 2,
        ]
        return self.choice(malformed) if self.random() < 0.1 else text

    def event_messages(self) -> list[dict]:
        def make_message() -> dict:
            fields = self.prediction() if self.random() < 0.7 else self.position()
            epoch = fields.pop("poll_epoch")
            fields["timestamp"] = epoch * self.choice([1] * 30 + [1000, -1])
            return {"payload": self.damaged(fields), "poll_epoch": epoch}

        return self.sent([make_message() for _ in range(600)])

    def delay_messages(self) -> list[dict]:
        def make_message() -> dict:
            epoch = self.epoch() // 300 * 300 + self.choice([0, 0, 86400])
            start = datetime.fromtimestamp(epoch, UTC)
            timestamp_variants = [
                f"{start:%Y-%m-%d %H:%M:%S}Z",
                f"{start:%Y-%m-%dT%H:%M:%S}.000Z",
                f"{start:%Y-%m-%dT%H:%M:%S}",
                start.astimezone(timezone(timedelta(hours=9))).isoformat(),
                start.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(),
                self.choice(
                    ["2024-02-31 08:00:00Z", "2024", "2024-03-12", "08:00:00", "now"]
                ),
            ]
            fields = {
                "window_start": self.choice(timestamp_variants),
                "route_id": self.some([*ROUTE_IDS, "unlisted"]),
                "avg_delay_seconds": self.maybe(self.choice([-7.5, 0, 60, 61.25, 1e3])),
            }
            return {"payload": self.damaged(fields), "poll_epoch": epoch}

        return self.sent([make_message() for _ in range(900)])

    def entities(self) -> list[dict]:
        def make_trip() -> dict | None:
            ids = {
                "route_id": self.some([*ROUTE_IDS, ""]),
                "trip_id": self.some([*TRIP_IDS, ""]),
            }
            return self.maybe(ids)

        def make_stop_time_update() -> dict:
            stop_events = {
                name: self.maybe({"delay": self.delay()}, 0.2)
                for name in wire.STOP_EVENTS
            }
            return {"stop_id": self.some([*STOP_IDS, ""]), **stop_events}

        def make_entity() -> dict:
            updates = [make_stop_time_update() for _ in range(self.randint(0, 3))]
            readings = [0.0, -0.0, 48.1, -3.3, math.nan]
            position = {
                name: self.maybe(self.choice(readings))
                for name in schemas.POSITION.names
            }
            return {
                "trip_update": self.maybe(
                    {"trip": make_trip(), "stop_time_update": updates}, 0.3
                ),
                "vehicle": self.maybe(
                    {"trip": make_trip(), "position": self.maybe(position)}, 0.3
                ),
            }

        return [make_entity() for _ in range(self.randint(0, 4))]

    def poll(self) -> dict:
        return {
            "feed_id": self.choice("aab"),
            "feed_type": self.choice(
                ["trip_updates"] * 4 + ["vehicle_positions"] * 2 + ["alerts"]
            ),
            "poll_epoch": self.epoch(),
        }

    def feed_polls(self) -> list[dict]:
        entity_lists = [self.entities() for _ in range(20)]
        entity_lists += [entity_lists[1]] * 10 + [
            [None, {"trip_update": {"stop_time_update": [None]}}]
        ]
        entity_lists.append([{"trip_update": {"trip": {"route_id": "1"}}}])
        return [
            {
                **self.poll(),
                "feed_epoch": self.maybe(MIDNIGHT, 0.5),
                "entity": self.maybe(self.choice(entity_lists), 0.35),
            }
            for _ in range(400)
        ]

    def feed_blobs(self) -> list[dict]:
        def make_body() -> bytes | None:
            encoded = wire.encode_feed(self.entities())
            offset = self.randrange(len(encoded))
            corrupted = (
                encoded[:offset] + bytes([self.randrange(256)]) + encoded[offset + 1 :]
            )
            return self.choice(
                [encoded] * 4
                + [None, b"", b"<html>", encoded[:offset], corrupted, corrupted]
            )

        return [{**self.poll(), "body": make_body()} for _ in range(300)]

    def route_delay_history(self) -> list[dict]:
        rows = []
        for days_back in self.sample(range(100), 92):
            day = date(2024, 3, 6) - timedelta(days_back)
            for route in [*ROUTE_IDS, None, "unlisted"]:
                for _ in range(self.choice([0, 1, 1, 1, 1, 2, 2])):
                    mean = self.choice(
                        [-8.0, 30.5, 60.0, 60.0, 61.0, 75.25, 90.0] * 9 + [900.0]
                    )
                    rows.append(
                        {
                            "event_date": day,
                            "route_id": route,
                            "route_short_name": self.maybe(
                                self.choice("AÉ"), days_back / 70
                            ),
                            "route_long_name": self.maybe("Quay", days_back / 70),
                            "avg_delay_seconds": self.maybe(
                                12.5 if route == "01" else mean
                            ),
                            "written_at": timestamp_at(self.randint(0, 1)),
                        }
                    )
        return rows

    def routes(self) -> list[dict]:
        names = [
            "1",
            " padded ",
            'Mill, via "Quay"',
            "back\\slash",
            "two\nlines",
            "#",
            "広場",
            " ",
        ]
        return self.lines(
            [
                {
                    "route_id": route,
                    "agency_id": self.maybe(self.choice("xxxy")),
                    "route_short_name": self.maybe(self.choice(names), 0.2),
                    "route_long_name": self.maybe(self.choice(names), 0.2),
                    "route_type": self.maybe(self.choice("03"), 0.2),
                }
                for route in [*ROUTE_IDS, *ROUTE_IDS[:4], "1", None]
            ]
        )

    def stops(self) -> list[dict]:
        return self.lines(
            [
                {
                    "stop_id": stop,
                    "stop_name": self.maybe(f"Stop {self.randrange(99)}"),
                    **dict(zip(("stop_lat", "stop_lon"), self.place())),
                    "location_type": self.choice([None, 0, 0, 0, 1]),
                    "parent_station": self.maybe("station", 0.85),
                }
                for stop in [*STOP_IDS[:-1], *STOP_IDS[:4], None]
            ]
        )

    def trips(self) -> list[dict]:
        return self.lines(
            [
                {
                    "trip_id": trip,
                    "route_id": self.some([*ROUTE_IDS[:2], "unlisted"]),
                    "service_id": self.some(
                        ["all", "all", "all", "split", "open", "unlisted"]
                    ),
                    "direction_id": self.choice([0, 0, 1, None]),
                    "block_id": self.some(["b1", "b2"]),
                }
                for trip in [*TRIP_IDS[:-1], *TRIP_IDS[:4], None]
            ]
        )

    def stop_times(self) -> list[dict]:
        def make_time_string(hour: int, sequence: int) -> str | None:
            invalid = self.choice(
                ["8.15", "08:75:00", " 8:00:00", "8:00:00\n", "100:00:00"]
            )
            valid = f"{hour}:{5 * sequence + self.choice([0, 0, 1, 7]):02}:{self.choice('01')}0"
            return self.maybe(invalid if self.random() < 0.06 else valid, 0.12)

        rows = []
        for trip in [*TRIP_IDS, TRIP_IDS[0], None]:
            hour = self.choice([6, 7, 7, 7, 25])
            rows += [
                {
                    "trip_id": trip,
                    "arrival_time": make_time_string(hour, sequence),
                    "departure_time": make_time_string(hour, sequence),
                    "stop_id": self.maybe(self.choice(STOP_IDS)),
                    "stop_sequence": self.maybe(sequence - self.choice([2, 2, 2, 3])),
                }
                for sequence in range(self.randint(1, 10))
            ]
        return self.lines(
            rows + [{"trip_id": "s0", "stop_id": "t0", "stop_sequence": 1}]
        )

    def calendars(self) -> list[dict]:
        def make_service(
            service_id: str | None,
            weekday_mask: str,
            start_day: int | None,
            end_day: int,
        ) -> dict:
            flags = {
                day: {"1": 1, "0": 0}.get(flag)
                for day, flag in zip(schemas.WEEKDAYS, weekday_mask)
            }
            date_range = {
                "start_date": start_day and date(2024, 3, start_day),
                "end_date": date(2024, 3, end_day),
            }
            return {"service_id": service_id, **flags, **date_range}

        return self.lines(
            [
                make_service("all", "1111111", 1, 31),
                make_service("split", "11?1100", 4, 6),
                make_service("split", "1111001", 5, 12),
                make_service("open", "1111111", None, 31),
                make_service("open", "1111111", 9, 8),
                make_service(None, "1111111", 1, 31),
            ]
        )
