"""Generate random tables with low-cardinality locations, times and ids so that ties and boundary cases are common."""

import random
from pathlib import Path

from tests.builders import (
    BASE_TIME,
    LonLat,
    make_edge_response_body,
    at,
    edge,
    entry,
    make_match,
    make_report,
    response,
    make_road,
    snapshot,
    make_trip,
    write_tables,
)

_SHAPES = ["S", "s", "10", "9", "É", ""]
_ROUTES = ["R", "r", "R ", "", None]
_NAMES = ["Main", "main", "Main ", "Öst", "𝒜", "ｚ", "", None]

# Boundaries of days, rush periods and the evening window, as hour offsets from 17:00.
_BOUNDARY_HOURS = [-34.5, -24, -24, -17, -10.5, -7, -1.5, 0, 0, 0, 1, 1, 1, 2, 2.5, 7]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write random data for all stored tables. Only the constraints of the data model are guaranteed to hold."""
    return _TransitDataGenerator(random.Random(seed)).write(folder)


class _TransitDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.ways = {
            way_id: [
                self.walk(rng.randint(1, 5)) for _ in range(rng.choice([0, 1, 1, 1, 2]))
            ]
            for way_id in range(9)
        }
        self.edges = [
            self.edge(shape_id, n)
            for shape_id in _SHAPES[:4]
            for n in range(7)
            if rng.random() < 0.8
        ]
        self.runs = [
            (run_id, rng.randint(1, 14), at(-run_id % 3), f"v{run_id}")
            for run_id in range(160)
        ]

    def write(self, folder: Path) -> str:
        rng = self.chance
        tracks = [self.track(*run) for run in self.runs]
        trips = [
            make_trip(
                self.maybe(rng.randint(1, 12)),
                self.maybe(rng.choice([*_SHAPES, "?"])),
                rng.choice(_ROUTES),
            )
            for _ in range(24)
        ]
        return write_tables(
            folder,
            roads=self.repeated(
                [
                    make_road(way_id, *lines, name=rng.choice(_NAMES))
                    for way_id, lines in self.ways.items()
                ]
            ),
            matched_ways=self.repeated(self.edges),
            match_responses=[self.response(shape_id) for shape_id in _SHAPES[2:]],
            shapes=self.repeated([self.shape_point() for _ in range(150)]),
            stops=self.repeated([self.stop() for _ in range(12)]) + self.kerb_stops(),
            trips=self.repeated(trips),
            trip_run_vehicle=self.runs[5:],
            bus_position=[row for track in tracks for row in track],
            bus_position_match=self.repeated(
                [row for track in tracks[:120] for row in self.matches(track)]
            ),
            feed_snapshots=self.repeated(
                [self.snapshot(5 * n, feed_id) for n in range(6) for feed_id in "ab"]
            ),
        )

    def maybe(self, value: object) -> object:
        return None if self.chance.random() < 0.08 else value

    def repeated(self, rows: list) -> list:
        return rows + self.chance.choices(rows, k=len(rows) // 5)

    def place(self) -> LonLat:
        return round(-77.037 + 0.0004 * self.chance.randint(0, 5), 6), round(
            38.9 + 0.0004 * self.chance.randint(0, 5), 6
        )

    def near(self, point: LonLat) -> LonLat:
        return tuple(
            round(coord + self.chance.choice([0, 0, 0, 0, 0, 0, 99, -99, 100]) / 1e6, 6)
            for coord in point
        )

    def walk(self, count: int) -> list[LonLat]:
        return [self.place() for _ in range(count)]

    def deviation(self) -> float | None:
        return self.maybe(self.chance.choice([-2.25, -2, 0, 0.25, 1, 7, 7.25]))

    def edge(self, shape_id: str, seq_num: int) -> dict:
        way_id = self.chance.randint(0, 9)
        vertices = [
            point for line in self.ways.get(way_id, []) for point in line
        ] or self.walk(2)
        points = map(
            self.near, self.chance.choices(vertices, k=self.chance.randint(1, 3))
        )
        length = self.maybe(self.chance.choice([0, 0.125, 0.25]))
        return edge(
            shape_id,
            seq_num,
            self.maybe(way_id),
            *points,
            length=length,
            names=self.chance.choice(_NAMES),
        )

    def response(self, shape_id: str) -> dict:
        ranges = [
            (
                self.chance.randint(0, 9),
                self.maybe(n - 1),
                n + self.chance.randint(-2, 2),
            )
            for n in range(9)
        ]
        return response(
            shape_id,
            make_edge_response_body(self.walk(7), *ranges)
            | {"matched_points": [{"lon": 1, "type": "matched"}, {}]},
        )

    def shape_point(self) -> tuple:
        lon, lat = self.near(self.place())
        return tuple(
            map(
                self.maybe,
                (
                    self.chance.choice(_SHAPES[1:] + ["unused"]),
                    lat,
                    lon,
                    self.chance.randint(-2, 15),
                ),
            )
        )

    def stop(self) -> dict:
        values = (self.chance.choice(_SHAPES), *self.place())
        return dict(zip(("stop_id", "stop_lon", "stop_lat"), map(self.maybe, values)))

    def kerb_stops(self) -> list[dict]:
        """Generate a stop on each side of the midpoint of some edges, so that runs pass multiple stops."""
        lines = [row["the_geom"] for row in self.edges if len(row["the_geom"]) > 1]
        return [
            {"stop_id": f"kerb {n}{offset:+}"}
            | {
                f"stop_{axis}": round(
                    (line[0][axis] + line[1][axis]) / 2 + offset / 1e6, 6
                )
                for axis in ("lon", "lat")
            }
            for n, line in enumerate(lines)
            for offset in (-10, 10)
        ]

    def track(
        self, run_id: int, trip_id: int, start_time: object, vehicle_id: str
    ) -> list[dict]:
        boundary = 3600 * self.chance.choice(_BOUNDARY_HOURS)
        offsets = self.chance.sample(
            [-121, -60, -30, -1, -0.5, 0, 0.5, 1, 30, 59.5, 60, 120],
            self.chance.randint(1, 12),
        )
        run_fields = {
            "scheduled_trip_id": trip_id,
            "trip_start_time": start_time,
            "vehicle_id": vehicle_id,
        }
        points = [
            (0, 0) if self.maybe(True) is None else self.near(self.place())
            for _ in offsets
        ]
        return [
            make_report(
                run_id,
                boundary + offset,
                *map(self.maybe, point),
                self.deviation(),
                **run_fields,
            )
            | {
                "route_short_name": self.chance.choice(_ROUTES),
                "trip_headsign": self.chance.choice(_NAMES),
            }
            for offset, point in zip(offsets, points)
        ]

    def matches(self, track: list[dict]) -> list[dict]:
        shape_id = self.chance.choice(["S", "S", "S", "s", "10", "?"])
        route_id = self.chance.choice("Rr")
        way_by_edge = {
            row["edge_seq_num"]: row["way_id"]
            for row in self.edges
            if row["shape_id"] == shape_id
        }
        rows = []
        for row in filter(self.maybe, track):
            first_edge, second_edge = self.chance.sample(range(6), 2)
            first_edge = None if self.chance.random() < 0.25 else first_edge
            for interp, seq_num in enumerate(
                [first_edge, second_edge][: self.chance.randint(1, 2)]
            ):
                seconds = (row["datetime"] - BASE_TIME).total_seconds()
                metrics = {
                    name: self.maybe(self.chance.choice([0, 0.25, 3]))
                    for name in ("length", "speed", "dist_meters")
                }
                rows.append(
                    make_match(
                        row["run_id"],
                        seconds,
                        seq_num,
                        way_by_edge.get(seq_num),
                        row["deviation"],
                        interp=interp,
                        **metrics,
                    )
                    | {
                        "route_id": route_id,
                        "shape_id": None if seq_num is None else shape_id,
                    }
                )
        return rows

    def snapshot(self, seconds: int, feed_id: str) -> dict:
        time_offsets = [-3601, -3600, -241, -120, 0, 300, 3600, 3601]
        entries = [
            entry(
                self.chance.randint(1, 9),
                self.chance.choice(time_offsets),
                self.maybe(self.place()[0]),
                self.deviation(),
            )
            | {
                "VehicleID": self.maybe(self.chance.choice(["v3", "v6"])),
                "RouteID": self.chance.choice(_ROUTES),
            }
            for _ in range(self.chance.choice([0, 30, 30]))
        ]
        row = snapshot(seconds, *entries, feed_id=feed_id)
        return row | {"body": self.maybe(row["body"])}
