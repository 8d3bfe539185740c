"""Synthetic input tables for the tests. All trips, zones and vendors are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.sources.schemas import INPUT_SCHEMAS

LOOKUPS = {
    "zone_lookup": [
        (1, "North", "Harbour"),
        (2, "North", "Market"),
        (3, "South", "Airfield"),
        (4, "South", "Park"),
    ],
    "payment_codes": [(1, "Card", "Electronic"), (2, "Cash", "Cash")],
    "vendor_codes": [(1, "Ace Meters", "Street hail"), (2, "Best Cabs", "Dispatch")],
    "trip_files": [
        ("jan", date(2024, 1, 1), date(2024, 2, 1)),
        ("feb", date(2024, 2, 1), date(2024, 3, 1)),
    ],
}


def make_trip(
    pickup: str | datetime = "2024-01-10 12:00",
    minutes: float = 10,
    **overrides: object,
) -> dict:
    """Build a trip record that is valid by default, with optional column overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": "jan",
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "surcharge_amount": 1.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 13.0,
    } | overrides


def make_message(
    message_id: int,
    trip_ref: int,
    revision: int,
    received_at: str = "2024-01-10 12:30",
    **overrides,
) -> dict:
    header = {"message_id": message_id, "trip_ref": trip_ref, "revision": revision}
    return (
        header
        | {"received_at": datetime.fromisoformat(received_at)}
        | make_trip(**overrides)
    )


def write_rows(
    path: Path, table_name: str, rows: Iterable[dict | tuple], row_group_size: int = 500
) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), path, row_group_size=row_group_size
    )


def write_inputs(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a folder. Omitted lookups default to ``LOOKUPS``; other omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(
            folder / f"{name}.parquet" / "part-0.parquet",
            name,
            (LOOKUPS | tables).get(name, []),
        )
    return str(folder)


def append_input_file(folder: str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table to simulate newly arrived data."""
    table_dir = Path(folder, f"{table_name}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table_name, rows
    )


# Values at and around each validation boundary, half-cent rounding cases, and deliberately corrupt values.
EDGE_CASE_VALUES = {
    "vendorid": [None, 0, 9, 2**40],
    "tpep_pickup_datetime": [None, datetime(1900, 1, 1), datetime(2088, 1, 1)],
    "tpep_dropoff_datetime": [None, datetime(1970, 1, 1), datetime(9999, 12, 31)],
    "passenger_count": [None, nan, inf, 0.0, 0.999, 1.5, 5.999, 6.0, 6.001, -1e30],
    "trip_distance": [
        None,
        nan,
        inf,
        -0.0,
        0.0,
        0.004,
        0.005,
        0.994,
        0.995,
        2.995,
        5.0,
        9.995,
        199.999,
        200.0,
    ],
    "store_and_fwd_flag": [None, "", " Y", "n"],
    "pulocationid": [None, 0, -3, 999],
    "dolocationid": [None, 0, -3, 999],
    "payment_type": [None, 0, 77],
    "fare_amount": [
        None,
        nan,
        -inf,
        0.0,
        1e-9,
        0.004,
        0.005,
        1.005,
        2.675,
        499.995,
        500.0,
        -499.999,
        -500.0,
    ],
    "surcharge_amount": [None, nan, inf, -0.0, 0.125, -0.125, 999999.995, 1e6, -1e300],
    "tip_amount": [
        None,
        nan,
        inf,
        -inf,
        -0.0,
        -0.004,
        -1.005,
        -30.0,
        99999999.994,
        99999999.995,
        -1e8,
    ],
    "tolls_amount": [None, nan, -inf, 6.945, 1e6],
    "total_amount": [
        None,
        nan,
        inf,
        0.0,
        -5.0,
        0.004,
        0.005,
        8.345,
        99999999.994,
        99999999.995,
        1e300,
    ],
}

EDGE_CASE_DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-07",
    "2024-01-31",
    "2024-02-29",
    "2024-03-10",
    "2024-03-31",
]

EDGE_CASE_FILE_NAMES = ["jan", "Jan", "2024=02 100%.parquet", "007", "it's [März]"]

EDGE_CASE_ZONES = [
    (1, "North", "Harbour"),
    (2, "North", "Harbour"),
    (3, "south ", 'The "Old", Mill'),
    (4, "N/A", "N/A "),
    (5, None, ""),
    (6, "Île", "two\nlines\r\nor three"),
    (7, "#South", " back\\slash "),
    (0, "North", "\U0001f695" * 121),
    (-3, "b" * 81, "￥ Na"),
    (2**40, "Île", "Harbour"),
]


def awkward_tables(seed: int = 1) -> dict[str, list]:
    """Generate tables with nulls, duplicates, ties, unusual names and boundary values.

    Only a few zones and dates are used, so that the edge cases share join and grouping keys.
    """
    rng = random.Random(seed)
    trips = [_generate_edge_case_trip(rng) for _ in range(2500)]
    trips += [
        row | {"source_file": rng.choice(EDGE_CASE_FILE_NAMES)}
        for row in rng.choices(trips[:200], k=300)
    ]
    refunded = [row for row in rng.choices(trips[:300], k=200) if row["fare_amount"]]
    trips += [row | {"fare_amount": -row["fare_amount"]} for row in refunded]
    trips += [make_trip(source_file="nothing clean", fare_amount=0.0)] + [
        make_trip("2024-03-10 02:30")
    ] * 1000
    rng.shuffle(trips)
    reissues = [
        row for row in trips if row["source_file"] == "007" and rng.random() < 0.9
    ]
    reissues += [
        _generate_edge_case_trip(rng) | {"source_file": rng.choice(["007", "new"])}
        for _ in range(100)
    ]
    reissues += [
        make_trip(source_file="Jan", trip_distance=nan),
        make_trip("2024-02-14 09:00", source_file="007"),
    ]
    return {
        "raw_trips": trips,
        "trip_reissues": reissues,
        "trip_feed": _generate_edge_case_feed(rng),
        "zone_lookup": EDGE_CASE_ZONES,
        "zone_revisions": [
            _generate_edge_case_revision(rng, index) for index in range(80)
        ],
        "payment_codes": [
            (1, "Card", "Electronic"),
            (2, "Cash", "Cash"),
            (3, "Cash", "Other"),
            (4, "cash ", "Electronic"),
            (5, "", "x" * 41),
        ],
        "vendor_codes": [
            (1, "Ace, Ltd.", "Street hail"),
            (2, "Ölcab", "Dispatch"),
            (3, "Ölcab", ""),
            (4, "Idle", "-"),
        ],
    }


def _generate_edge_case_trip(rng: random.Random) -> dict:
    start = datetime.fromisoformat(rng.choice(EDGE_CASE_DATES)) + timedelta(
        hours=rng.choice([0, 1, 2, 3, 12, 23, 24]),
        minutes=rng.choice([0, 15, 30, 45, rng.randrange(60)]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    typical_minutes = rng.choice([15, round(rng.lognormvariate(2.5, 0.6) * 200) / 200])
    minutes = (
        typical_minutes
        if rng.random() < 0.9
        else rng.choice([-1, 1, 1 - 1e-7, 1.005, 300, 300 + 1e-7])
    )
    fare = rng.choice([10.0, 10.0, 10.0, 10.0, 20.0, round(rng.uniform(3, 80), 3)])
    row = make_trip(
        start,
        minutes,
        source_file=rng.choice(EDGE_CASE_FILE_NAMES),
        vendorid=rng.choice([2, 3] if start.month == 2 else [1, 2, 3]),
        pulocationid=rng.choice(EDGE_CASE_ZONES)[0],
        dolocationid=rng.choice(EDGE_CASE_ZONES)[0],
        payment_type=rng.randint(1, 5),
        trip_distance=round(rng.expovariate(0.3), 3),
        fare_amount=fare,
        tip_amount=rng.choice(
            [0.0, 1.0, 1.5, 2.0, 2.5, 3.0, round(rng.uniform(0, 9), 3)]
        ),
        total_amount=fare + 3,
    )
    return row | {
        column: rng.choice(values)
        for column, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.05
    }


def _generate_edge_case_feed(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-1, 0, 1.25, 3, 24, 27)
        for micros in (0, 1)
    ]
    feed = []
    for trip_ref in range(-5, 400):
        base_trip = _generate_edge_case_trip(rng)
        for _ in range(rng.randint(1, 5)):
            payload = rng.choice(
                [
                    base_trip,
                    base_trip | {"tip_amount": 4.0},
                    base_trip | {"fare_amount": 0.0},
                ]
            )
            received_at = (
                base_trip["tpep_pickup_datetime"] or datetime(2024, 2, 2)
            ) + rng.choice(delays)
            header = make_message(
                len(feed),
                trip_ref,
                rng.choice([1, 1, 2, 2, 3, 2**31 - 1]),
                str(received_at),
            )
            feed.append(
                header
                | payload
                | {"remark": rng.choice([None, "", "tip added\n" * 50])}
            )
    feed += rng.choices(feed, k=300)
    rng.shuffle(feed)
    return feed


def _generate_edge_case_revision(rng: random.Random, index: int) -> tuple:
    timestamps = [
        None,
        *map(datetime.fromisoformat, EDGE_CASE_DATES),
        datetime(2024, 3, 10, 2, 30),
    ]
    _, borough, zone = rng.choice(EDGE_CASE_ZONES)
    return (
        (index * 37) % 80,
        rng.choice([None, 0, 1, 1, 2, 3, 4, 50, 51]),
        rng.choice(timestamps),
        borough,
        zone,
    )
