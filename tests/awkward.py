"""Synthetic test data for a small fleet, covering edge cases in every source table."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siloscope.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)
BUSY_SILO = 2**62 + 1
BOM = "\N{BYTE ORDER MARK}"
INVALID_READINGS = (None, math.nan, math.inf, -math.inf)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    pq.write_table(table(name, rows), data_dir / f"{name}.parquet")


def silo(silo_id: int = 1, seconds=None, **sensors) -> list[tuple]:
    """Build one silo's readings, 20 seconds apart by default; omitted sensors get normal values."""
    count = len(seconds or next(iter(sensors.values())))
    defaults = {"temperature": 22.0, "humidity": 40.0, "gas_value": 30.0, "motion": 0}
    columns = [sensors.get(name, [value] * count) for name, value in defaults.items()]
    timestamps = map(at, seconds or range(0, 20 * count, 20))
    entries = enumerate(zip(timestamps, *columns), start=1)
    return [(silo_id, entry_id, ts, *values, ts) for entry_id, (ts, *values) in entries]


def _generate_random_walk(
    dice: random.Random, count: int, mean: float, step_std: float, edge_values: tuple
) -> list:
    """Generate a mean-reverting random walk with flatlines, invalid runs and boundary values."""
    values, value = [], mean
    while len(values) < count:
        value += dice.gauss(0, step_std) + (mean - value) * 0.03
        draw = dice.random()
        if draw < 0.02:
            values += [
                dice.choice(INVALID_READINGS)
                for _ in range(dice.choice([1, 2, 5, 6, 9]))
            ]
        elif draw < 0.024:
            values += [round(value, 1)] * dice.choice([29, 30, 70])
        else:
            values.append(dice.choice(edge_values) if draw > 0.93 else round(value, 1))
    return values[:count]


def _generate_sensor_values(dice: random.Random, count: int) -> list[list]:
    return [
        _generate_random_walk(
            dice, count, 24, 0.5, (0.0, 19.99, 20.0, 40.0, 40.01, -3.25, 70.0)
        ),
        _generate_random_walk(
            dice,
            count,
            56,
            2,
            (45.0, 50.0, 50.01, 51.0, 60.0, 65.0, 64.99, -1.0, 118.0),
        ),
        _generate_random_walk(
            dice, count, 55, 8, (54.0, 55.0, 90.0, 91.0, 0.0, 1024.0)
        ),
        [dice.choice([0] * 9 + [1, 2, None]) for _ in range(count)],
    ]


def readings(dice: random.Random) -> list[tuple]:
    rows = []
    sampling_profiles = {
        BUSY_SILO: (1100, [0, 0, 0.000001, 1, 20, 60, 61, 780, 2400]),
        -7: (330, [1200, 1200, 1200, 9000]),
        3: (150, [0]),
        4: (135, [20] * 60 + [200_000]),
        **{10 + count: (count, [20, 30]) for count in (1, 2, 3, 8, 13, 72, 85)},
    }
    for silo_id, (count, intervals) in sampling_profiles.items():
        sensors = _generate_sensor_values(dice, count)
        elapsed = 0
        if silo_id == BUSY_SILO:
            sensors[1][300:480] = [None] * 180
        for entry_id, *values in zip(dice.sample(range(-5, 2**60), count), *sensors):
            elapsed += dice.choice(intervals)
            delay = dice.choice([0, 0, 1, 600, 601, 90_000])
            rows.append((silo_id, entry_id, at(elapsed), *values, at(elapsed + delay)))
    rows += silo(5, seconds=list(range(0, 150_000, 1200)), temperature=[22.3] * 125)
    rows += silo(6, humidity=[None] * 40, gas_value=[math.nan] * 40)
    rows += silo(7, humidity=[None, None, 70.0, *[None] * 8], temperature=[-1e-6] * 11)
    return rows + dice.sample(rows, 60)


def loop_samples(dice: random.Random) -> list[tuple]:
    rows = []
    boots = [(BUSY_SILO, 1, 900), (BUSY_SILO, 2, 200), (4, 1, 150), (5, 9, 1)]
    for silo_id, boot_id, count in boots:
        uptime = 0
        for temperature, humidity, gas, motion in zip(
            *_generate_sensor_values(dice, count)
        ):
            uptime += dice.choice([1, 100, 999, 1000, 1000, 1000, 5000, 20_000])
            gas = int(gas) if gas is not None and math.isfinite(gas) else 95
            humidity = None if silo_id == 4 else humidity
            sample = (
                uptime,
                at(uptime / 1000),
                temperature,
                humidity,
                gas,
                motion or 0,
            )
            rows.append((silo_id, boot_id, *sample))
    return rows + dice.sample(rows, 40)


# Synthetic parser inputs: valid numbers, plus deliberately malformed numbers and timestamps.
VALID_NUMBERS = [
    "22.5",
    "48",
    " 7 ",
    "0\r\n\r\n",
    "+1.5e1",
    "22.",
    ".5",
    "-1.9",
    "nan",
    "NaN ",
] * 6
INVALID_NUMBERS = [
    "",
    "ovf",
    "24,5",
    "77.0F",
    "inf",
    "1e9",
    "1.2.3",
    "1 2",
    "２５",
    "0x1F",
    ".",
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30{}10:00:00+00:00",
    "2025-03-01{}24:00:00+00:00",
    "2025-03-01",
]


def _random_timestamp_string(
    dice: random.Random, separator: str, tz_suffixes: list[str]
) -> str:
    if dice.random() < 0.08:
        return dice.choice(INVALID_TIMESTAMPS).format(separator)
    return f"{at(dice.randrange(40) * 1800):%Y-%m-%d{separator}%H:%M:%S}{dice.choice(tz_suffixes)}"


def feed_pulls(dice: random.Random) -> list[tuple]:
    bodies = []
    for _ in range(30):
        entries = [
            {
                "created_at": _random_timestamp_string(
                    dice, "T", ["Z", "Z", "+05:30", "-03:00", ""]
                ),
                "entry_id": dice.choice([*range(40), -1, 2**62, None, "7", 7.5, True]),
                **{
                    f"field{n}": dice.choice(
                        [*VALID_NUMBERS, *INVALID_NUMBERS, None, 21.5, False, [1]]
                    )
                    for n in dice.sample(range(1, 6), 4)
                },
            }
            for _ in range(dice.randrange(1, 40))
        ]
        response = {"channel": {"id": 1}, "feeds": entries}
        bodies.append(json.dumps(response, indent=dice.choice([None, 1])))
    valid_body = bodies[0]
    bodies += [
        None,
        "",
        "-1",
        "null",
        "[]",
        f"[{valid_body}]",
        "{}",
        "<html>",
        valid_body[:-1],
        valid_body[:200],
    ]
    bodies += [
        valid_body + " x",
        valid_body + valid_body,
        '{"feeds":null}',
        '{"feeds":[ ]}',
        '{"feeds":{}}',
    ]
    bodies += [
        '{"feeds":"x"}',
        '{"Feeds":[1]}',
        "{'feeds':[]}",
        '{"feeds":[5,null,"x",[1],{}]}',
    ]
    http_responses = [(200, body) for body in bodies] + [
        (None, valid_body),
        (500, valid_body),
    ]
    return [
        (pull_id, dice.choice([BUSY_SILO, 5, 6]), at(dice.randrange(4)), *http_response)
        for pull_id, http_response in enumerate(http_responses, start=-3)
    ]


def csv_snapshots(dice: random.Random) -> list[tuple]:
    headers = [
        "timestamp,temperature,humidity,gas_value,motion",
        'humidity,"temperature",motion,gas_value,timestamp',
        "timestamp,temperature,humidity",
        'timestamp,temperature,humidity,humidity,"a,b",note,note',
        "timestamp,Temperature, humidity,gas_value",
    ]
    cells = [*VALID_NUMBERS[:3] * 9, *VALID_NUMBERS[4:10] * 3, *INVALID_NUMBERS]
    cells += ['"3.5"', '"2,5"', '"a ""b"""', '""']
    contents = ["", BOM, "\n\r\n", headers[0], headers[0] + "\n"]
    for header in headers * 3:
        columns = header.replace('"a,b"', "a").split(",")
        lines = [
            ",".join(
                (
                    _random_timestamp_string(dice, " ", ["", "+00:00", "+01:00", "Z"])
                    if column == "timestamp"
                    else dice.choice(cells)
                )
                for column in columns
            )
            for _ in range(25)
        ]
        text = dice.choice(["\n", "\r\n"]).join(
            [header, *lines[:9], "", header, " ", *lines[9:]]
        )
        contents.append(
            dice.choice(["", BOM, "\n"]) + text + dice.choice(["", "\n", "\n2025-0"])
        )
    return [
        (snapshot_id, dice.choice([BUSY_SILO, 5]), at(dice.randrange(3)), content)
        for snapshot_id, content in enumerate(contents)
    ]


def upload_posts(dice: random.Random) -> list[tuple]:
    field_names = ["field1", "field2", "field3", "field4"] * 3
    field_names += ["subfield1", "FIELD2", "field5", " field1"]
    bodies = [None, "", "ping", "field1", "&field1=1=2", "&" * 5000 + "field2=5"] + [
        "".join(
            f"&{name}={dice.choice(VALID_NUMBERS + INVALID_NUMBERS)}"
            for name in dice.sample(field_names, 4)
        )
        for _ in range(200)
    ]
    rows = [
        (n, dice.choice([1, 1, 2, None]), at(n % 50), body)
        for n, body in enumerate(bodies)
    ]
    return rows + dice.sample(rows, 30)


def fan_controllers(dice: random.Random) -> list[tuple]:
    weights = [
        (1, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0),
        (-50, 1, 0, 0, 0, 0),
        (60, -1, 0, 0, 0, 0),
    ]
    weights += [(math.nan, 1, 0, 0, 0, 0), (-50, 1, 0, math.inf, 0, 0)]
    rows = [(n, n + 3, at(0), *row) for n, row in enumerate(weights)]
    gaussian_params = [
        (-28, 3),
        (0.5, 0.05),
        (0.05, 0.05),
        (0.01, 0.01),
        (2, 1),
        (0, 0.01),
    ]
    for controller_id in range(10, 40):
        sampled_weights = [dice.gauss(*params) for params in gaussian_params]
        silo_id = dice.choice([BUSY_SILO, -7, 11, 12, 95, 999])
        rows.append((controller_id, silo_id, at(dice.randrange(2)), *sampled_weights))
    return [*rows, (99, BUSY_SILO, at(9), math.nan, 0, 0, 0, 0, 0)]


def fan_policies(dice: random.Random) -> list[tuple]:
    return [
        ("flat", 50, 50),
        ("band", 50, 45),
        ("Band", 50, 45),
        ("éco's", 60, 51),
        ("swapped", 45, 55),
        ("draft", 53, None),
        ("broken", math.nan, 40),
    ]


def write_fleet(data_dir: Path) -> None:
    rng = random.Random(5)
    generators = [readings, loop_samples, feed_pulls, csv_snapshots, upload_posts]
    for generate_rows in [*generators, fan_controllers, fan_policies]:
        rows = generate_rows(rng)
        rng.shuffle(rows)
        write_table(data_dir, generate_rows.__name__, rows)
