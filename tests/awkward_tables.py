"""Small synthetic test tables that cover the edge cases allowed in the source data.

The data is skewed, with over a third of the rows on one sensor. The collector's clock occasionally jumps backward,
timestamps tie and cross zero, numbers hit boundary values, and some lines and bytes are deliberately corrupted.
"""

import random
import uuid
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from sluiceway.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

SENSOR_IDS = (
    ["s1"] * 9
    + ["s2"] * 3
    + ["S1", "s1 ", "", " ", "\ufeffs3", "水尺", "🌊" * 50, "🌊" * 51, "～"]
)
LEVELS = [*range(0, 32, 2), 10, 11, 11, 21, -5, -9999, 2**31 - 1, -(2**31)]
ARRIVAL_GAPS_US = [
    0,
    0,
    0,
    0,
    1,
    400,
    999,
    250_000,
    500_000,
    1_000_000,
    1_000_000,
    2_500_000,
]
RARE_ARRIVAL_GAPS_US = [
    4_999_999,
    5_000_000,
    5_000_001,
    5_001_000,
    12_000_000,
    -7_000_000,
]
CLOCK_SKEWS = [0, 0, 0, 0, -1, -2, -3, -4, -5, -6, -8, -13, -40, 1]

MALFORMED_READINGS = [
    "",
    "id,ts,vc",
    "s1,1",
    "s1,,2",
    "s1,1,",
    "s1, 1,2",
    "s1,1.0,2",
    "s1,1,2147483648",
    "s1,１,2",
]
MALFORMED_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "2147483648",
    "--1",
    "+",
    "٣",
    "7\u2028",
]
EDGE_CASE_NUMBERS = ["-0", "+007", "-3", "-4", "-2147483648"]
WORDS = ["the"] * 6 + [
    "The",
    "",
    "",
    "a\tb",
    "é",
    "e\u0301",
    "🌊",
    "x\u00a0y",
    "\ufeff",
    "\u3000",
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xe6\xb0",
    b"\xed\xa0\x80",
    b"\xc0\x80",
    b"\xf0\x9f\x8c",
]


def write_tables(data_dir, rows_by_table):
    """Add two Parquet files to every table's directory, empty if no rows are given, and return ``data_dir``."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[type_name])
                for column, type_name in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(2):
            table = pa.Table.from_pylist(rows[part::2], schema)
            pq.write_table(
                table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
            )
    return str(data_dir)


def make_edge_case_tables(seed=7, size=600):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_rows(count, make_fields, gaps_per_row=1):
        """Generate rows with the collector's sequence number and arrival time, in shuffled order."""
        rows, seq, arrival_us = [], -1_000, -60_000_000
        for _ in range(count):
            seq += rng.choice([1, 1, 7, 10**12])
            for _ in range(gaps_per_row):
                arrival_us += rng.choice(
                    RARE_ARRIVAL_GAPS_US if rng.random() < 0.05 else ARRIVAL_GAPS_US
                )
            event_time = arrival_us // 1_000_000 + rng.choice(CLOCK_SKEWS)
            rows.append(
                (
                    seq,
                    *make_fields(event_time),
                    EPOCH + timedelta(microseconds=arrival_us),
                )
            )
        return rng.sample(rows, len(rows))

    def make_reading(event_time):
        gateway = rng.choice([1, 6, 8, 8, 8, 9])
        return (
            maybe_null(rng.choice(SENSOR_IDS)),
            maybe_null(event_time),
            maybe_null(rng.choice(LEVELS)),
            gateway,
        )

    def make_reading_line(event_time):
        if rng.random() < 0.08:
            return rng.choice(MALFORMED_READINGS)
        template = rng.choice(
            ["{},{},{}"] * 5 + ["{},{:+},{:03}", "{},{},{},", "{},{},{},more,fields"]
        )
        return template.format(rng.choice(SENSOR_IDS), event_time, rng.choice(LEVELS))

    def make_number_line(number):
        return (
            rng.choice(MALFORMED_NUMBERS + EDGE_CASE_NUMBERS)
            if rng.random() < 0.15
            else str(number)
        )

    def make_number_fields(event_time):
        force_odd = event_time % 60 < 20
        return [make_number_line((event_time + 50) | force_odd)]

    def make_text_fields(_):
        return [
            rng.choice(["", "\ufeff"])
            + " ".join(rng.choices(WORDS, k=rng.randrange(7)))
        ]

    sensor_lines = make_rows(size, lambda event_time: [make_reading_line(event_time)])
    # Threshold updates tie on arrival time with readings and with each other.
    update_times = [row[-1] for row in rng.choices(sensor_lines, k=20)] * 2
    thresholds = [
        (seq, make_number_line(rng.randrange(30)), time)
        for seq, time in enumerate(update_times)
    ]

    records = []
    for offset in range(size // 2):
        value = (
            rng.choice([b""] * 30 + INVALID_UTF8_BYTES)
            + make_reading_line(offset).encode()
        )
        txn_id = rng.choice([None, offset // 4])
        created_at = EPOCH + timedelta(microseconds=rng.randrange(-(10**9), 10**9))
        shard = offset % 2 + rng.choice([0, 0, 2])
        records.append(
            (offset // 2 * 2**19, shard, None, maybe_null(value), txn_id, created_at)
        )
    open_txn_ids = {size // 14, size // 9}
    txn_markers = [
        (txn, rng.choice(["commit"] * 4 + ["abort"]), EPOCH)
        for txn in range(size)
        if txn not in open_txn_ids
    ]

    def make_site_id():
        return maybe_null(rng.choice([1, 1, 1, 1, 2, 3, rng.randrange(4, 40)]))

    def make_score_row():
        weight = rng.choice([1, 2, 6, 0, -3, 10**9, 2**31 - 1])
        return (
            maybe_null(rng.choice(["a", "a", "A", "a ", ""])),
            maybe_null(rng.randrange(101)),
            maybe_null(weight),
        )

    return {
        "readings": make_rows(size, make_reading),
        "sensor_lines": sensor_lines,
        "gate_moves": make_rows(
            size // 4, lambda event_time: make_reading(event_time)[:2], gaps_per_row=4
        ),
        "threshold_lines": thresholds,
        "number_lines": make_rows(size // 2, make_number_fields)
        + [(2**62, "2147483647", EPOCH)],
        "text_lines": make_rows(size // 4, make_text_fields)
        + [(2**62, "   ", EPOCH), (2**62 + 1, "", EPOCH)],
        "topic_records": rng.sample(records, len(records)) + records[::9],
        "topic_markers": txn_markers + txn_markers[::5],
        "site_names": [
            (make_site_id(), maybe_null(rng.choice(["x", "y", ""])))
            for _ in range(size // 10)
        ],
        "site_pumps": [
            (make_site_id(), maybe_null(rng.choice("pq")), maybe_null(rng.randrange(3)))
            for _ in range(size // 8)
        ],
        "scores": [make_score_row() for _ in range(size // 4)]
        + [("even", 5, 2), ("even", 9, -2), ("blank", None, 3)],
    }
