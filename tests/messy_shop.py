"""A small shop dataset of edge cases. All data, including the corrupt lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buycast.operators.profiles import AGE_BANDS

HOT_USER = 2**40 + 7
USERS = [*range(-3, 120), 2**63 - 1, -(2**63)]
HISTORY_START = datetime(2016, 2, 1)
TIMESTAMP_TYPE = pa.timestamp("us")

# CSV lines for the header user_id,sku_id,time,type,cate,note, with their expected validation status.
LINES_WITH_VERDICTS = [
    ("1,2,2016-03-13 02:30:00,4,8,x", "complete"),
    ("1,2,2016-03-13 02:30:00,4,8,x", "complete"),
    ('"1.0","-2","2016-02-29 23:59:59","004","8.0","a, ""b"""', "complete"),
    (
        "9223372036854775807,-9223372036854775808,2000-01-01 00:00:00,2147483647,8,",
        "complete",
    ),
    ('7,2,2016-03-01 00:00:00,1,8,"' + 'long, ""note""; ' * 1500 + '"', "complete"),
    ("7.0,2,2016-03-01 00:00:00,1,4,搜索页", "complete"),
    (",,,,,", "incomplete"),
    ('3,"",,1,8,', "incomplete"),
    ("", "blank"),
    ("user_id,sku_id,time,type,cate,note", "repeated_header"),
    (" ", "bad_shape"),
    ("1,2,2016-03-01 00:00:00,1,8", "bad_shape"),
    ("1,2,2016-03-01 00:00:00,1,8,x,", "bad_shape"),
    ('1,2,2016-03-01 00:00:00,1,8,"open', "bad_shape"),
    ('1,2,2016-03-01 00:00:00,1,8,"closed"early', "bad_shape"),
    ('1,2,2016-03-01 00:00:00,1,8,in"side', "bad_shape"),
    ("9223372036854775808,2,2016-03-01 00:00:00,1,8,", "bad_number"),
    ("1,2,2016-03-01 00:00:00,2147483648,8,", "bad_number"),
    ("1.5,2,never,1,8,", "bad_number"),
    ("1.00,2,2016-03-01 00:00:00,1,8,", "bad_number"),
    ("+1,2,2016-03-01 00:00:00,1,8,", "bad_number"),
    ("-,2,2016-03-01 00:00:00,1,8,", "bad_number"),
    ("1,２,2016-03-01 00:00:00,1,8,", "bad_number"),
    ("1,2,2016-03-01 00:00:00,1,8 ,", "bad_number"),
    ("1,2,2016-02-30 00:00:00,1,8,", "bad_time"),
    ("1,2,2016-03-01 24:00:00,1,8,", "bad_time"),
    ("1,2,2016-03-01 23:59:60,1,8,", "bad_time"),
    ("1,2,0000-03-01 00:00:00,1,8,", "bad_time"),
    ("1,2,2016-3-1 00:00:00,1,8,", "bad_time"),
    ("1,2,2016-03-01T00:00:00,1,8,", "bad_time"),
    ("1,2,2016-03-01 00:00:00.5,1,8,", "bad_time"),
]

ACTION_FILES = {
    "judged.csv": [
        "user_id,sku_id,time,type,cate,note",
        *(line for line, _ in LINES_WITH_VERDICTS),
    ],
    "other order+.csv": [
        '"cate",slot,type,time,sku_id,user_id',
        "8,0,4,2016-04-01 10:00:00,5,6",
    ],
    "header_only.csv": ["user_id,sku_id,time,type,cate"],
    "wrong_case.csv": [
        "User_id,sku_id,time,type,cate",
        "1,2,2016-03-01 00:00:00,1,8",
        "",
    ],
    "named_twice.csv": [
        "user_id,sku_id,time,type,cate,type",
        "1,2,2016-03-01 00:00:00,1,8,1",
    ],
    "headless.csv": [
        None,
        "user_id,sku_id,time,type,cate",
        "1,2,2016-03-01 00:00:00,1,8",
    ],
}

PROFILE_FILES = {
    "a.csv": [
        b"user_id,age,sex,user_lv_cd",
        "1,26-35岁,0,5".encode("gbk"),
        "2,16-25岁,1,1".encode("gbk"),
        b'2.0,"",,',
        '3," 未填, ""x""",9.0,-1'.encode("gbk"),
        b"4,-1,2,2",
        b"900,-1,2,2",
        b"4,\xff\xff,0,1",
        b"4,26-35\xcb,0,1",
        b",-1,0,1",
        "5,-1,保密,1".encode("gbk"),
        b"5,-1,0,1,1",
    ],
    "b.csv": [b"user_lv_cd,note,sex,age,user_id", "3,,1,56岁以上,1".encode("gbk")],
    "c.csv": [b"user_id,age,sex", b"6,-1,0"],
}


def write_messy_shop(folder: Path) -> None:
    rng = random.Random(7)
    id_cols = {"user_id": pa.int64(), "sku_id": pa.int64()}
    code_cols = {"action_type": pa.int32(), "cate": pa.int32()}
    line_cols = {"file_name": pa.string(), "line_no": pa.int64()}
    profile_cols = {"age": pa.string(), "sex": pa.int32(), "user_lv_cd": pa.int32()}
    event_cols = {
        "event_id": pa.int64(),
        "ts": TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "event_type": pa.string(),
    }
    tables = {
        "user_actions": (
            _actions(rng),
            {
                **id_cols,
                "action_time": TIMESTAMP_TYPE,
                **code_cols,
                "received_at": TIMESTAMP_TYPE,
            },
        ),
        "user_profiles": (_profiles(rng), {"user_id": pa.int64(), **profile_cols}),
        "action_csv_lines": (
            _number_lines(ACTION_FILES),
            {**line_cols, "line_text": pa.string()},
        ),
        "profile_csv_lines": (
            _number_lines(PROFILE_FILES),
            {**line_cols, "line_bytes": pa.binary()},
        ),
        "events": (_generate_events(rng), event_cols),
    }
    for name, (rows, columns) in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _random_timestamp(rng: random.Random, day: datetime) -> datetime:
    """Return a random timestamp for ``day``, often on or one microsecond before a window boundary."""
    boundary = timedelta(hours=rng.choice([0, 0, 8, 16, 20]))
    dst_gap_offset = timedelta(hours=2, minutes=30)
    random_offset = timedelta(seconds=rng.randrange(86400))
    before_boundary = boundary - timedelta(microseconds=1)
    return day + rng.choice(
        [boundary, before_boundary, dst_gap_offset, random_offset, random_offset]
    )


def _actions(rng: random.Random) -> list[tuple]:
    rows = []
    user_weights = [1 / rank for rank in range(3, len(USERS) + 3)]
    delays = [
        timedelta(hours=hours)
        for hours in (0, 0, 0, 0, 1, 24, 25, 48, 49, 240, -1, -9000)
    ]
    for _ in range(4000):
        user_id = (
            HOT_USER if rng.random() < 1 / 3 else rng.choices(USERS, user_weights)[0]
        )
        day_offset = rng.choice([rng.randrange(-3, 82), rng.randrange(60, 77)])
        action_time = _random_timestamp(rng, HISTORY_START + timedelta(days=day_offset))
        received_at = action_time + rng.choice(delays)
        if rng.random() < 0.003:
            action_time = rng.choice([datetime(2000, 1, 2), datetime(2030, 1, 1)])
        action_type = rng.choice([1, 1, 2, 3, 4, 4, 5, 6, 6, 0, 99])
        values = (
            user_id,
            rng.randrange(6),
            action_time,
            action_type,
            rng.choice([8, 8, 8, 4, 11]),
        )
        row = tuple(_maybe_null(rng, value) for value in values)
        rows.append((*row, received_at))
        if rng.random() < 0.1:
            rows.append((*row, received_at + rng.choice(delays[:9])))
    before_cutoff = datetime(2016, 4, 10, 23)
    null_sku_row = (500, None, before_cutoff, None, 8, before_cutoff)
    late_arriving_row = (501, 1, before_cutoff, 4, 8, datetime(2016, 4, 11))
    non_candidate_buyer_row = (
        502,
        1,
        datetime(2016, 4, 12),
        4,
        8,
        datetime(2016, 4, 12),
    )
    dst_gap_row = (503, 1, datetime(2016, 3, 13, 2, 30), 4, 8, datetime(2016, 3, 13, 3))
    return [
        *rows,
        null_sku_row,
        late_arriving_row,
        non_candidate_buyer_row,
        dst_gap_row,
    ]


def _profiles(rng: random.Random) -> list[tuple]:
    ages = [*AGE_BANDS, None, "3", " 26-35岁", "２６-３５岁", ""]
    random_profiles = [
        (
            user_id,
            rng.choice(ages),
            rng.choice([0, 1, 2, 9, None]),
            rng.choice([*range(7), None]),
        )
        for user_id in [*USERS[10:], HOT_USER, 999]
    ]
    return [
        (1, "26-35岁", 0, 5),
        (2, None, None, None),
        (4, "-1", 2, None),
        *random_profiles,
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    event_types = [
        "view",
        "click",
        "signup",
        "error",
        "purchase",
        "Purchase",
        "view ",
        None,
    ]
    days = [datetime(2024, 1, 21) + timedelta(days=offset) for offset in range(-33, 8)]
    return [
        (
            rng.randrange(100),
            _maybe_null(rng, _random_timestamp(rng, rng.choice(days))),
            _maybe_null(rng, rng.choice(USERS)),
            rng.choice(event_types),
        )
        for _ in range(900)
    ]


def _number_lines(files: dict[str, list]) -> list[tuple]:
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
