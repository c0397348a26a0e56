"""A small ratings dataset full of data quality issues. All data, including malformed lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

GUEST, BLOCKBUSTER, BIG_ID = 7, 7, 2**62 + 1

MOVIES = [
    (1, "Paper Boats (1994)", "Comedy|Romance"),
    (2, '"Quoted Night, The', "Romance|Comedy"),
    (3, "Twin", "Drama"),
    (3, "Twin", "Drama"),
    (4, "Twin", "DocuDrama"),
    (4, None, "Melodrama|Thriller"),
    (5, "\U0001f3ac Reel", ""),
    (5, "Ａ Reel", None),
    (6, "  padded\t", " Drama | Drama|"),
    (BLOCKBUSTER, "Everyone Saw It", "Drama"),
    (8, "Composed", "Comédie"),
    (9, "Decomposed", "Comédie"),
    (10, None, "drama"),
    (-3, "Negative", "Thriller"),
    (BIG_ID, "Large", "Thriller|Drama"),
    (40, "Only Rated Later", "Western"),
    (99, "Never Rated", "Musical"),
    (None, "No Id", "Drama"),
]

_MOVIE_IDS = [*range(1, 16), -3, BIG_ID, BIG_ID + 1]
_USER_IDS = [*range(1, 41), -1, BIG_ID, BIG_ID + 1]
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 3.75, 10.0]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1_700_000_000_000,
    253_402_300_799,
    253_402_300_800,
    1_706_745_599,
]


def _ratings(seed: int, count: int, newcomers: bool) -> list[tuple]:
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.06):
        return rng.choice(replacements) if rng.random() < probability else value

    unknown_ids = [None, 40, 41, 500] if newcomers else [None]
    rows = []
    for _ in range(count):
        user_id = maybe_replace(rng.choice(_USER_IDS), [GUEST], 1 / 3)
        movie_id = maybe_replace(rng.choice(_MOVIE_IDS), [BLOCKBUSTER], 1 / 3)
        rating = min(1 + movie_id % 4 + user_id % 3 + rng.randrange(5), 10) / 2
        ts = 1_700_000_000 + 86_400 * rng.randrange(90)
        row = (
            maybe_replace(user_id, unknown_ids),
            maybe_replace(movie_id, unknown_ids),
            maybe_replace(rating, _EDGE_CASE_RATINGS, 0.1),
            maybe_replace(ts, _EDGE_CASE_TIMESTAMPS, 0.1),
        )
        rows += [row] * maybe_replace(1, [2, 3])
    return rows


def _generate_feed() -> list[tuple]:
    start = datetime(2025, 1, 1, tzinfo=UTC)
    events = [
        (
            event_id,
            *row,
            start + timedelta(hours=event_id, microseconds=-(event_id % 2)),
        )
        for event_id, row in enumerate(_ratings(4, 120, newcomers=True))
    ]
    return events + events[::7]


RATING_LINES = [
    "1::2::3.5::946684800",
    " 1 :: 02 ::  4  :: 17 ",
    "-5::3::-1::-1",
    "1::2::3::",
    "1::2::3::NA",
    "1::2::3:::4",
    "1::2::3::4:",
    "1::2::3::4 ",
    "1::2::3::\t4",
    "1::2::3::1234567890123456789",
    "123456789012345678::2::0::0",
    "",
    "   ",
    "1::2::3",
    "1::2::3::4::",
    "1::2::3::::",
    "1::2::3::\u0085::5",
    "1,2,3,4",
    "user::movie::rating::time",
    "::2::3::4",
    '"1"::2::3::4',
    "+1::2::3::4",
    "\t1::2::3::4",
    "1234567890123456789::2::3::4",
    "1:::2::3::4",
    "1::2.0::3::4",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e1::4",
    "1::2::٣::4",
    "1::2::3 ::4",
    "9" * 5000,
]

MOVIE_LINES = [
    '1::"Quoted" Night, The (1990)::Drama',
    "2::A: B (1991)::X::Y",
    "3::Short",
    "3::Short",
    "x::Bad::Drama",
    " 4.00 ::  Padded  :: Comedy|Romance ",
    "4.5::Fraction::Drama",
    "5::Colon:::Thriller",
    "6",
    "7::Everyone Saw It::Drama",
    "1234567890123456789::Too Large::Drama",
    "::No Id::",
    "",
]

_WELL_FORMED_LINES = [
    "::".join(map(str, row)) for row in _ratings(5, 400, newcomers=True)
]
_FILE_NAMES = ["2023.dat", "late 50% + more.dat", "007"]

TABLES = {
    "movies": MOVIES,
    "ratings": _ratings(1, 400, newcomers=False),
    "tuning_ratings": _ratings(2, 120, newcomers=True),
    "holdout_ratings": _ratings(3, 120, newcomers=True),
    "rating_feed": _generate_feed(),
    "rating_lines": [
        (_FILE_NAMES[i % 3], line)
        for i, line in enumerate(RATING_LINES + _WELL_FORMED_LINES)
    ],
    "movie_lines": [(line,) for line in MOVIE_LINES],
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def write_table(table: str, rows: list[tuple], path: Path) -> None:
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
        for i, (name, sql_type) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    for table, rows in tables.items():
        write_table(table, rows, output_dir / f"{table}.parquet")
    return str(output_dir)


def write_lines(lines: list[str], path: Path) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)
