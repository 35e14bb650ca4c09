"""Small synthetic test tables covering schema-valid edge cases that could break a job."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import TABLE_SCHEMAS

GUEST_USER_ID = 1
HOT_MOVIE_ID = 15
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately malformed titles and genre strings.
_EDGE_CASE_TITLES = [
    None,
    "",
    "Up",
    "1995",
    "1995)",
    "No Year Here",
    "Trailing Space (1990) ",
    "Signed (-123)",
    "Wide Digits (１９９５)",
    "Twin (1980)",
    "Twin (1980)",
    '"Quoted", With: Marks (2009)',
    "🎬 Été 🎬 (2010)",
    "Far Off (9999)",
    "Year Zero (0000)",
]
_GENRES = ["Drama", "War|Epic", "Epic|War", "Documentary"]
_GENRES += [None, "", "drama", "Drama ", "Drama|Drama", "|Noir|", "Comédie", "🎬"]
_INVALID_RATINGS = [
    (None, 10**9),
    (float("nan"), 10**9),
    (float("inf"), 10**9),
    (3.7, 10**9),
    (0.0, 10**9),
    (5.5, 10**9),
]
_INVALID_RATINGS += [(3.0, None), (3.0, 0), (3.0, -1), (3.0, 2**31), (3.0, HIGHEST_ID)]

# Deliberately corrupted lines.
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "user::movie::stars::time",
    " 7 :: 15 :: 4 :: 1000000000 ",
    "+7::015::+4.0::1000000000",
    "7::15::4.::1000000001::web",
    "7::15::.5::1000000002",
    "7:::15::4::1000000000",
    '"7"::"15"::"4"::"1000000000"',
    "7,15,4,1000000000",
    "7\t::15::4::1000000000",
    "9223372036854775808::15::4::1000000000",
    "7::15",
    "7::15::NaN::1000000000",
    "7::15::4e0::1000000000",
    "7::15::４::1000000000",
    "7::15::3,5::1000000000",
    "7::15::.::1000000000",
    "7::15::4::",
    "7::15::4::1000000000.0",
    "7::15::4::1000000000000",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "movie::title::genres",
    "m3::Bad Id (1990)::War",
    " 16 ::Padded (1991)::War",
    "17",
    "18::::",
    "19::A::B (1995)::War",
]


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_text_files(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write the raw rating and movie lines as text files, with the movie catalog in ``movies.dat``."""
    catalog = [
        (line_id, "movies.dat", line) for line_id, line in rows_by_table["movie_lines"]
    ]
    for _, file_name, line in sorted([*rows_by_table["rating_lines"], *catalog]):
        with open(output_dir / file_name, "a", encoding="utf-8") as file:
            print(line, file=file)
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table.

    The ratings are skewed: the guest user accounts for about a third, and duplicates of a single rating of the hot
    movie account for another third.
    """
    rng = random.Random(seed)
    user_ids = [LOWEST_ID, -25, HIGHEST_ID, 50, *range(2, 40)]
    catalog_ids = [
        LOWEST_ID + 3,
        -5,
        HIGHEST_ID,
        2**53 + 1,
        *range(HOT_MOVIE_ID, HOT_MOVIE_ID + 150),
    ]
    rated_ids = [*catalog_ids[:-5], 900, 901]
    titles = _EDGE_CASE_TITLES + [
        f"Film {i} ({rng.randint(1950, 2009)})" for i in range(len(catalog_ids))
    ]
    movies = [
        (movie_id, title, rng.choice(_GENRES))
        for movie_id, title in zip(catalog_ids, titles)
    ]

    def generate_rating(user_id: int, movie_id: int) -> tuple:
        rating = (
            min(max(round(6 + movie_id % 5 - user_id % 3 + rng.gauss(0, 2)), 1), 10) / 2
        )
        boundary_timestamps = [1, 2**31 - 1, 979646399, 979646400]
        ts = (
            rng.choice(boundary_timestamps)
            if rng.random() < 0.01
            else rng.randint(9 * 10**8, 12 * 10**8)
        )
        return user_id, movie_id, rating, ts

    def generate_rating_log(size: int, new_id_start: int) -> list[tuple]:
        rows = [
            generate_rating(rng.choice(user_ids), rng.choice(rated_ids))
            for _ in range(size)
        ]
        rows += [
            generate_rating(GUEST_USER_ID, rng.choice(rated_ids)) for _ in range(size)
        ]
        rows += [generate_rating(user_ids[-1], HOT_MOVIE_ID)] * size
        rows += [generate_rating(new_id_start + i, HOT_MOVIE_ID) for i in range(15)]
        rows += [generate_rating(GUEST_USER_ID, new_id_start + i) for i in range(15)]
        rows += [
            (user_id, movie_id, 0.5, ts)
            for user_id, movie_id, _, ts in rng.sample(rows, 10)
        ]
        rows += [
            (rng.choice([50, new_id_start - 1]), rng.choice(rated_ids), *values)
            for values in _INVALID_RATINGS
        ]
        rng.shuffle(rows)
        return rows

    ratings = generate_rating_log(500, 1000)
    valid_ratings = [
        row
        for row in ratings
        if row[2] in (2.0, 4.0) and row[3] and 1 < row[3] < 2**31 - 1
    ]
    redelivered = [
        (user_id, movie_id, rng.choice([1.0, rating]), ts + rng.choice([-1, 0, 1]))
        for user_id, movie_id, rating, ts in valid_ratings[:80]
    ]
    rating_lines = EDGE_CASE_RATING_LINES + [
        "::".join(map(str, row)) for row in generate_rating_log(200, 4000) + redelivered
    ]
    movie_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies[:120]
    ]
    movie_lines += [
        *EDGE_CASE_MOVIE_LINES,
        "900::New (2001)::War",
        "900::Corrected (2002)::Drama",
    ]

    request_times = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2005, 2008, 2090)
    ]
    request_users = [None, GUEST_USER_ID, 77, *user_ids[:5]]
    request_movies = [*catalog_ids, 900, 950]
    requests = [
        (
            i,
            rng.choice(request_users),
            rng.choice(request_movies),
            rng.choice(request_times),
        )
        for i in range(200)
    ]
    return {
        "ratings": ratings,
        "validation_ratings": generate_rating_log(80, 2000) + ratings[:20],
        "holdout_ratings": generate_rating_log(80, 2010) + ratings[10:30],
        "movies": movies,
        "rating_lines": [
            (3 * i, f"ratings-{i % 3}.dat", line) for i, line in enumerate(rating_lines)
        ],
        "movie_lines": [(7 * i, line) for i, line in enumerate(movie_lines)][::-1],
        "score_requests": requests + requests[:5] * 20,
    }
