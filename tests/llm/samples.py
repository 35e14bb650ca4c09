"""Synthetic texts and reference implementations for the corpus operator tests."""

import math
import random
import re
from collections import Counter

import duckdb

INTERNAL_COLUMN_NAMES = """record bucket draw digest node root score rate copies kept leaks spans n n_words shard slot label
    offset _value _words _windows dotted.name""".split()


def prose(seed, length):
    """Generate a list of random words. Lists from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(length)
    ]


def text(seed, length):
    return " ".join(prose(seed, length))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "12 + 34 = 46 €"),
    (5, text(5, 80)),
    (5, text(5, 80)),
    (6, text(6, 70)),
    (6, text(7, 70)),
    (7, text(5, 80)),
    (None, text(5, 80)),
    (None, text(8, 60)),
    (None, None),
    (-(2**63), "Straße İstanbul 𝒳\x00y no break 日本語"),
    (2**63 - 1, text(9, 150_000)),
    (8, "x" * 300_000),
    (9, "spam " * 5_000),
]


def split_words(content):
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def shingle_weights(content):
    words = split_words((content or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def count_ids(rows):
    return Counter(row[0] for row in rows)


def run_sql_on_documents(sql, documents):
    """Run a DuckDB query against an Arrow table of documents."""
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(sql).to_arrow_table()
