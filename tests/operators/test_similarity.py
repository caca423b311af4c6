"""Tests for near-duplicate string matching and duplicate file detection."""

import random
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sievehouse.operators.duplicates import find_duplicate_lines, find_duplicate_files
from sievehouse.operators.near_duplicates import find_pairs_within_one_edit
from tests.builders import create_df, create_lines_df
from tests.comparison import assert_rows


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("alphabet", "longest"), [("aé😀", 5), ("abcdefghijklmnopqrstuvwxyz", 14)]
)
def test_pairs_within_one_edit_match_brute_force(spark, alphabet, longest):
    rng = random.Random(0)

    def apply_random_edit(text: str) -> str:
        index = rng.randint(0, len(text))
        return (
            text[:index]
            + rng.choice(["", rng.choice(alphabet)])
            + text[index + rng.randint(0, 1) :]
        )

    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(150)
    ]
    texts += [*map(apply_random_edit, texts), *[texts[0]] * 20, None]
    rows = [
        (row_id, rng.choice(["x", "x", "x", None]), text)
        for row_id, text in enumerate(texts)
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows[:-1], 2)
        if a[1] == b[1] and (distance := _edit_distance(a[2], b[2])) <= 1
    ]
    df = create_df(spark, rows, "number int, team string, name string")
    assert_rows(
        find_pairs_within_one_edit(
            df, "number", F.col("name"), ["team"], rows_per_tile=4
        ),
        expected,
    )


def test_duplicate_files_require_identical_line_frequencies(spark):
    files = {
        "unlisted": "aab",
        "second": "aab",
        "first": "aba",
        "third": "aba",
        "other": "abb",
        "longer": "aabaab",
    }
    listing_rows = [
        (path, datetime(2019, 10, day))
        for day, path in enumerate(["first", "second", "third"], start=1)
    ]
    listing_df = create_df(
        spark, listing_rows, "file_path string, landed_at timestamp_ntz"
    )
    expected = [
        ("second", "first", 3, False),
        ("third", "first", 3, True),
        ("unlisted", "first", 3, False),
    ]
    assert_rows(
        find_duplicate_files(create_lines_df(spark, files), listing_df), expected
    )


def test_duplicate_lines_report_first_source_file(spark):
    assert_rows(
        find_duplicate_lines(create_lines_df(spark, {"b": "xX", "a": "yxx"})),
        [("x", 3, 2, "a", 2)],
    )
