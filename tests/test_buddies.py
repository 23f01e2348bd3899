"""Test co-arrival pair detection against a brute-force reference, and the grouping of pairs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shiftsignal.operators import buddies
from shiftsignal.operators.groups import find_connected_components
from shiftsignal.sources.scratch import materialize
from tests.builders import make_date_range, make_df, make_punch, table, values

DAYS = make_date_range("2025-01-06", "2025-01-31")


def find_pairs_brute_force(punches, min_days):
    dates_by_pair = defaultdict(set)
    for left, right in combinations(sorted(punches, key=lambda row: row["emp_id"]), 2):
        keys_match = all(
            left[key] == right[key] for key in ("client_id", "event_date", "door_id")
        )
        within_tolerance = abs(left["event_time"] - right["event_time"]) <= 10
        if keys_match and within_tolerance and left["emp_id"] != right["emp_id"]:
            dates_by_pair[left["client_id"], left["emp_id"], right["emp_id"]].add(
                left["event_date"]
            )
    return sorted(
        (*pair, len(days), min(days), max(days))
        for pair, days in dates_by_pair.items()
        if len(days) >= min_days
    )


def compute_first_arrivals(spark, punches):
    return materialize(buddies.get_first_arrivals(table(spark, "attendance", punches)))


@pytest.mark.parametrize("crowd_size", [2, 8, 1000])
def test_pairs_match_brute_force_for_any_crowd_size(spark, crowd_size):
    rng = random.Random(11)
    punches = []
    for day_index, event_date in enumerate(DAYS):
        for emp_index in range(24):
            event_time = 0 if day_index < 3 else rng.randrange(150)
            for door_id in rng.sample(["main", "side"], rng.choice([1, 1, 2])):
                punches.append(
                    make_punch(f"e{emp_index}", event_date, event_time, door_id=door_id)
                )
    expected = find_pairs_brute_force(punches, min_days=5)
    pairs_df = buddies.buddy_pairs(
        compute_first_arrivals(spark, punches * 2), min_days=5, crowd_size=crowd_size
    )
    assert 10 < len(expected) < 200
    assert values(pairs_df) == expected


def test_clock_reset_creates_no_pairs_but_counts_toward_existing_pairs(
    spark, monkeypatch
):
    reset_punches = [make_punch(f"e{i}", "2021-01-01", 0) for i in range(3000)]
    pair_punches = [
        make_punch(f"e{i}", event_date, 30_000 + 10 * i)
        for event_date in DAYS[:19]
        for i in (1, 2)
    ]
    arrivals_df = compute_first_arrivals(spark, reset_punches + pair_punches)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(buddies, "materialize", materialize_spy)
    pairs_df = buddies.buddy_pairs(arrivals_df)
    assert values(pairs_df, "emp_a", "emp_b", "together_days") == [("e1", "e2", 20)]
    assert [df.count() for df in materialized_dfs] == [19]


def test_connected_components_span_long_chains_within_client(spark):
    emp_ids = [f"e{i:03}" for i in range(80)]
    pairs = [("chain", emp_a, emp_b) for emp_a, emp_b in zip(emp_ids, emp_ids[1:])]
    pairs += [("star", emp_id, "hub") for emp_id in emp_ids[5:]] + [
        ("star", "e000", "e001")
    ]
    components_df = find_connected_components(
        make_df(spark, "client_id string, emp_a string, emp_b string", pairs)
    )

    expected = [
        ("chain", emp_id, "e000", 80, 1 if emp_id in ("e000", "e079") else 2)
        for emp_id in emp_ids
    ]
    expected += [("star", emp_id, "e000", 2, 1) for emp_id in emp_ids[:2]]
    expected += [("star", emp_id, "e005", 76, 1) for emp_id in emp_ids[5:]]
    assert values(components_df) == [*expected, ("star", "hub", "e005", 76, 75)]


def test_empty_input_returns_no_components(spark):
    pairs_df = make_df(spark, "client_id string, emp_a string, emp_b string", [])
    assert find_connected_components(pairs_df).count() == 0
