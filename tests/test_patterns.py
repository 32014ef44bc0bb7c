"""Test frequent itemsets, pairs, sequences and Markov projections against brute-force results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest

from packlens import plans
from packlens.operators.affinity import count_pack_pairs
from packlens.operators.patterns import (
    mine_frequent_itemsets,
    mine_repeat_itemsets,
    min_support_count,
)
from packlens.operators.sequences import mine_frequent_sequences
from packlens.session import create_local_dataframe
from tests.support import assert_same_rows, query_to_pandas


def mine_itemsets(spark, baskets, **options):
    df = create_local_dataframe(
        spark, [(basket,) for basket in baskets], "items array<bigint>"
    )
    return {
        tuple(row["items"]): row.freq
        for row in mine_frequent_itemsets(df, **options).collect()
    }


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    return [sorted(rng.sample(range(-2, 12), rng.randint(1, 8))) for _ in range(300)]


def test_frequent_itemsets_match_brute_force(spark, baskets):
    counts = Counter(
        subset
        for basket in baskets
        for n in range(1, 9)
        for subset in combinations(basket, n)
    )
    expected = {subset: count for subset, count in counts.items() if count >= 6}
    assert (
        mine_itemsets(spark, baskets, min_support=0.02, num_partitions=10) == expected
    )


def test_min_support_threshold_is_inclusive(spark):
    assert mine_itemsets(spark, [[1]] * 7 + [[2]] * 6 + [[3]] * 687) == {
        (1,): 7,
        (3,): 687,
    }


@pytest.mark.parametrize("support", [0, -0.1, 1.5])
def test_rejects_out_of_range_min_support(support):
    with pytest.raises(ValueError):
        min_support_count(100, support)


def test_large_repeat_counts_are_not_fully_expanded(spark):
    counts = [
        ("KL", "shop", 14, 10**9),
        ("KL", "a", 14, 2),
        ("KL", "b", 9, 1),
        ("KL", "c", 8, 5),
    ]
    df = create_local_dataframe(
        spark,
        counts,
        "circle string, msisdn string, denomination bigint, purchases bigint",
    )
    assert sorted(mine_repeat_itemsets(df, 0.5).collect()) == [
        (["14_1"], 2, 4),
        (["14_1", "14_2"], 2, 4),
        (["14_2"], 2, 4),
    ]


def test_tiled_pair_counts_match_brute_force(spark, baskets):
    weighted_baskets = [(basket, 2) for basket in baskets]
    baskets_df = create_local_dataframe(
        spark, weighted_baskets, "items array<int>, holders int"
    )
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = count_pack_pairs(baskets_df, [], tile=3).collect()
    assert_same_rows(actual, [(*pair, 2 * count) for pair, count in expected.items()])


def test_same_day_purchases_do_not_form_a_sequence(spark):
    purchases = [(1, 14), (1, 25), (2, 14), (5, 14)]
    purchases_df = create_local_dataframe(
        spark,
        [("KL", "a", date(2014, 11, day), pack) for day, pack in purchases],
        "circle string, msisdn string, event_date date, denomination bigint",
    )
    actual = mine_frequent_sequences(purchases_df, 3).select("items", "freq").collect()
    sequences = [[14], [14, 14], [14, 14, 14], [25], [25, 14], [25, 14, 14]]
    assert sorted(actual) == [(items, 1) for items in sequences]


def test_sequences_match_brute_force_with_high_volume_buyer(sliced_spark):
    rng, days = random.Random(3), range(1, 31)
    histories = [
        {(rng.choice(days), rng.randrange(5)) for _ in range(5)} for _ in range(99)
    ]
    histories.append(set(product(days, range(60))))

    def has_sequence(history, items):
        last_day = 0
        for item in items:
            last_day = min(
                (d for d, pack in history if pack == item and d > last_day), default=99
            )
        return last_day < 99

    candidates = [
        items for length in (1, 2, 3, 4) for items in product(range(6), repeat=length)
    ]
    counts = [
        (list(items), sum(has_sequence(h, items) for h in histories))
        for items in candidates
    ]
    purchases_df = create_local_dataframe(
        sliced_spark,
        [
            ("KL", str(n), date(2014, 11, d), pack)
            for n, h in enumerate(histories)
            for d, pack in h
        ],
        "circle string, msisdn string, event_date date, denomination bigint",
    )
    actual = (
        mine_frequent_sequences(purchases_df, 4, min_support=0.03)
        .select("items", "freq")
        .collect()
    )
    assert sorted(actual) == sorted(row for row in counts if row[1] >= 3)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_projection_matches_dense_transition_matrix_powers(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for circle, transitions in query_to_pandas(input_dir, "FROM combo_moves").groupby(
        "circle"
    ):
        states = sorted({*transitions.from_combo, *transitions.to_combo})
        counts = transitions.pivot(
            index="from_combo", columns="to_combo", values="subscribers"
        )
        counts = counts.reindex(index=states, columns=states).fillna(0).to_numpy()
        initial_counts = counts.sum(axis=0)
        counts[counts.sum(axis=1) == 0] = initial_counts
        matrix = counts / counts.sum(axis=1, keepdims=True)
        projected = [
            initial_counts @ np.linalg.matrix_power(matrix, months)
            for months in (3, 12)
        ]
        expected += [
            (circle, *row) for row in zip(states, map(int, initial_counts), *projected)
        ]
    assert_same_rows(plans.combo_share_projection(spark, input_dir).collect(), expected)
