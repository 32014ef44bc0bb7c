"""Batched greedy max coverage selects the same packs as the sequential algorithm."""

import random
from collections import Counter

import pytest

from packlens.operators.coverage import greedy_max_coverage
from packlens.session import create_local_dataframe


def reference_greedy_coverage(baskets):
    selected = []
    while gains := Counter(pack for items in baskets for pack in items):
        selected.append(min(gains, key=lambda pack: (-gains[pack], pack)))
        baskets = [items for items in baskets if selected[-1] not in items]
    return selected


@pytest.mark.parametrize("leaders", [3, 16])
def test_selection_is_independent_of_candidates_per_pass(spark, leaders):
    rng, packs = random.Random(5), range(1, 25)
    weights = [1 / (1 + pack % 7) for pack in packs]
    baskets_by_circle = {
        circle: [
            {*rng.choices(packs, weights, k=rng.randrange(4))} for _ in range(count)
        ]
        for circle, count in (("KL", 150), ("MP", 12))
    }
    counts = Counter(
        (circle, *sorted(items))
        for circle, baskets in baskets_by_circle.items()
        for items in baskets
    )
    rows = [(circle, items, members) for (circle, *items), members in counts.items()]
    baskets_df = create_local_dataframe(
        spark, rows, "circle string, items array<bigint>, members bigint"
    )
    expected = {
        circle: reference_greedy_coverage(baskets)
        for circle, baskets in baskets_by_circle.items()
    }
    assert greedy_max_coverage(baskets_df, leaders) == expected
