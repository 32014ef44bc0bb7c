"""Greedy maximum coverage: repeatedly select the pack that covers the most uncovered buyers.

Each pass over the baskets can select several packs. It takes the top few packs as candidates and
counts members by the subset of candidates they bought. That small table gives each candidate's
exact marginal gain after any of the others has been selected. Marginal gains never increase, so
candidates are selected for as long as they beat the best non-candidate's gain at the start of the
pass.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from packlens.functions.measures import lookup_by_circle
from packlens.operators.ranking import top_n_per_group

# Candidate packs per pass. With n candidates, a pass collects at most 2**n counts per circle.
LEADERS_PER_PASS = 16


def greedy_max_coverage(
    baskets: DataFrame, num_candidates: int = LEADERS_PER_PASS
) -> dict[str, list[int]]:
    """Return each circle's packs in selection order, stopping when no pack covers a new member.

    ``baskets`` is a materialised table of ``circle``, basket ``items`` and the number of
    ``members`` with that basket. Ties in marginal gain go to the cheaper pack.
    """
    selected: dict[str, list[int]] = {}
    while True:
        uncovered = baskets.filter(
            ~F.arrays_overlap("items", _circle_packs_array(selected))
        )
        if not (top_gains := _top_marginal_gains(uncovered, num_candidates + 1)):
            return selected
        candidates = {
            circle: [row.pack for row in rows[:num_candidates]]
            for circle, rows in top_gains.items()
        }
        candidate_subset = F.array_intersect(
            _circle_packs_array(candidates), "items"
        ).alias("held")
        counts = (
            uncovered.groupBy("circle", candidate_subset)
            .agg(F.sum("members").alias("members"))
            .collect()
        )
        for circle, rows in top_gains.items():
            circle_counts = [row for row in counts if row.circle == circle]
            threshold = max(
                ((row.gain, -row.pack) for row in rows[num_candidates:]),
                default=(0, np.inf),
            )
            selected.setdefault(circle, []).extend(
                _select_guaranteed_packs(candidates[circle], circle_counts, threshold)
            )


def _circle_packs_array(packs_by_circle: Mapping[str, Sequence[int]]) -> Column:
    arrays = {
        circle: F.expr(f"array({', '.join(map(str, packs))})")
        for circle, packs in packs_by_circle.items()
    }
    return F.coalesce(lookup_by_circle(arrays), F.array()).cast("array<bigint>")


def _top_marginal_gains(uncovered: DataFrame, n: int) -> dict[str, list[Row]]:
    """Return the top ``n`` packs per circle by marginal ``gain`` in covered members."""
    grouped = uncovered.withColumn("pack", F.explode("items")).groupBy("circle", "pack")
    gains = grouped.agg(F.sum("members").alias("gain"))
    top_rows = top_n_per_group(
        gains, ["circle"], [F.desc("gain"), "pack"], n, "rank"
    ).collect()
    rows_by_circle = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: row.rank):
        rows_by_circle[row.circle].append(row)
    return rows_by_circle


def _select_guaranteed_packs(
    candidates: Sequence[int], counts: Sequence[Row], threshold: tuple
) -> list[int]:
    """Greedily select candidates until the best ``(gain, -price)`` falls below ``threshold``."""
    packs, selected = sorted(candidates), []
    has_pack = np.array([[pack in row.held for pack in packs] for row in counts])
    uncovered_counts = np.array([row.members for row in counts])
    while True:
        gains = uncovered_counts @ has_pack
        best_index = gains.argmax()
        if (gains[best_index], -packs[best_index]) < threshold:
            return selected
        selected.append(packs[best_index])
        uncovered_counts[has_pack[:, best_index]] = 0
