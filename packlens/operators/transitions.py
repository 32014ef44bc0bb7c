"""Month-to-month transitions between pack combinations, and their Markov chain projection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.functions.labels import NO_PACKS, label, collect_pack_set
from packlens.functions.periods import calendar_month, shift_month
from packlens.operators.cleaning import filter_months
from packlens.operators.joins import join_skewed
from packlens.session import materialize

# A virtual state for subscribers who are redistributed according to the initial distribution.
INITIAL_DISTRIBUTION_STATE = "*"
STATE_KEYS = ["circle", "state"]
MONTHS_PER_CHECKPOINT = 3


def count_combo_transitions(
    bonus: DataFrame, subscribers: DataFrame, month: str
) -> DataFrame:
    """Count ``subscribers`` for each combo transition from the previous month to ``month``.

    ``share`` is the fraction of subscribers with that ``from_combo`` who made the transition.
    A month without packs is labelled "none".
    """
    previous_month = shift_month(month, -1)
    combos = (
        filter_months(bonus, previous_month, month)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(
            label(collect_pack_set(calendar_month() == previous_month)).alias(
                "from_combo"
            ),
            label(collect_pack_set(calendar_month() != previous_month)).alias(
                "to_combo"
            ),
        )
    )
    transitions = materialize(
        subscribers.join(combos, SUBSCRIBER_KEY_COLUMNS, "left")
        .fillna(NO_PACKS)
        .groupBy("circle", "from_combo", "to_combo")
        .agg(F.count("*").alias("subscribers"))
    )
    source_keys = ["circle", "from_combo"]
    source_totals = transitions.groupBy(*source_keys).agg(
        F.sum("subscribers").alias("leaving")
    )
    return join_skewed(transitions, source_totals, source_keys).select(
        *transitions.columns, (F.col("subscribers") / F.col("leaving")).alias("share")
    )


def project_combos(transitions: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Project the latest combo counts forward using the rates from ``count_combo_transitions``.

    Returns one row per circle and ``state``, with its initial count (``start``) and the expected
    subscribers ``after_<n>_months`` for each horizon. A dangling state (a combo with no observed
    outgoing transitions) redistributes its subscribers according to the initial distribution.
    Explicit edges would connect every dangling state to every other state, so they are routed
    through one virtual state, which keeps each month to a single sparse join.
    """
    states = materialize(_build_states(transitions))
    edges = materialize(_build_transition_edges(transitions, states))
    distribution = states.selectExpr(*STATE_KEYS, "CAST(start AS DOUBLE) AS mass")
    result = states.select(*STATE_KEYS, "start", "start_share")
    for month in range(1, max(horizons) + 1):
        distribution = _apply_transitions(distribution, edges)
        if month in horizons or month % MONTHS_PER_CHECKPOINT == 0:
            distribution = materialize(distribution)
        if month in horizons:
            virtual_states = distribution.filter(
                F.col("state") == INITIAL_DISTRIBUTION_STATE
            )
            virtual_mass = virtual_states.selectExpr("circle", "mass AS spread")
            expected = F.zeroifnull("mass") + F.zeroifnull("spread") * F.col(
                "start_share"
            )
            result = (
                result.join(distribution, STATE_KEYS, "left")
                .join(F.broadcast(virtual_mass), "circle", "left")
                .select(*result.columns, expected.alias(f"after_{month}_months"))
            )
    return result.drop("start_share")


def _build_states(transitions: DataFrame) -> DataFrame:
    """List the combos of both months, with current counts and a flag for outgoing transitions."""
    targets = transitions.selectExpr(
        "circle", "to_combo AS state", "subscribers", "false AS origin"
    )
    sources = transitions.selectExpr("circle", "from_combo AS state", "0L", "true")
    circle_totals = transitions.groupBy("circle").agg(
        F.sum("subscribers").alias("everyone")
    )
    return (
        targets.union(sources)
        .groupBy(*STATE_KEYS)
        .agg(
            F.sum("subscribers").alias("start"), F.bool_or("origin").alias("has_moves")
        )
        .join(F.broadcast(circle_totals), "circle")
        .selectExpr(
            *STATE_KEYS, "start", "has_moves", "start / everyone AS start_share"
        )
    )


def _build_transition_edges(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build edges weighted by probability (``share``), including to and from the virtual state."""
    virtual_state = F.lit(INITIAL_DISTRIBUTION_STATE)
    observed = transitions.selectExpr(
        "circle", "from_combo AS state", "to_combo AS target", "share"
    )
    edges = observed.union(
        states.filter("NOT has_moves").select(*STATE_KEYS, virtual_state, F.lit(1.0))
    )
    next_distribution = _apply_transitions(
        states.selectExpr(*STATE_KEYS, "start_share AS mass"), edges
    )
    return edges.union(
        next_distribution.select("circle", virtual_state, "state", "mass")
    )


def _apply_transitions(distribution: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each state's ``mass`` after one month of transitions."""
    return (
        join_skewed(edges, distribution, STATE_KEYS)
        .groupBy("circle", F.col("target").alias("state"))
        .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
    )
