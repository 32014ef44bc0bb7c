"""Shared join helpers designed to handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import CIRCLES
from packlens.session import create_local_dataframe

# At most about 20 MB, assuming narrow rows of about 100 bytes.
MAX_BROADCAST_ROWS = 200_000


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to an aggregate with one row per key.

    Most jobs aggregate both sides before joining; this is for those that must keep every row.
    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, and an aggregate on the join key does not. Joining on a struct of the keys
    forces that shuffle. The keys must not be null.
    """
    join_key = F.struct(*keys).alias("_key")
    keyed_lookup_df = lookup_df.select(join_key, "*").drop(*keys)
    return (
        skewed_df.select("*", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialised DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def fill_missing_circles(counts: DataFrame) -> DataFrame:
    """Add zero-filled rows for circles missing from a table of per-circle counts."""
    circles = create_local_dataframe(
        counts.sparkSession, [(circle,) for circle in CIRCLES], "circle string"
    )
    return circles.join(counts, "circle", "left").fillna(0)
