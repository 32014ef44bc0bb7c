"""Weekly time series around an anchor date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS, WEEK_ANCHOR, WEEK_RADIUS
from packlens.functions.periods import week_number


def week_columns(radius: int = WEEK_RADIUS) -> dict[int, str]:
    """Map each week offset to its column name, e.g. ``week_m3``, ``week_0`` or ``week_p3``."""
    return {
        week: f"week_{'m' if week < 0 else 'p' if week > 0 else ''}{abs(week)}"
        for week in range(-radius, radius + 1)
    }


def week_range(anchor: date, radius: int = WEEK_RADIUS) -> tuple[date, date]:
    """Return the first and last dates of the weeks within ``radius`` of ``anchor``."""
    return anchor - timedelta(weeks=radius), anchor + timedelta(weeks=radius, days=6)


def assign_week_buckets(
    records: DataFrame, anchor: date | Column = WEEK_ANCHOR, radius: int = WEEK_RADIUS
) -> DataFrame:
    """Add ``week_no``, the signed offset from ``anchor``, and keep the weeks within ``radius``."""
    bucketed = records.withColumn("week_no", week_number(anchor))
    return bucketed.filter(F.col("week_no").between(-radius, radius))


def aggregate_weekly_kpis(
    records: DataFrame,
    subscribers: DataFrame,
    kpis: Sequence[str],
    anchor: date = WEEK_ANCHOR,
    radius: int = WEEK_RADIUS,
) -> DataFrame:
    """Compute zero-filled weekly sums per ``kpi`` for subscribers with any record in range.

    ``subscribers`` must be deduplicated. All weeks and KPIs are summed in one aggregation, whose
    shuffle is reused for the join with ``subscribers``. The sums are only exploded into rows after
    the join.
    """
    weeks = week_columns(radius)

    def build_series(kpi: str) -> Column:
        week_sums = [
            F.expr(f"sum(IF(week_no = {week}, `{kpi}`, 0D)) AS {name}")
            for week, name in weeks.items()
        ]
        return F.struct(F.lit(kpi).alias("kpi"), *week_sums)

    return (
        assign_week_buckets(records, anchor, radius)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(F.array(*map(build_series, kpis)).alias("series"))
        .join(subscribers, SUBSCRIBER_KEY_COLUMNS)
        .select(*SUBSCRIBER_KEY_COLUMNS, F.inline("series"))
    )


def compute_weekly_means(
    group_sizes: DataFrame,
    weekly_totals: DataFrame,
    size_col: str,
    measures: Sequence[str],
    radius: int = WEEK_RADIUS,
) -> DataFrame:
    """Divide each group's weekly totals by its size, filling missing weeks with zeros.

    All columns of ``group_sizes`` other than ``size_col`` are grouping keys.
    """
    group_cols = [name for name in group_sizes.columns if name != size_col]
    week_spine = group_sizes.withColumn(
        "week_no", F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    )
    return (
        week_spine.join(weekly_totals, [*group_cols, "week_no"], "left")
        .fillna(0)
        .withColumns({name: F.col(name) / F.col(size_col) for name in measures})
    )
