"""Parsing and validation of raw feed records, plus the common filters used by most jobs."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import (
    DATA_UNITS_PER_MB,
    MIN_AON,
    PLAIN_DENOMINATIONS,
    SENTINEL_KEY,
    PriceLists,
)
from packlens.functions import parsing
from packlens.functions.measures import any_of, lookup_by_circle
from packlens.functions.periods import calendar_month, is_in_month, month_start
from packlens.sources.layouts import Feed

LANDING_COLUMNS = ("line_id", "circle", "file_date")
STATUS_VALID = "ok"


def conform_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Map each circle's field layout to a common schema of string columns named ``raw_<field>``.

    ``raw_df`` has a ``circle`` and either an unsplit ``line`` or the feed's split columns. The
    result keeps the landing columns, flags lines with too few fields in ``is_short``, and preserves
    the original input row in ``record``.
    """
    columns = raw_df.columns
    landing_cols = [name for name in LANDING_COLUMNS if name in columns]
    record = F.expr(f"struct({', '.join(columns)}) AS record")
    if "line" not in columns:
        return raw_df.select(
            *landing_cols, record, *_extract_raw_fields(feed, from_lines=False)
        )
    return raw_df.withColumn("fields", _split_line(feed)).select(
        *landing_cols, record, *_extract_raw_fields(feed, from_lines=True)
    )


def validate_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each record into typed fields and add a ``status``: ``ok`` or the first error found.

    The errors are ``short``, ``bad_date``, ``blank_key`` and ``bad_number``. The date is parsed in
    a separate step, so a downstream date filter skips the costlier numeric parsing of other periods.
    """
    records = conform_feed(raw_df, feed)
    for step in _parsing_steps(feed):
        records = records.select("*", step)
    return records


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``validate_feed`` in their original form, with a ``reason``."""
    invalid_df = validated_df.filter(F.col("status") != STATUS_VALID)
    return invalid_df.select("record.*", F.col("status").alias("reason"))


def clean_feed(raw_df: DataFrame, feed: Feed, months: Sequence[int] = ()) -> DataFrame:
    """Return a feed's valid, typed records, optionally filtered to ``months``. Keeps duplicates."""
    predicate = F.col("status") == STATUS_VALID
    if months:
        raw_df = raw_df.filter(
            _month_pushdown_filter(feed, tuple(months), "line" in raw_df.columns)
        )
        predicate &= F.month("event_date").isin(*months)
    return select_typed_columns(validate_feed(raw_df, feed).filter(predicate), feed)


def select_typed_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Keep only the landing columns and the feed's typed fields."""
    landing_cols = [name for name in LANDING_COLUMNS if name in records.columns]
    return records.selectExpr(*landing_cols, *feed.field_names)


def align_counters(
    df: DataFrame, source_cols: Sequence[str], target_cols: Sequence[str]
) -> DataFrame:
    """Replace the ``source_cols`` voice counters with ``target_cols``, filling missing ones with 0."""
    if list(source_cols) == list(target_cols):
        return df
    other_cols = [name for name in df.columns if name not in source_cols]
    counters = [
        name if name in source_cols else F.lit(0.0).alias(name) for name in target_cols
    ]
    insert_index = min(map(df.columns.index, source_cols))
    return df.select(*other_cols[:insert_index], *counters, *other_cols[insert_index:])


def flag_bonus(
    recharges: DataFrame, plain: PriceLists = PLAIN_DENOMINATIONS
) -> DataFrame:
    """Add ``is_bonus``: true unless the denomination is in the circle's ``plain`` price list."""
    is_plain = lookup_by_circle(
        {circle: _has_price(tuple(prices)) for circle, prices in plain.items()}
    )
    return recharges.withColumn("is_bonus", ~is_plain)


def filter_bonus_recharges(recharges: DataFrame) -> DataFrame:
    """Keep only bonus pack purchases."""
    return recharges.filter("is_bonus")


def normalize_keys(df: DataFrame, column: str = "msisdn") -> DataFrame:
    """Normalise raw phone numbers to MSISDN keys, using the same rules as event feed parsing."""
    return df.withColumn(column, parsing.to_msisdn(F.col(column)))


def drop_sentinel_keys(records: DataFrame) -> DataFrame:
    """Drop the records that have no usable phone number."""
    return records.filter(F.col("msisdn") != SENTINEL_KEY)


def filter_month(records: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Keep the records dated in ``month``, optionally restricted to ``year``."""
    return records.filter(is_in_month(month, year))


def filter_months(records: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Keep the records in month ``start``, or from ``start`` to ``end`` inclusive (``yyyy-MM``)."""
    event_date = F.col("event_date")
    return records.filter(
        (event_date >= month_start(start)) & (event_date < month_start(end or start, 1))
    )


def with_event_month(records: DataFrame) -> DataFrame:
    """Add ``event_month``, the calendar month of the record's event date."""
    return records.withColumn("event_month", calendar_month())


def filter_tenure(master: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Keep the master rows with at least ``min_aon`` days on the network."""
    return master.filter(F.col("aon") >= min_aon)


def filter_profile_snapshots(
    profiles: DataFrame, pre_date: date, post_date: date
) -> DataFrame:
    """Keep the profile rows for two file dates, labelled "pre" or "post" in ``snapshot``."""
    file_date = F.col("file_date")
    snapshot = F.when(file_date == pre_date, "pre").otherwise("post")
    return profiles.filter(file_date.isin(pre_date, post_date)).withColumn(
        "snapshot", snapshot
    )


def deduplicate_lines(
    lines: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping ``value_cols`` from the row with the highest ``line_id``."""
    latest = lines.groupBy(*keys).agg(
        F.max(F.struct("line_id", *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def rescale_units(
    df: DataFrame,
    column: str = "data",
    divisors: Mapping[str, float] = DATA_UNITS_PER_MB,
) -> DataFrame:
    """Divide ``column`` by its circle's divisor; by default this converts data volume to MB."""
    return df.withColumn(column, F.col(column) / lookup_by_circle(divisors))


# These expressions take hundreds of JVM calls to build, so they are cached.
@lru_cache
def _has_price(prices: tuple[int, ...]) -> Column:
    return F.col("denomination").isin(list(prices))


@lru_cache
def _month_pushdown_filter(
    feed: Feed, months: tuple[int, ...], from_lines: bool
) -> Column:
    """Build a pushdown predicate on the raw text so Parquet can skip row groups before decoding."""

    def build_circle_predicate(circle: str) -> Column:
        layout = feed.layouts[circle]
        text = F.col(
            "line" if from_lines else feed.column_at(layout.positions["event_date"])
        )
        predicates = (
            parsing.may_be_in_month(text, layout.date_form, m, from_lines)
            for m in months
        )
        return (F.col("circle") == circle) & any_of(predicates)

    return any_of(map(build_circle_predicate, feed.layouts))


@lru_cache
def _split_line(feed: Feed) -> Column:
    line = F.col("line")
    choices = {circle: feed.choice(circle) for circle in feed.layouts}
    if len({choice.separator for choice in choices.values()}) == 1:
        return max(choices.values(), key=lambda choice: choice.needed).split(line)
    return lookup_by_circle(
        {circle: choice.split(line) for circle, choice in choices.items()}
    )


@lru_cache
def _extract_raw_fields(feed: Feed, from_lines: bool) -> tuple[Column, ...]:
    def get_field_at(position: int | None) -> Column:
        if position is None:
            return F.lit(None).cast("string")
        return (
            F.get("fields", position) if from_lines else F.col(feed.column_at(position))
        )

    def extract_field(name: str) -> Column:
        positions = {
            circle: layout.positions.get(name)
            for circle, layout in feed.layouts.items()
        }
        if len(set(positions.values())) == 1:
            return get_field_at(*set(positions.values()))
        return lookup_by_circle(
            {circle: get_field_at(position) for circle, position in positions.items()}
        )

    min_fields = lookup_by_circle(
        {circle: feed.choice(circle).needed for circle in feed.layouts}
    )
    is_short = (
        parsing.field_count(F.col("fields")) < min_fields
        if from_lines
        else F.lit(False)
    )
    return is_short.alias("is_short"), *(
        extract_field(n).alias(f"raw_{n}") for n in feed.field_names
    )


@lru_cache
def _parsing_steps(feed: Feed) -> tuple[Column, ...]:
    steps = []
    status = F.when(F.col("is_short"), "short")
    if feed.is_dated:
        raw_date = F.col("raw_event_date")
        formats = {circle: layout.date_form for circle, layout in feed.layouts.items()}
        if len(set(formats.values())) == 1:
            event_date = parsing.parse_date(raw_date, *set(formats.values()))
        else:
            event_date = lookup_by_circle(
                {
                    circle: parsing.parse_date(raw_date, fmt)
                    for circle, fmt in formats.items()
                }
            )
        steps.append(_optimizer_barrier([event_date.alias("event_date")]))
        status = status.when(F.isnull("event_date"), "bad_date")
    typed_cols = [
        field_type.parse(F.col(f"raw_{name}")).alias(name)
        for name, field_type in feed.fields.items()
    ]
    for name, field_type in feed.fields.items():
        if field_type.rejection:
            status = status.when(F.isnull(name), field_type.rejection)
    return (
        *steps,
        _optimizer_barrier(typed_cols),
        status.otherwise(STATUS_VALID).alias("status"),
    )


def _optimizer_barrier(columns: Sequence[Column]) -> Column:
    """Wrap ``columns`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that uses it, which would parse each
    field several times. It does not push such filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
