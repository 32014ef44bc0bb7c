"""Profiling of headerless files, for defining their layouts and detecting schema drift.

Fields are read by position, so a moved field causes quarantined records or, worse, silent misreads.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.feeds import Feeds, union_feeds
from packlens.functions.measures import lookup_by_circle
from packlens.functions.parsing import date_form, split_fields
from packlens.operators.profiling import COMMON_DATE_FORMATS, pad_fields, profile_fields
from packlens.session import create_local_dataframe
from packlens.sources import layouts
from packlens.sources.delimited import scan_delimited
from packlens.sources.landing import Source
from packlens.sources.layouts import FEEDS, Feed

DECLARED_FIELDS_SCHEMA = """
    feed string, circle string, position int, field string, kinds array<string>, form string
"""
# Inferred types accepted for each declared field type. Unlisted types accept only numbers.
COMPATIBLE_TYPES = {
    layouts.PHONE_NUMBER: ["phone"],
    layouts.KEY: ["phone"],
    layouts.COUNTER: ["number", "blank"],
    layouts.OPTIONAL_NUMBER: ["number", "blank"],
    layouts.TEXT: ["date", "phone", "number", "text", "blank"],
}


def feed_field_profile(
    spark: SparkSession,
    source: Source,
    *,
    per_delivery: bool = False,
    date_forms: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Profile every field position of every feed and validate it against the declared layout.

    ``field`` is the name declared at a position, and ``fits`` is whether the inferred ``kind`` is
    compatible; both are null for undeclared positions. A date fits if no format in ``date_forms``
    parses more values than the declared format, and is not checked if that format is not listed.
    With ``per_delivery``, each ``file_date`` is profiled separately to show when a layout changed.
    """
    feeds = Feeds(spark, source)
    group_keys = ["circle", "file_date"] if per_delivery else ["circle"]

    def read_fields(feed: Feed) -> DataFrame:
        raw_df = feeds.raw(feed)
        if "file_date" not in raw_df.columns:
            raw_df = raw_df.withColumn("file_date", F.lit(None).cast("date"))
        return raw_df.select(
            *group_keys, _fields(feeds.as_sent(feed), "line" in raw_df.columns)
        )

    profile = profile_fields(
        union_feeds(FEEDS, read_fields), ["feed", *group_keys], date_forms
    )
    rows = [
        row
        for feed in FEEDS
        for row in _iter_declared_fields(feeds.as_sent(feed), date_forms)
    ]
    declared_fields = F.broadcast(
        create_local_dataframe(spark, rows, DECLARED_FIELDS_SCHEMA)
    )
    matches_layout = F.array_contains("kinds", F.col("kind")) & (
        F.isnull("form") | (F.find_in_set("form", "date_forms") > 0)
    )
    joined_df = profile.join(declared_fields, ["feed", "circle", "position"], "left")
    return joined_df.select(*profile.columns, "field", matches_layout.alias("fits"))


def delimited_file_profile(
    spark: SparkSession,
    source: str,
    *,
    separator: str = ",",
    date_forms: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Profile each field position in the headerless files matching the glob ``source``.

    The result gives the field positions and date format needed to define a layout for these files.
    """
    return profile_fields(scan_delimited(spark, str(source), separator), [], date_forms)


def _fields(feed: Feed, has_raw_line: bool) -> Column:
    if not has_raw_line:
        field_values = [F.coalesce(name, F.lit("")) for name in feed.split_columns]
        return F.array(*field_values).alias("fields")

    def split_line(circle: str) -> Column:
        selection = feed.choice(circle)
        return pad_fields(
            split_fields(F.col("line"), selection.separator), selection.needed
        )

    return lookup_by_circle(
        {circle: split_line(circle) for circle in feed.layouts}
    ).alias("fields")


def _iter_declared_fields(feed: Feed, date_forms: Sequence[str]) -> Iterator[tuple]:
    """Yield a ``DECLARED_FIELDS_SCHEMA`` row for every field in each circle's layout."""
    patterns_by_format = {date_form(pattern): pattern for pattern in date_forms}
    for circle, layout in feed.layouts.items():
        for name, position in layout.positions.items():
            if name == "event_date":
                date_pattern = patterns_by_format.get(layout.date_form)
                allowed_types = ["date"] if date_pattern else None
            else:
                date_pattern = None
                allowed_types = COMPATIBLE_TYPES.get(feed.fields[name], ["number"])
            yield feed.name, circle, position, name, allowed_types, date_pattern
