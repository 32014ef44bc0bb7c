"""Batch and streaming readers for raw feeds in landing zones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from os import PathLike
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from packlens.config import PriceLists, validate_circles
from packlens.functions.measures import any_of
from packlens.session import create_local_dataframe
from packlens.sources import files
from packlens.sources.layouts import FEEDS, Feed
from packlens.sources.line_ids import FILE_POSITION_COLUMNS, assign_line_ids
from packlens.sources.own_layouts import LayoutSettings, build_custom_feeds

TEXT_SCHEMA = (
    "circle string, file_date date, line string, file_path string, block_start bigint"
)
# Match a standalone yyyy-MM-dd, yyyyMMdd or yyyy-MM token that is not the start of a UUID.
PATH_DATE_PATTERN = r"(20(?<!\p{Alnum}20)\d\d(?:-?[01]\d-?[0-3]\d|-[01]\d))(?!\p{Alnum}|-\p{XDigit}{4}-)"
# Cap the micro-batch size so an interrupted backlog run loses at most one batch of work.
BYTES_PER_BATCH = 1 << 40


class LandingSource(Protocol):
    """A source of raw records, as whole lines or split fields, with their landing columns."""

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all landed records of ``feed``."""

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the records of ``feed`` as new files arrive."""


Source = str | PathLike | LandingSource


@dataclass(frozen=True)
class ParquetLanding:
    """A landing zone with one Parquet file or directory per feed: ``<folder>/<table>.parquet``."""

    folder: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all landed records of ``feed``."""
        return _with_circle(
            spark.read.schema(feed.table_schema).parquet(self._path(feed)), feed
        )

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the records of ``feed`` as new files arrive."""
        reader = _create_stream_reader(spark, self.files_per_batch).schema(
            feed.table_schema
        )
        path = self._path(feed)
        if files.is_file(spark, path):
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{self.folder}/{{{feed.table}.parquet}}"
        return _with_circle(reader.parquet(path), feed)

    def _path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.table}.parquet"


@dataclass(frozen=True)
class TextLanding:
    """A landing zone of headerless UTF-8 text files matched by glob patterns.

    ``pattern`` is a glob with ``{feed}`` and ``{circle}`` placeholders, such as
    ``/landing/{circle}/{feed}_2014*``. For other naming conventions, pass a mapping with one glob
    per feed and circle: ``{"recharge": {"KL": "/in/topups_*", "MP": ...}, ...}``. A circle with no
    matching files adds no rows. A feed with none suggests a misconfigured pattern, so reading it
    raises ``FileNotFoundError`` unless ``allow_missing`` is set.

    ``file_date`` is the last date that appears in the file path, with ``yyyy-MM`` parsed as the
    first day of the month. It falls back to the file's modification date.
    """

    pattern: str | Mapping[str, Mapping[str, str]]
    files_per_batch: int | None = None
    allow_missing: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.pattern, str):
            if "{feed}" not in self.pattern or "{circle}" not in self.pattern:
                raise ValueError(
                    f"pattern {self.pattern!r} must contain {{feed}} and {{circle}}"
                )
            return
        known_feeds = {(feed.name, circle) for feed in FEEDS for circle in feed.layouts}
        configured_feeds = {
            (feed, circle) for feed, globs in self.pattern.items() for circle in globs
        }
        if configured_feeds - known_feeds:
            raise ValueError(
                f"unknown feeds {sorted(configured_feeds - known_feeds)}; there are {sorted(known_feeds)}"
            )

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all lines of ``feed``. Any ``line_id`` increases by path, then position in file."""
        patterns = self._matching_patterns(spark, feed)
        circle_dfs = [
            _with_landing_columns(spark.read.text(glob), c)
            for c, glob in patterns.items()
        ]
        lines = reduce(
            DataFrame.unionByName,
            circle_dfs or [create_local_dataframe(spark, [], TEXT_SCHEMA)],
        )
        if "line_id" not in feed.landing_columns:
            return lines.drop(*FILE_POSITION_COLUMNS)
        return assign_line_ids(lines, list(patterns.values()))

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the lines of ``feed``. Use ``assign_batch_line_ids`` to populate ``line_id``."""
        circle_dfs = [
            _with_landing_columns(
                _create_stream_reader(spark, self.files_per_batch).text(pattern), circle
            )
            for circle, pattern in self._patterns(feed).items()
        ]
        if not circle_dfs:
            raise FileNotFoundError(f"no pattern is given for the {feed.name} files")
        lines = reduce(DataFrame.unionByName, circle_dfs)
        if "line_id" not in feed.landing_columns:
            return lines.drop(*FILE_POSITION_COLUMNS)
        return lines.withColumn("line_id", F.lit(None).cast("bigint"))

    def _patterns(self, feed: Feed) -> Mapping[str, str]:
        if not isinstance(self.pattern, str):
            return self.pattern.get(feed.name, {})
        feed_pattern = self.pattern.replace("{feed}", feed.name)
        return {
            circle: feed_pattern.replace("{circle}", circle) for circle in feed.layouts
        }

    def _matching_patterns(self, spark: SparkSession, feed: Feed) -> dict[str, str]:
        patterns = self._patterns(feed)
        matched_patterns = {
            c: glob for c, glob in patterns.items() if files.glob_exists(spark, glob)
        }
        if not matched_patterns and not self.allow_missing:
            raise FileNotFoundError(
                f"no {feed.name} file matches {list(patterns.values())}"
            )
        return matched_patterns


@dataclass(frozen=True)
class Prepared:
    """A landing zone with per-run overrides and precomputed outputs from upstream jobs.

    ``plain`` overrides the plain talk-time price list for some or all circles and applies to every
    job, including basket mining. ``layouts`` overrides the separator, field positions, date format
    and voice counters for some or all feeds of a circle; see ``own_layouts``.

    If ``ingest_dir`` (the output of the ingest jobs) is set, valid events are read from the typed
    tables as of their last load, which skips parsing and prunes other month and circle partitions.
    If ``kpi_dir`` (the output of ``subscriber_kpis``) is set, KPI rows are read from those files.
    Everything else, such as audits and streams, still reads the landing zone.
    """

    source: Source
    ingest_dir: str | None = None
    kpi_dir: str | None = None
    plain: PriceLists | None = None
    layouts: LayoutSettings | None = None

    def __post_init__(self) -> None:
        if self.plain:
            validate_circles(self.plain)
        build_custom_feeds(self.layouts or {})

    @cached_property
    def own_feeds(self) -> Mapping[Feed, Feed]:
        """Map each standard feed with layout overrides to the custom feed that replaces it."""
        return build_custom_feeds(self.layouts or {})

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all landed records of ``feed``."""
        return as_landing_source(self.source).read(spark, feed)

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the records of ``feed`` as new files arrive."""
        return as_landing_source(self.source).stream(spark, feed)

    def typed(
        self, spark: SparkSession, feed: Feed, months: Sequence[int]
    ) -> DataFrame | None:
        """Return ingested records for ``months`` (all if empty), or None if the feed has none."""
        root = f"{self.ingest_dir}/{feed.name}/records"
        if not self.ingest_dir or not files.glob_exists(
            spark, f"{root}/batch=*/circle=*"
        ):
            return None
        records = spark.read.parquet(root)
        month_filters = [
            F.col("event_month").endswith(f"-{month:02d}") for month in months
        ]
        return records.filter(any_of(month_filters)) if month_filters else records


def as_landing_source(source: Source) -> LandingSource:
    """Wrap a path in ``ParquetLanding``; return any other source unchanged."""
    return ParquetLanding(str(source)) if isinstance(source, str | PathLike) else source


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, a file stream ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def _with_circle(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``circle`` column for single-circle feeds, whose landing tables omit it."""
    if "circle" in feed.landing_columns:
        return records
    (circle,) = feed.layouts
    return records.withColumn("circle", F.lit(circle))


def _with_landing_columns(lines: DataFrame, circle: str) -> DataFrame:
    return lines.select(
        F.lit(circle).alias("circle"),
        _delivery_date().alias("file_date"),
        F.col("value").alias("line"),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _delivery_date() -> Column:
    path_dates = F.regexp_extract_all("_metadata.file_path", F.lit(PATH_DATE_PATTERN))
    date_digits = F.rpad(
        F.replace(F.try_element_at(path_dates, F.lit(-1)), F.lit("-")), 8, "01"
    )
    modified_date = F.col("_metadata.file_modification_time").cast("date")
    return F.coalesce(F.try_to_date(date_digits, "yyyyMMdd"), modified_date)
