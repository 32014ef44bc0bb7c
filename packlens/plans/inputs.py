"""Derived input tables shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import NOVEMBER_STUDY, VOICE_MEASURES, Study
from packlens.feeds import Feeds
from packlens.functions.periods import month_number, shift_month
from packlens.operators.baskets import baskets, to_combo_keys, count_purchases
from packlens.operators.cleaning import filter_months, rescale_units, align_counters
from packlens.operators.cohort import cohort, filter_study_month, keep_tenured
from packlens.operators.kpis import build_kpi_table
from packlens.operators.scaling import Bounds, compute_clipping_bounds
from packlens.session import materialize, resolve_output_dir
from packlens.sources import files
from packlens.sources.delimited import scan_kpi_folders
from packlens.sources.sinks import write_delimited

# Sidecar file listing the voice counter columns of the headerless KPI files.
COUNTERS_FILE = "_counters.json"


def load_two_month_events(feeds: Feeds, month: str) -> list[DataFrame]:
    """Load the recharge, voice and data records for ``month`` and the previous month."""
    feeds = feeds.during(month_number(month, -1), month_number(month))
    events = (feeds.recharges(), feeds.voice(), feeds.data_mb())
    return [filter_months(df, shift_month(month, -1), month) for df in events]


def load_month_purchases(feeds: Feeds, month: str) -> DataFrame:
    """Load all subscribers' pack purchases for one calendar month (``yyyy-MM``)."""
    return filter_months(feeds.during(month_number(month)).packs(), month)


def load_study_purchases(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Load all subscribers' pack purchases for the study month."""
    return filter_study_month(feeds.during(study.month).packs(), study)


def members_of(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Return the cohort's subscriber keys."""
    return cohort(feeds.master(), load_study_purchases(feeds, study), study.min_aon)


def baskets_of(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Return the cohort with each member's basket in ``items``."""
    return keep_tenured(
        baskets(load_study_purchases(feeds, study)), feeds.master(), study.min_aon
    )


def load_cohort_combos(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Load the cohort with each member's combo in ``rchg_p``."""
    return to_combo_keys(baskets_of(feeds, study))


def purchase_counts_of(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Count purchases per cohort member and pack, using the price lists for pattern mining."""
    counts = count_purchases(load_study_purchases(feeds.for_mining(), study))
    return keep_tenured(counts, feeds.master(), study.min_aon)


def load_kpi_rows(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Load KPI rows from the source's KPI files or build them; data is in each circle's native unit.

    The result has the six standard voice counters, regardless of which the source's layouts declare.
    """
    if feeds.source.kpi_dir:
        return _read_kpi_files(feeds, study, str(feeds.source.kpi_dir), VOICE_MEASURES)
    return _build_kpi_rows(feeds, study, VOICE_MEASURES)


def load_pooled_rows(feeds: Feeds, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Load the KPI rows with data volume in MB, so that circles can be compared and pooled."""
    return rescale_units(load_kpi_rows(feeds, study))


def load_pooled_with_bounds(
    feeds: Feeds, study: Study, columns: Sequence[str]
) -> tuple[DataFrame, Bounds]:
    """Return the materialized pooled KPI rows and the global clipping bounds of ``columns``."""
    pooled_df = materialize(load_pooled_rows(feeds, study))
    return pooled_df, compute_clipping_bounds(pooled_df, columns)


def store_kpi_files(
    feeds: Feeds,
    study: Study,
    output_dir: str | None = None,
    counters: Sequence[str] = VOICE_MEASURES,
) -> DataFrame:
    """Build the KPI rows, write headerless files partitioned by circle, and read them back."""
    kpi_dir = resolve_output_dir(feeds.spark, output_dir, "subscriber_kpis")
    write_delimited(
        _build_kpi_rows(feeds, study, counters), kpi_dir, partition_by=["circle"]
    )
    files.publish_json(feeds.spark, f"{kpi_dir}/{COUNTERS_FILE}", counters)
    for circle in feeds.circles:
        partition_dir = f"{kpi_dir}/circle={circle}"
        files.pin_settings(
            feeds.spark, partition_dir, study=study, plain=feeds.plain[circle]
        )
    return _read_kpi_files(feeds, study, kpi_dir, counters)


def load_pooled_from_files(feeds: Feeds, study: Study) -> DataFrame:
    """Load pooled rows from the source's KPI files, writing the files first if it has none."""
    kpi_df = (
        load_kpi_rows(feeds, study)
        if feeds.source.kpi_dir
        else store_kpi_files(feeds, study)
    )
    return rescale_units(kpi_df)


def _build_kpi_rows(feeds: Feeds, study: Study, counters: Sequence[str]) -> DataFrame:
    feeds = feeds.during(study.month)
    inputs = feeds.recharges(), feeds.voice(counters), feeds.data(), feeds.master()
    return build_kpi_table(*inputs, study, counters)


def _read_kpi_files(
    feeds: Feeds, study: Study, kpi_dir: str, counters: Sequence[str]
) -> DataFrame:
    """Read the KPI files, refusing those of other settings and a folder that lacks a circle."""
    for circle in feeds.circles:
        partition_dir = f"{kpi_dir}/circle={circle}"
        if not files.glob_exists(feeds.spark, partition_dir):
            raise FileNotFoundError(f"{kpi_dir} has no KPI files of {circle}")
        files.check_settings(
            feeds.spark, partition_dir, study=study, plain=feeds.plain[circle]
        )
    counters_path = f"{kpi_dir}/{COUNTERS_FILE}"
    stored_counters = (
        files.read_json(feeds.spark, counters_path)
        if files.is_file(feeds.spark, counters_path)
        else counters
    )
    kpi_df = align_counters(
        scan_kpi_folders(feeds.spark, kpi_dir, stored_counters),
        stored_counters,
        counters,
    )
    return kpi_df.filter(F.col("circle").isin(*feeds.circles))
