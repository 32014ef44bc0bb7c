"""Monthly KPI tables that join each buyer's pack combination with usage and revenue."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import CIRCLES, MIN_AON, NOVEMBER_STUDY, USAGE_MEASURES, Study
from packlens.feeds import Feeds
from packlens.functions.periods import month_number, shift_month
from packlens.operators import kpis
from packlens.operators.cohort import keep_tenured
from packlens.plans.inputs import load_cohort_combos, store_kpi_files
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.layouts import DECREMENT
from packlens.sources.sinks import write_delimited
from packlens.sources.table import MONTH_PARTITION_COLUMNS, StoredTable


def subscriber_kpis(
    spark: SparkSession,
    source: Source,
    *,
    circles: Iterable[str] = CIRCLES,
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the month's KPI rows (combo, usage, recharges, revenue, tenure) from four raw feeds.

    The output has one row per tenured master row of a subscriber who bought a pack and has a data
    usage record. It is exported as one directory of headerless files per circle. Pass it as the
    ``kpi_dir`` of a ``Prepared`` source so report and segment jobs can skip reading the raw feeds.

    Every voice counter declared in the source's layouts is summed, defaulting to 0 in circles
    that lack it.
    """
    feeds = Feeds(spark, source, circles)
    return store_kpi_files(feeds, study, output_dir, feeds.counters)


def usage_decrement_kpis(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the cohort's monthly usage joined with balance decrements.

    Each member with both a data usage record and a decrement record gets one row, regardless of
    duplicates in the master. Only MP provides decrements, so data volume is in KB.
    """
    feeds = Feeds(spark, source, DECREMENT.layouts).during(study.month)
    kpi_df = (
        load_cohort_combos(feeds, study)
        .transform(kpis.join_data, kpis.aggregate_monthly_data(feeds.data(), study))
        .transform(
            kpis.join_decrement,
            kpis.aggregate_monthly_decrement(feeds.decrements(), study),
        )
        .transform(kpis.join_voice, kpis.aggregate_monthly_voice(feeds.voice(), study))
        .select("msisdn", "rchg_p", *USAGE_MEASURES, "decrement")
        .transform(materialize)
    )
    write_delimited(
        kpi_df, resolve_output_dir(spark, output_dir, "usage_decrement_kpis")
    )
    return kpi_df


def monthly_kpi_backfill(
    spark: SparkSession,
    source: Source,
    *,
    months: Iterable[str] | None = None,
    min_aon: int = MIN_AON,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the KPIs of tenured pack buyers for every calendar month in one pass.

    Rows are grouped by year and month, and subscribers without data usage are retained. If
    ``months`` (``yyyy-MM``) is given, only those months are rebuilt and overwritten. The full
    stored table is always returned.
    """
    target_months = [shift_month(month, 0) for month in months or ()]
    feeds = Feeds(spark, source).during(*map(month_number, target_months))
    buyer_kpis = kpis.build_monthly_kpi_table(
        feeds.recharges(), feeds.voice(), feeds.data_mb()
    )
    tenured_kpis = keep_tenured(buyer_kpis, feeds.master(), min_aon)
    output_path = resolve_output_dir(spark, output_dir, "monthly_kpi_backfill")
    table = StoredTable(spark, output_path, buyer_kpis.schema, MONTH_PARTITION_COLUMNS)
    if months is None:
        table.replace(None, tenured_kpis)
    else:
        table.replace_where(F.col("event_month").isin(target_months), tenured_kpis)
    return table.read()
