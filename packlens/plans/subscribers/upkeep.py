"""Incremental updates of stored tables from new deliveries and late-arriving records.

Rerun a job with the same ``output_dir`` to apply data that has landed since the last run. Each
merge commits atomically with a progress marker that prevents it from being applied twice.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.arrivals import process_micro_batches
from packlens.config import NOVEMBER_STUDY, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.feeds import Feeds
from packlens.operators.cleaning import clean_feed
from packlens.operators.cohort import filter_study_month, restrict_to_cohort
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.operators.kpis import (
    build_kpi_table,
    stack,
    sum_monthly_usage,
    to_usage_partials,
)
from packlens.session import materialize, resolve_output_dir
from packlens.sources import layouts
from packlens.sources.files import pin_settings
from packlens.sources.landing import Source
from packlens.sources.line_ids import assign_batch_line_ids
from packlens.sources.table import MONTH_PARTITION_COLUMNS, Reducer, StoredTable

FIRST_CLOSE_DATE = date(2014, 12, 1)

MONTHLY_USAGE_SCHEMA = """
    circle string, msisdn string, event_month string,
    local_og double, std_og double, onnet_og double, isd_og double, total_og double, sms double,
    data_mb double, voice_count bigint, data_count bigint, last_file_date date
"""
CURRENT_MASTER_SCHEMA = """
    msisdn string, gross_arpu double, net_arpu double, aon int,
    as_of date, line_id bigint, in_master boolean
"""


def monthly_usage_upsert(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new voice and data deliveries into a stored table of monthly usage per subscriber.

    Files that have landed since the last run are read once and merged one delivery month at a
    time, oldest first. Each merge rewrites only the affected month partitions.
    """
    feeds = Feeds(spark, source, streaming=True)
    output_path = resolve_output_dir(spark, output_dir, "monthly_usage_upsert")
    table = StoredTable(
        spark, output_path, MONTHLY_USAGE_SCHEMA, MONTH_PARTITION_COLUMNS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = sum_monthly_usage(
            batch_df, F.trunc("last_file_date", "month").alias("delivery")
        )
        _merge_deliveries(table, updates, sum_monthly_usage, batch_id)

    process_micro_batches(
        to_usage_partials(feeds.voice(), feeds.data_mb()),
        upsert_batch,
        output_path,
        [table.root],
    )
    return table.read()


def master_arpu_upsert(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert monthly revenue deliveries into a stored master with one current row per key.

    The last line of the latest delivery takes precedence, regardless of merge order. Text files
    with the same date are ranked by load order, then by path. ``action`` indicates whether a key
    was updated, inserted or kept unchanged from the master.
    """
    feeds = Feeds(spark, source, layouts.ARPU.layouts)
    output_path = resolve_output_dir(spark, output_dir, "master_arpu_upsert")
    table = StoredTable(spark, output_path, CURRENT_MASTER_SCHEMA)
    if "master" not in table.marks:
        master_df = feeds.master().selectExpr(
            "msisdn", "net_arpu", "aon", "true AS in_master"
        )
        table.merge(master_df.to(table.schema), _get_latest_rows, {"master": True})

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = clean_feed(
            assign_batch_line_ids(batch_df, batch_id), feeds.as_sent(layouts.ARPU)
        )
        metadata_exprs = (
            "file_date AS as_of",
            "false AS in_master",
            "file_date AS delivery",
        )
        _merge_deliveries(
            table, valid_df.selectExpr("*", *metadata_exprs), _get_latest_rows, batch_id
        )

    arpu_stream = Feeds(spark, source, feeds.circles, streaming=True).raw(layouts.ARPU)
    process_micro_batches(arpu_stream, upsert_batch, output_path, [table.root])
    action = F.when(F.isnull("as_of"), "kept").when(F.col("in_master"), "updated")
    current_df = table.read().withColumn("action", action.otherwise("inserted"))
    return current_df.drop("line_id", "in_master")


def late_data_restatement(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    first_close: date = FIRST_CLOSE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the stored KPI table to include records delivered after ``first_close``.

    The ``first_close`` table is written once and never modified. Rows for subscribers with late
    records are upserted in the ``restated`` table. Those subscribers are returned with their old
    and new KPI values.
    """
    feeds = Feeds(spark, source).during(study.month)
    event_dfs = [feeds.recharges(), feeds.voice(), feeds.data()]
    master_df = feeds.master()
    is_late = F.col("file_date") > first_close
    on_time_kpis = build_kpi_table(
        *(df.filter(~is_late) for df in event_dfs), master_df, study
    )
    output_path = resolve_output_dir(spark, output_dir, "late_data_restatement")
    pin_settings(
        spark, output_path, study=study, first_close=first_close, plain=feeds.plain
    )
    first_close_table = StoredTable(
        spark, f"{output_path}/first_close", on_time_kpis.schema, ["circle"]
    )
    if not first_close_table.marks:
        first_close_table.replace(None, on_time_kpis, {"closed_on": str(first_close)})

    late_df = filter_study_month(stack(*event_dfs), study).filter(is_late)
    affected_df = materialize(
        late_df.groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(F.count("*").alias("late_records"))
    )
    markers = {"late_records": affected_df.agg(F.sum("late_records")).first()[0]}
    restated_table = StoredTable(
        spark, f"{output_path}/restated", on_time_kpis.schema, ["circle"]
    )
    if restated_table.marks != markers:
        affected_df = broadcast_if_small(affected_df)
        recomputed_kpis = build_subscriber_kpi_rows(affected_df, feeds, study)
        unaffected_kpis = join_skewed(
            first_close_table.read(), affected_df, SUBSCRIBER_KEY_COLUMNS, "left_anti"
        )
        restated_table.replace(
            None, unaffected_kpis.unionByName(recomputed_kpis), markers
        )
    return _changes(affected_df, first_close_table.read(), restated_table.read())


def build_subscriber_kpi_rows(
    subscribers: DataFrame, feeds: Feeds, study: Study
) -> DataFrame:
    """Build KPI rows for the given distinct subscribers, filtering inputs before aggregation."""
    inputs = feeds.recharges(), feeds.voice(), feeds.data(), feeds.master()
    return build_kpi_table(
        *(restrict_to_cohort(df, subscribers) for df in inputs), study
    )


def _merge_deliveries(
    table: StoredTable, updates: DataFrame, reducer: Reducer, batch_id: int
) -> None:
    """Merge a batch's ``updates`` by ``delivery``, oldest first, skipping committed steps."""
    updates = materialize(updates)
    delivery = F.col("delivery")
    for step, (delivery_date,) in enumerate(
        updates.select(delivery).distinct().sort(delivery).collect()
    ):
        if [batch_id, step] > table.marks.get("batch", []):
            delivery_df = updates.filter(delivery.eqNullSafe(delivery_date))
            table.merge(delivery_df, reducer, {"batch": [batch_id, step]})


def _changes(
    affected_df: DataFrame, old_kpis: DataFrame, new_kpis: DataFrame
) -> DataFrame:
    """Return old and new KPI values for the affected subscribers present in ``new_kpis``."""
    compare_columns = ["rchg_p", "total_og", "data"]

    def select_prefixed_kpis(df: DataFrame, prefix: str) -> DataFrame:
        alias_exprs = [f"{name} AS {prefix}_{name}" for name in compare_columns]
        return df.selectExpr(*SUBSCRIBER_KEY_COLUMNS, *alias_exprs).distinct()

    return (
        affected_df.join(select_prefixed_kpis(new_kpis, "new"), SUBSCRIBER_KEY_COLUMNS)
        .join(select_prefixed_kpis(old_kpis, "old"), SUBSCRIBER_KEY_COLUMNS, "left")
        .select(
            *SUBSCRIBER_KEY_COLUMNS,
            F.when(F.isnull("old_rchg_p"), "inserted")
            .otherwise("updated")
            .alias("action"),
            "late_records",
            *(
                f"{prefix}_{name}"
                for name in compare_columns
                for prefix in ("old", "new")
            ),
        )
    )


def _get_latest_rows(candidates: DataFrame) -> DataFrame:
    """Return the latest row per key. Master rows have a null ``as_of``, so they rank lowest."""
    precedence = F.struct("as_of", "line_id", "aon", "net_arpu", "gross_arpu")
    return (
        candidates.groupBy("msisdn")
        .agg(
            F.max(precedence).alias("winner"), F.bool_or("in_master").alias("in_master")
        )
        .select("msisdn", "winner.*", "in_master")
    )
