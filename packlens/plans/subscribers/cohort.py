"""Study cohort jobs: membership, attrition funnel and profile extracts."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    NOVEMBER_STUDY,
    POST_SNAPSHOT,
    PRE_SNAPSHOT,
    SUBSCRIBER_KEY_COLUMNS,
    Study,
)
from packlens.feeds import Feeds
from packlens.operators.cleaning import filter_tenure, filter_profile_snapshots
from packlens.operators.cohort import (
    filter_study_month,
    get_max_tenure,
    restrict_to_cohort,
)
from packlens.operators.joins import fill_missing_circles
from packlens.plans.inputs import members_of, load_study_purchases
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.layouts import PROFILE, PROFILE_MEASURES
from packlens.sources.sinks import write_delimited
from packlens.sources.table import overwrite_table


def cohort_members(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the cohort of tenured subscribers who bought a pack in the study month.

    Each member has one row, with their maximum ``aon`` and first and last pack purchase dates.
    """
    feeds = Feeds(spark, source)
    buyers = (
        load_study_purchases(feeds, study)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(
            F.min("event_date").alias("first_bonus_date"),
            F.max("event_date").alias("last_bonus_date"),
        )
    )
    members = filter_tenure(get_max_tenure(feeds.master()), study.min_aon).join(
        buyers, SUBSCRIBER_KEY_COLUMNS
    )
    return overwrite_table(
        members, resolve_output_dir(spark, output_dir, "cohort_members"), ["circle"]
    )


def cohort_funnel(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Count the subscribers remaining after each filter and join from recharges to KPI rows.

    Each stage is a subset of the previous one. ``tenured`` is the cohort, ``with_data`` counts
    members with KPI rows, and ``with_voice`` counts those whose voice measures are not zero-filled.
    """
    feeds = Feeds(spark, source).during(study.month)

    def flag_active_subscribers(records: DataFrame, flag_column: str) -> DataFrame:
        subscribers = (
            filter_study_month(records, study)
            .select(*SUBSCRIBER_KEY_COLUMNS)
            .distinct()
        )
        return subscribers.withColumn(flag_column, F.lit(True))

    rechargers = (
        filter_study_month(feeds.recharges(), study)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(F.bool_or("is_bonus").alias("bought_pack"))
        .join(get_max_tenure(feeds.master()), SUBSCRIBER_KEY_COLUMNS, "left")
        .join(
            flag_active_subscribers(feeds.data(), "has_data"),
            SUBSCRIBER_KEY_COLUMNS,
            "left",
        )
        .join(
            flag_active_subscribers(feeds.voice(), "has_voice"),
            SUBSCRIBER_KEY_COLUMNS,
            "left",
        )
    )
    stages = {
        "rechargers": F.lit(True),
        "bonus_buyers": F.col("bought_pack"),
        "in_master": F.isnotnull("aon"),
        "tenured": F.col("aon") >= study.min_aon,
        "with_data": F.col("has_data"),
        "with_voice": F.col("has_voice"),
    }
    cumulative_conditions = accumulate(
        stages.values(), lambda acc, condition: acc & condition
    )
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(stages, cumulative_conditions)
    ]
    return fill_missing_circles(rechargers.groupBy("circle").agg(*counts))


def profile_snapshot_extract(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    pre: date = PRE_SNAPSHOT,
    post: date = POST_SNAPSHOT,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the cohort's three profile measures and export them partitioned by snapshot.

    The measures remain strings, exactly as delivered.
    """
    feeds = Feeds(spark, source, PROFILE.layouts)
    snapshots = filter_profile_snapshots(feeds.profiles(), pre, post)
    cohort_profiles = restrict_to_cohort(snapshots, members_of(feeds, study))
    extract = materialize(
        cohort_profiles.select("line_id", "snapshot", "msisdn", *PROFILE_MEASURES)
    )
    output_path = resolve_output_dir(spark, output_dir, "profile_snapshot_extract")
    write_delimited(extract.drop("line_id"), output_path, partition_by=["snapshot"])
    return extract
