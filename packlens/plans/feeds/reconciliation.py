"""Reconciliation of ingested tables against the landing zone, before landed files are purged.

Ingestion tracks files by path and reads each once, so it cannot detect files that were modified in
place or read while still being written. This job compares contents and needs no file manifest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.feeds import Feeds, union_feeds
from packlens.operators.cleaning import (
    STATUS_VALID,
    validate_feed,
    select_typed_columns,
)
from packlens.plans.feeds.ingest import (
    data_ingest,
    decrement_ingest,
    recharge_ingest,
    voice_ingest,
)
from packlens.session import resolve_output_dir
from packlens.sources.batches import BatchTable
from packlens.sources.landing import Source
from packlens.sources.layouts import EVENT_FEEDS, Feed

INGEST_JOBS = {
    "recharge": recharge_ingest,
    "voice": voice_ingest,
    "data": data_ingest,
    "decrement": decrement_ingest,
}
DELIVERY_KEYS = ["circle", "file_date"]
RECORD_LOCATIONS = ["landed", "loaded", "quarantined"]


def load_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    feed_names: Sequence[str] = tuple(INGEST_JOBS),
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile each delivery's loaded and quarantined records against the landing zone.

    Tables in the source's ``ingest_dir`` are checked as is. A source without one is first ingested
    into ``output_dir``. Returns record counts and a status per feed, circle and ``file_date``:

    - "matched": both sides have the same records, including duplicates; the files can be purged.
    - "pending": none of the delivery's records have been ingested yet.
    - "purged": none of the delivery's records remain in the landing zone.
    - "grown" or "shrunk": the landing zone has more or fewer records than were ingested.
    - "changed": the counts match, but the contents differ or the layouts now parse them differently.

    Valid records are compared by their parsed fields, and invalid records by their full raw text.
    Each side is scanned once, and tasks shuffle only a count and a hash sum per delivery.
    """
    if not feed_names or set(feed_names) - INGEST_JOBS.keys():
        raise ValueError(
            f"cannot reconcile the feeds {list(feed_names)}; there are {list(INGEST_JOBS)}"
        )
    feeds = Feeds(spark, source)
    selected_feeds = [feed for feed in EVENT_FEEDS if feed.name in feed_names]
    ingest_dir = feeds.source.ingest_dir
    if ingest_dir is None:
        ingest_dir = resolve_output_dir(spark, output_dir, "ingest")
        for feed in selected_feeds:
            INGEST_JOBS[feed.name](spark, source, output_dir=ingest_dir)

    location = F.col("place")
    digest = F.col("digest").cast("decimal(20, 0)")
    landed_count = F.col("landed")
    ingested_count = F.col("loaded") + F.col("quarantined")
    status = (
        F.when(ingested_count == 0, "pending")
        .when(landed_count == 0, "purged")
        .when(landed_count > ingested_count, "grown")
        .when(landed_count < ingested_count, "shrunk")
        .when(F.col("balance") == 0, "matched")
        .otherwise("changed")
    )
    return (
        union_feeds(
            selected_feeds,
            lambda feed: _compute_record_digests(
                feeds, feed, f"{ingest_dir}/{feed.name}"
            ),
        )
        .groupBy("feed", *DELIVERY_KEYS)
        .agg(
            *(F.count_if(location == name).alias(name) for name in RECORD_LOCATIONS),
            # Sum the hashes, because a pair of duplicate records would cancel out under XOR.
            F.sum(F.when(location == "landed", digest).otherwise(-digest)).alias(
                "balance"
            ),
        )
        .select("feed", *DELIVERY_KEYS, *RECORD_LOCATIONS, status.alias("status"))
    )


def _compute_record_digests(feeds: Feeds, feed: Feed, feed_dir: str) -> DataFrame:
    """Compute a ``digest`` for every record of a feed in each location (``place``) that holds it."""
    source_feed = feeds.as_sent(feed)
    raw_df = feeds.raw(feed)
    text_columns = ["line"] if "line" in raw_df.columns else source_feed.split_columns
    text_hash = F.xxhash64(*(F.coalesce(name, F.lit("")) for name in text_columns))
    fields_hash = F.xxhash64(*source_feed.field_names)
    validated_df = validate_feed(raw_df.withColumn("digest", text_hash), source_feed)
    typed_schema = select_typed_columns(validated_df, source_feed).schema
    digest_sources = [
        (
            validated_df,
            F.when(F.col("status") == STATUS_VALID, fields_hash).otherwise(
                F.col("record.digest")
            ),
        ),
        (
            BatchTable(feeds.spark, f"{feed_dir}/records", typed_schema).read(),
            fields_hash,
        ),
        (
            BatchTable(feeds.spark, f"{feed_dir}/quarantine", raw_df.schema).read(),
            text_hash,
        ),
    ]
    landed_df, loaded_df, quarantined_df = (
        df.select(
            *DELIVERY_KEYS, F.lit(location).alias("place"), digest.alias("digest")
        )
        for location, (df, digest) in zip(RECORD_LOCATIONS, digest_sources)
    )
    return landed_df.union(loaded_df).union(quarantined_df)
