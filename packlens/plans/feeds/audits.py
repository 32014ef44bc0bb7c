"""Data quality checks on the feeds and the subscriber master, to run before computing metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import KEY_LENGTH, MIN_AON, SENTINEL_KEY, SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds, union_feeds
from packlens.functions.measures import sum_columns
from packlens.functions.measures import lookup_by_circle
from packlens.functions.periods import calendar_month
from packlens.operators.cleaning import STATUS_VALID, normalize_keys
from packlens.operators.joins import fill_missing_circles
from packlens.sources.landing import Source
from packlens.sources.layouts import EVENT_FEEDS, RECHARGE, Feed

# The column summed to produce each feed's control total.
CONTROL_TOTAL_COLUMNS = {
    "recharge": "denomination",
    "voice": "total_og",
    "data": "data",
    "decrement": "decrement",
}


def recharge_line_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validation status of every recharge line, including invalid lines.

    ``status`` is the first failed check, in the order ``short``, ``bad_date``, ``bad_number``, or
    ``ok`` if all pass. A missing phone number is not an error: the line gets the sentinel key.
    """
    feeds = Feeds(spark, source)
    line = F.col("record.line")
    source_feed = feeds.as_sent(RECHARGE)
    field_count = lookup_by_circle(
        {circle: source_feed.choice(circle).count(line) for circle in feeds.circles}
    )
    return feeds.checked(RECHARGE).select(
        "line_id",
        "circle",
        field_count.alias("field_count"),
        "status",
        (F.col("status") == STATUS_VALID).alias("is_valid"),
    )


def feed_quality_report(
    spark: SparkSession, source: Source, *, grace_days: int = 1
) -> DataFrame:
    """Count rejected, missing-key and late records in each daily delivery of each event feed.

    A valid record is late if it is delivered more than ``grace_days`` after its event date.
    """
    feeds = Feeds(spark, source)
    columns = [*SUBSCRIBER_KEY_COLUMNS, "file_date", "event_date", "status"]
    records = union_feeds(
        EVENT_FEEDS, lambda feed: feeds.checked(feed).select(*columns)
    )
    status = F.col("status")
    is_valid = status == STATUS_VALID
    delay_days = F.when(is_valid, F.datediff("file_date", "event_date"))
    return records.groupBy("feed", "circle", "file_date").agg(
        F.count("*").alias("records"),
        F.count_if(status == "short").alias("short_lines"),
        F.count_if(status == "bad_date").alias("bad_dates"),
        F.count_if(status == "bad_number").alias("bad_numbers"),
        F.count_if(is_valid).alias("valid_records"),
        F.count_if(is_valid & (F.col("msisdn") == SENTINEL_KEY)).alias("sentinel_keys"),
        F.count_if(delay_days > grace_days).alias("late_records"),
        F.max(delay_days).alias("max_delay_days"),
    )


def feed_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute line, valid record and key counts and a control sum per feed, circle and file month.

    With a ``TextLanding`` source, a sender can use these totals to confirm that its files arrived
    complete and were parsed correctly.
    """
    feeds = Feeds(spark, source)
    is_valid = F.col("status") == STATUS_VALID

    def select_control_columns(feed: Feed) -> DataFrame:
        return feeds.checked(feed).select(
            "circle",
            calendar_month("file_date").alias("file_month"),
            F.when(is_valid, F.col("msisdn")).alias("msisdn"),
            F.when(
                is_valid, F.col(CONTROL_TOTAL_COLUMNS[feed.name]).cast("double")
            ).alias("figure"),
        )

    return (
        union_feeds(EVENT_FEEDS, select_control_columns)
        .groupBy("feed", "circle", "file_month")
        .agg(
            F.count("*").alias("line_count"),
            F.count("msisdn").alias("valid_records"),
            F.count_distinct("msisdn").alias("distinct_keys"),
            F.zeroifnull(F.sum("figure")).alias("total"),
        )
    )


def key_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well each feed's phone numbers match the master, before and after normalization.

    ``key_form`` classifies the raw number's length as short, exact or long. ``matched_records``
    minus ``matched_raw`` is the gain from normalization. Records are pre-aggregated by raw number,
    so each key appears only a few times in the two joins.
    """
    feeds = Feeds(spark, source)
    master_keys = (
        feeds.master()
        .select(*SUBSCRIBER_KEY_COLUMNS)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    matched_count = F.sum(F.when(F.col("is_known"), F.col("records")).otherwise(0))
    return (
        _count_msisdn_formats(feeds)
        .join(master_keys, SUBSCRIBER_KEY_COLUMNS, "left")
        .transform(normalize_keys)
        .groupBy("feed", "key_form", *SUBSCRIBER_KEY_COLUMNS)
        .agg(*sum_columns(["records"]), matched_count.alias("matched_raw"))
        .join(master_keys, SUBSCRIBER_KEY_COLUMNS, "left")
        .groupBy("feed", "circle", "key_form")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("distinct_keys"),
            F.sum("matched_raw").alias("matched_raw"),
            matched_count.alias("matched_records"),
            F.count_if(F.isnull("is_known")).alias("unmatched_keys"),
        )
    )


def master_duplicate_keys(
    spark: SparkSession, source: Source, *, min_aon: int = MIN_AON
) -> DataFrame:
    """List duplicate subscriber keys in the master, which cause join fan-out in the KPI table.

    ``versions`` counts distinct (net revenue, tenure) pairs: 1 means the duplicates agree, and
    more indicates a conflict that the master's owner must resolve.
    """
    row_count = F.col("count")
    return (
        Feeds(spark, source)
        .master()
        .groupBy(*SUBSCRIBER_KEY_COLUMNS, "net_arpu", "aon")
        .count()
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(
            F.sum(row_count).alias("master_rows"),
            F.count("*").alias("versions"),
            F.sum(F.when(F.col("aon") >= min_aon, row_count).otherwise(0)).alias(
                "tenured_rows"
            ),
            F.min("aon").alias("min_aon"),
            F.max("aon").alias("max_aon"),
            F.min("net_arpu").alias("min_net_arpu"),
            F.max("net_arpu").alias("max_net_arpu"),
        )
        .filter("master_rows > 1")
    )


def zero_recharge_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribers with a zero-value recharge, which the price lists classify as a pack.

    Amounts between -1 and 1 are also truncated to zero. Returns one row per circle, including its
    total number of recharging ``subscribers`` for comparison.
    """
    counts = (
        Feeds(spark, source)
        .recharges()
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(F.count_if(F.col("denomination") == 0).alias("zeros"))
        .groupBy("circle")
        .agg(
            F.count_if(F.col("zeros") > 0).alias("zero_subscribers"),
            F.sum("zeros").alias("zero_recharges"),
            F.count("*").alias("subscribers"),
        )
    )
    return fill_missing_circles(counts)


def _count_msisdn_formats(feeds: Feeds) -> DataFrame:
    """Count each feed's valid ``records`` per raw ``msisdn`` and classify the number's length."""

    def select_raw_msisdns(feed: Feed) -> DataFrame:
        valid_df = feeds.checked(feed).filter(F.col("status") == STATUS_VALID)
        return valid_df.selectExpr("circle", "raw_msisdn AS msisdn")

    length = F.length("msisdn")
    key_form = F.when(length > KEY_LENGTH, "long").when(length == KEY_LENGTH, "exact")
    return (
        union_feeds(EVENT_FEEDS, select_raw_msisdns)
        .groupBy("feed", *SUBSCRIBER_KEY_COLUMNS)
        .agg(F.count("*").alias("records"))
        .withColumn("key_form", key_form.otherwise("short"))
    )
