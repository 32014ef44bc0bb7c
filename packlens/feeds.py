"""Typed, validated DataFrames for every feed, used as the input to all jobs."""

from collections.abc import Callable, Iterable, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    CIRCLES,
    MINING_PLAIN_DENOMINATIONS,
    PLAIN_DENOMINATIONS,
    VOICE_MEASURES,
    PriceLists,
    validate_circles,
)
from packlens.operators import cleaning
from packlens.sources import layouts
from packlens.sources.landing import Prepared, Source
from packlens.sources.layouts import Feed
from packlens.sources.own_layouts import get_declared_counters


def union_feeds(
    feeds: Iterable[Feed], read_feed: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the output of ``read_feed`` for each feed, adding its name as a ``feed`` column."""
    feed_dfs = [
        read_feed(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


class Feeds:
    """Reader for the selected circles' feeds, from Parquet tables or any other landing zone.

    Each feed is a lazy DataFrame with a ``circle`` column, or a stream if ``streaming`` is set.
    A feed's files are listed once, so all steps of a job see the same snapshot as new files land.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        circles: Iterable[str] = CIRCLES,
        streaming: bool = False,
    ) -> None:
        self.spark = spark
        self.circles = validate_circles(circles)
        self.source = source if isinstance(source, Prepared) else Prepared(source)
        self._streaming = streaming
        self._opened: dict[Feed, DataFrame] = {}
        self._months: tuple[int, ...] = ()
        self._standard_prices = PLAIN_DENOMINATIONS

    @property
    def plain(self) -> PriceLists:
        """Plain talk-time prices per circle, with the source's lists overriding the defaults."""
        price_lists = {**self._standard_prices, **(self.source.plain or {})}
        return {circle: sorted(set(prices)) for circle, prices in price_lists.items()}

    @property
    def counters(self) -> list[str]:
        """Voice counters declared in the layouts of the selected circles."""
        return get_declared_counters(self.as_sent(layouts.VOICE), self.circles)

    def as_sent(self, feed: Feed) -> Feed:
        """Return ``feed`` with the source's custom layouts applied, if any."""
        return self.source.own_feeds.get(feed, feed)

    def for_mining(self) -> "Feeds":
        """Return a copy that defaults to the basket-mining price lists."""
        mining_feeds = copy(self)
        mining_feeds._standard_prices = MINING_PLAIN_DENOMINATIONS
        return mining_feeds

    def during(self, *months: int) -> "Feeds":
        """Return a copy whose valid events are filtered to the given months of any year.

        Unlike a filter on the parsed date, this is pushed down to the scan, which skips files from
        other months.
        """
        filtered_feeds = copy(self)
        filtered_feeds._months = months
        return filtered_feeds

    def raw(self, feed: Feed) -> DataFrame:
        """Return the raw records of ``feed``."""
        if feed not in self._opened:
            read_feed = self.source.stream if self._streaming else self.source.read
            self._opened[feed] = self._in_circles(read_feed(self.spark, feed))
        return self._opened[feed]

    def checked(self, feed: Feed) -> DataFrame:
        """Return all records of ``feed``, typed where possible, with a validation ``status``."""
        return cleaning.validate_feed(self.raw(feed), self.as_sent(feed))

    def rejected(self, feed: Feed) -> DataFrame:
        """Return the raw records of ``feed`` that failed validation, with the ``reason``."""
        return cleaning.rejected(self.checked(feed))

    def valid(self, feed: Feed) -> DataFrame:
        """Return the valid records of ``feed``, from its ingested table if the source has one."""
        months = self._months if feed.is_dated else ()
        if not self._streaming:
            if (typed_df := self.source.typed(self.spark, feed, months)) is not None:
                return cleaning.select_typed_columns(
                    self._in_circles(typed_df), self.as_sent(feed)
                )
        return cleaning.clean_feed(self.raw(feed), self.as_sent(feed), months)

    def recharges(self) -> DataFrame:
        """Return recharges with ``denomination`` and an ``is_bonus`` flag based on ``plain``."""
        return cleaning.flag_bonus(self.valid(layouts.RECHARGE), self.plain)

    def packs(self) -> DataFrame:
        """Return bonus pack recharges."""
        return cleaning.filter_bonus_recharges(self.recharges())

    def voice(self, counters: Sequence[str] = VOICE_MEASURES) -> DataFrame:
        """Return outgoing voice minutes and SMS, with 0 for counters a circle does not declare."""
        available_fields = [
            name for name in self.as_sent(layouts.VOICE).fields if name != "msisdn"
        ]
        return cleaning.align_counters(
            self.valid(layouts.VOICE), available_fields, counters
        )

    def data(self) -> DataFrame:
        """Return data usage records with the volume in ``data``, in each circle's native unit."""
        return self.valid(layouts.DATA)

    def data_mb(self) -> DataFrame:
        """Return data usage records with the volume converted to MB in ``data_mb``."""
        return cleaning.rescale_units(self.data()).withColumnRenamed("data", "data_mb")

    def decrements(self) -> DataFrame:
        """Return deductions from the prepaid balance; refunds are negative."""
        return self.valid(layouts.DECREMENT)

    def master(self) -> DataFrame:
        """Return master rows with ``net_arpu`` and ``aon``. Keys are raw and may be duplicated."""
        return self.valid(layouts.MASTER)

    def profiles(self) -> DataFrame:
        """Return monthly profile snapshot records, with their three measures as strings."""
        return self.valid(layouts.PROFILE)

    def monthly_arpu(self) -> DataFrame:
        """Return KL's monthly revenue records. Keys are raw and may be duplicated."""
        return self.valid(layouts.ARPU)

    def revenue_lines(self) -> DataFrame:
        """Return both circles' monthly revenue records, with ``net_arpu`` and ``aon``."""
        return (
            self.monthly_arpu()
            .drop("gross_arpu")
            .unionByName(self.valid(layouts.REVENUE))
        )

    def _in_circles(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("circle").isin(*self.circles))
