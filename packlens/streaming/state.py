"""State that streaming jobs persist between micro-batches.

Records can arrive weeks late and must not be dropped, so no watermark could safely evict entries
from Spark's state store. Instead, each job writes per-batch deltas as plain Parquet and aggregates
them with its own ``groupBy``. The write cost scales with the batch size, not the table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.operators.cohort import restrict_to_cohort
from packlens.operators.joins import broadcast_if_small
from packlens.sources.batches import BatchTable
from packlens.sources.table import Reducer

BATCHES_PER_SNAPSHOT = 32
# Partitioning for subscriber-level tables, where a batch reads only a few days.
DAY_PARTITION_COLUMNS = ["circle", "event_date"]


class IncrementalAggregate:
    """An aggregate stored under ``root`` as per-batch ``changes`` and periodic ``snapshots``.

    ``add_up`` reduces any of the table's rows to one row per key. The current totals aggregate the
    latest snapshot and all later changes; a retention policy may remove all older directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str],
        add_up: Reducer,
    ) -> None:
        self.root = root
        self._changes = BatchTable(spark, f"{root}/changes", schema, partition_by)
        self._snapshots = BatchTable(spark, f"{root}/snapshots", schema, partition_by)
        self._add_up = add_up

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch's ``changes``, and write a snapshot if one is due."""
        self._changes.append(changes, batch_id)
        if batch_id - self._snapshots.last_batch() >= BATCHES_PER_SNAPSHOT:
            self._snapshots.append(self.current(), batch_id)

    def parts(self) -> DataFrame:
        """Return the partial aggregates: the latest snapshot, if any, and all later changes."""
        snapshot_batch_id = self._snapshots.last_batch()
        changes = self._changes.read(
            range(snapshot_batch_id + 1, self._changes.last_batch() + 1)
        )
        return (
            changes
            if snapshot_batch_id < 0
            else self._snapshots.read([snapshot_batch_id]).union(changes)
        )

    def current(self) -> DataFrame:
        """Return the current totals, with one row per key."""
        return self._add_up(self.parts()).select(*self._changes.schema.names)


def filter_to_batch_subscribers(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``state`` to a materialised batch's subscribers, avoiding a shuffle if they are few."""
    return restrict_to_cohort(
        state, broadcast_if_small(batch.select(*SUBSCRIBER_KEY_COLUMNS).distinct())
    )


def filter_to_batch_date_range(
    state: DataFrame, batch: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Filter ``state`` to within ``margin_days`` of the batch's dates, pruning other partitions."""
    date_range = F.sequence(
        F.date_sub("event_date", margin_days), F.date_add("event_date", margin_days)
    )
    days = (
        batch.select("event_date")
        .distinct()
        .select(F.explode(date_range))
        .distinct()
        .collect()
    )
    return state.filter(F.col("event_date").isin([day for (day,) in days]))


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """Range-partition rows so that tasks do not each write a file to every daily partition."""
    return rows.repartitionByRange(*DAY_PARTITION_COLUMNS, "msisdn")
