"""Parquet tables with atomic partition replacement.

Overwriting Parquet in place loses the table if the job fails mid-write. Instead, new data is
written to a new ``write=<id>`` directory and committed by publishing a small versioned pointer file
in ``_versions``. Each partition is a single directory containing only its current rows. Nothing is
deleted, and a table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packlens.session import create_local_dataframe
from packlens.sources import files

Marks = Mapping[str, Any]
Reducer = Callable[[DataFrame], DataFrame]

MONTH_PARTITION_COLUMNS = ["circle", "event_month"]


@dataclass(frozen=True)
class Pointer:
    """A table version: each partition's write directory, plus ``marks`` for the processed input."""

    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    schema: str = ""
    partition_by: Sequence[str] = ()

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Pointer":
        """Load the latest pointer under ``root``, or version 0 if the table was never written."""
        path = files.find_last_match(spark, f"{root}/_versions/*.json")
        return cls(**files.read_json(spark, path)) if path else cls()

    def publish(self, spark: SparkSession, root: str) -> None:
        """Commit this pointer as the current version. Fails if the version already exists."""
        files.publish_json(
            spark, f"{root}/_versions/{self.number:010d}.json", asdict(self)
        )


class StoredTable:
    """A Parquet table under ``root`` with a declared schema; it is empty until first written.

    Partition columns must have low cardinality and simple values, such as circle and month. A
    partition is identified by its path: ``circle=KL/event_month=2014-11``. Each commit can record
    metadata in ``marks``, such as the batch ID, which becomes visible atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._pointer = Pointer.latest(spark, root)
        self._ddl = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in self.schema
        )
        stored_definition = self._pointer.schema, self._pointer.partition_by
        if self._pointer.number and stored_definition != (self._ddl, self.partition_by):
            raise ValueError(f"{root} holds another table: {stored_definition}")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "StoredTable":
        """Open the existing table under ``root``."""
        pointer = Pointer.latest(spark, root)
        if not pointer.number:
            raise FileNotFoundError(f"no table in {root}")
        return cls(spark, root, pointer.schema, pointer.partition_by)

    @property
    def marks(self) -> Marks:
        """The metadata recorded by all commits, with the latest value for each key."""
        return self._pointer.marks

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current paths of all or the given partitions, usable by any Parquet reader."""
        writes = self._pointer.writes
        names = writes if partitions is None else writes.keys() & set(partitions)
        return [f"{self.root}/{writes[name]}/{name}" for name in sorted(names)]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        if not (paths := self.folders(partitions)):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        if not self.partition_by:
            return {""}
        path_segments = [
            F.concat(F.lit(f"{name}="), name) for name in self.partition_by
        ]
        names = (
            rows.select(*self.partition_by)
            .distinct()
            .select(F.concat_ws("/", *path_segments))
        )
        return {name for (name,) in names.collect()}

    def replace(
        self,
        partitions: Iterable[str] | None,
        rows: DataFrame,
        marks: Marks | None = None,
    ) -> None:
        """Atomically replace ``partitions`` (None for all) with ``rows``; may add partitions."""
        write_dir = f"write={uuid.uuid4()}"
        conformed = rows.select(*self.schema.names).to(self.schema.toNullable())
        conformed.write.partitionBy(*self.partition_by).parquet(
            f"{self.root}/{write_dir}"
        )
        pattern = "/".join(
            [self.root, write_dir, *(f"{name}=*" for name in self.partition_by)]
        )
        written = {
            path.partition(write_dir)[2].strip("/")
            for path in files.glob(self.spark, pattern)
        }

        previous_writes = self._pointer.writes
        retained = (
            set() if partitions is None else previous_writes.keys() - set(partitions)
        )
        if retained & written:
            raise ValueError(
                f"some rows lie in {sorted(retained & written)}, which are not replaced"
            )
        writes = {name: previous_writes[name] for name in retained} | dict.fromkeys(
            written, write_dir
        )
        marks = {**self.marks, **(marks or {})}
        pointer = Pointer(
            self._pointer.number + 1, writes, marks, self._ddl, self.partition_by
        )
        pointer.publish(self.spark, self.root)
        self._pointer = pointer

    def replace_where(
        self, condition: Column, rows: DataFrame, marks: Marks | None = None
    ) -> None:
        """Replace the stored rows matching ``condition`` with the ``rows`` that match it."""
        new_rows = rows.filter(condition)
        affected_partitions = self.partitions_of(self.read().filter(condition))
        self.replace(
            affected_partitions,
            self.read(affected_partitions).filter(~condition).unionByName(new_rows),
            marks,
        )

    def merge(
        self, updates: DataFrame, reducer: Reducer, marks: Marks | None = None
    ) -> None:
        """Upsert ``updates``; ``reducer`` combines them with the stored rows into one row per key.

        Affected partitions are rewritten in full, which suits large batches. Finding them takes an
        extra pass over the updates, so materialise the updates first.
        """
        affected_partitions = self.partitions_of(updates)
        updates = updates.select(*self.schema.names)
        self.replace(
            affected_partitions,
            reducer(self.read(affected_partitions).union(updates)),
            marks,
        )

    def superseded_folders(self) -> list[str]:
        """List write directories not referenced by the current version, for retention cleanup."""
        active_writes = set(self._pointer.writes.values())
        write_paths = files.glob(self.spark, f"{self.root}/write=*")
        return [
            path for path in write_paths if path.rpartition("/")[2] not in active_writes
        ]


def overwrite_table(
    rows: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table under ``root`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, root, rows.schema, partition_by)
    table.replace(None, rows)
    return table.read()
