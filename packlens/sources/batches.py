"""Append-only tables with one directory per batch, compatible with any Parquet reader."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from packlens.session import create_local_dataframe
from packlens.sources import files


class BatchTable:
    """A Parquet table partitioned into ``<root>/batch=<id>`` directories.

    Each batch is written to a staging directory that readers ignore and then renamed, so the commit
    is atomic on any file system with atomic directory renames.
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

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        batch_dir = files.find_last_match(self.spark, f"{self.root}/batch=*")
        return int(batch_dir.rpartition("=")[2]) if batch_dir else -1

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch already exists."""
        if files.glob_exists(self.spark, self._folder(batch_id)):
            return
        staging_dir = f"{self.root}/_draft-{uuid.uuid4().hex}"
        conformed_df = df.select(*self.schema.names).to(self.schema.toNullable())
        conformed_df.write.partitionBy(*self.partition_by).parquet(staging_dir)
        files.publish_draft(self.spark, staging_dir, self._folder(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [self.root] if batch_ids is None else list(map(self._folder, batch_ids))
        if not paths or self.last_batch() < 0:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*self.schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:09d}"
