"""Parquet tables with atomic batch commits.

Each write attempt uses a new folder, which becomes visible only once its commit marker exists. An
interrupted write therefore leaves the table unchanged, and a stream can detect that a replayed
batch has already been committed.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardledger import storage
from wardledger.sources.tables import create_literal_df

_BATCH_COLUMN = "batch_no"
_COMMIT_MARKER_FOLDER = "_finished"

# A folder name ends with this separator and the folder's batch count. No suffix means one batch.
_SPAN_SEPARATOR = "-x"


class AppendTable:
    """An append-only table written one batch at a time.

    Folders use tiered compaction: a batch that would bring a tier to `MERGE_EVERY` folders rewrites
    all their rows together with its own. Both the number of folders read and the write
    amplification therefore grow logarithmically with the batch count. Superseded folders are
    retained for in-flight readers.
    """

    MERGE_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch number."""
        return len(self._finished())

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch. A missing table reads as empty."""
        return self._read_batches(self._in_use(self._finished())).drop(_BATCH_COLUMN)

    def write(self, df: DataFrame) -> None:
        """Write and commit the next batch."""
        committed = self._finished()
        batch_no = F.lit(len(committed)).cast("bigint").alias(_BATCH_COLUMN)
        batch_df = df.select(*self.schema.names, batch_no)
        folder = f"{len(committed):010d}-{uuid.uuid4().hex[:8]}{_SPAN_SEPARATOR}{self._span(len(committed))}"
        if superseded := set(self._in_use(committed)) - set(
            self._in_use([*committed, folder])
        ):
            batch_df = self._merged(
                batch_df.union(self._read_batches(sorted(superseded)))
            )
        batch_df.write.parquet(storage.join(self.path, folder), compression="snappy")
        storage.touch(
            self.spark, storage.join(self.path, _COMMIT_MARKER_FOLDER, folder)
        )

    def _in_use(self, committed: list[str]) -> list[str]:
        """Return the folders that have not been superseded by a later compaction."""
        folders, remaining = [], len(committed)
        while remaining > 0:
            folders.append(committed[remaining - 1])
            remaining -= int(folders[-1].partition(_SPAN_SEPARATOR)[2] or 1)
        return folders

    def _span(self, batch_no: int) -> int:
        """Return the number of batches in this batch's folder, including the batch itself."""
        span = 1
        while (batch_no + 1) % (span * self.MERGE_EVERY) == 0:
            span *= self.MERGE_EVERY
        return span

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _finished(self) -> list[str]:
        return storage.children(
            self.spark, storage.join(self.path, _COMMIT_MARKER_FOLDER)
        )

    def _read_batches(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = (storage.join(self.path, folder) for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A table that upserts by key: a batch replaces all existing rows for the keys it contains.

    Each batch is stored as a delta, with a full snapshot every `FULL_COPY_EVERY` batches. Readers
    start at the latest full snapshot, so a retention policy may expire the folders before it.
    """

    FULL_COPY_EVERY = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def read(self) -> DataFrame:
        folders = self._in_use(self._finished())
        df = self._read_batches(folders)
        return (self._merged(df) if len(folders) > 1 else df).drop(_BATCH_COLUMN)

    def _in_use(self, committed: list[str]) -> list[str]:
        last_batch_no = max(len(committed) - 1, 0)
        return committed[last_batch_no - last_batch_no % self.FULL_COPY_EVERY :]

    def _span(self, batch_no: int) -> int:
        return 1 if batch_no % self.FULL_COPY_EVERY else batch_no + 1

    def _merged(self, df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH_COLUMN))
        )
        return (
            df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
        )
