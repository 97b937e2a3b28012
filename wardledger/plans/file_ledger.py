"""Track processed raw files so that a job's cost scales with new data, not the full history.

Intended for insert-only jobs that add keys missing from their target tables. Data from a processed
file is already stored, so skipping the file is safe and reprocessing it is idempotent.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardledger import storage
from wardledger.session import materialize
from wardledger.sinks.batch_tables import UpsertTable
from wardledger.sinks.parquet_table import ParquetTable
from wardledger.sources.bronze import read_bronze
from wardledger.sources.tables import SCHEMAS
from wardledger.sources.text_files import list_files

_LEDGER_FOLDER = "_covered_files"


class FileLedger:
    """Compare a raw file listing with the files already processed into `tables`.

    `news` holds the new or changed files, no matter how old their modification time is.
    """

    def __init__(self, tables: Sequence[ParquetTable], listing: DataFrame):
        self._spark = tables[0].spark
        self._tables = tables
        self._present = listing
        path = storage.join(tables[0].path, _LEDGER_FOLDER)
        self._covered = UpsertTable(
            self._spark, path, SCHEMAS["landed_files"], ["source_key"]
        )
        unprocessed = listing.join(self._covered.read(), listing.columns, "left_anti")
        self.news = materialize(unprocessed.hint("rebalance"))

    def finished_runs(self) -> int:
        """Return the number of `covering` blocks that completed successfully."""
        return self._covered.batch_count()

    @contextmanager
    def covering(self, rescan: bool = False) -> Iterator[DataFrame]:
        """Yield the files to read, and mark them as processed if the block exits without error.

        Normally yields only `news`. Yields all files if `rescan` is set or the tables' partitions
        have changed since the last successful block.
        """
        is_in_sync = storage.exists(self._spark, self._state_marker())
        yield self.news if is_in_sync and not rescan else self._present
        self._covered.write(self.news)
        storage.touch(self._spark, self._state_marker())

    def _state_marker(self) -> str:
        existing_tables = (table for table in self._tables if table.exists())
        partitions = [
            storage.children(self._spark, table.path) for table in existing_tables
        ]
        digest = hashlib.sha256(repr(partitions).encode()).hexdigest()
        return storage.join(
            self._covered.path, "_tables", f"{self.finished_runs()}-{digest}"
        )


@contextmanager
def uncovered_records(
    raw_root: str,
    tables: Sequence[ParquetTable],
    fields: Sequence[str],
    rescan: bool = False,
) -> Iterator[DataFrame]:
    """List the raw files once and yield records from those that may not be in `tables` yet."""
    spark = tables[0].spark
    with FileLedger(tables, list_files(spark, raw_root)).covering(rescan) as files:
        yield read_bronze(spark, raw_root, fields, files)
