"""Snappy-compressed Parquet tables with an explicit schema. Assumes one writer per table at a time."""

import secrets
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger import storage
from wardledger.functions.dates import is_in_dates
from wardledger.functions.text import sql_string_literal
from wardledger.operators.balancing import repartition_for_write
from wardledger.sources.tables import create_literal_df


class ParquetTable:
    """A Parquet directory, optionally partitioned by one column and registered in the catalog.

    Raises `FileExistsError` if `name` is already registered with a different location.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.name = name
        if name and self._location_of_name() not in (
            None,
            storage.qualify(spark, path),
        ):
            raise FileExistsError(
                f"table {name} already exists, at {self._location_of_name()}"
            )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        has_success_marker = storage.is_complete(self.spark, self.path)
        return has_success_marker or bool(storage.children(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`. Raises `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(f"table {self.name or self.path} already exists")
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(df).mode("append").save(self.path)
        self.register()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(
                f"table {self.name or self.path} has no partitions to replace"
            )
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode="dynamic"
        )
        self.register()

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given date partitions from `df`, truncating those it has no rows for."""
        partition_dirs = [
            storage.join(self.path, f"{self.partition_by}={day}") for day in dates
        ]
        old_files = {
            partition_dir: storage.children(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        self.replace_partitions(df.filter(is_in_dates(F.col(self.partition_by), dates)))

        empty_df = create_literal_df(self.spark, [], self.schema).drop(
            self.partition_by
        )
        for partition_dir, files in old_files.items():
            if files and storage.children(self.spark, partition_dir) == files:
                empty_df.write.parquet(
                    partition_dir, mode="overwrite", compression="snappy"
                )
        self.register()

    def _arranged(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df, *self._partition_columns())

    def _partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # With the default attempt ID, this write would also commit files left by a killed job.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        return (
            self._arranged(df.selectExpr(*self.schema.names))
            .write.format("parquet")
            .partitionBy(self._partition_columns())
            .option("compression", "snappy")
            .option("mapreduce.job.application.attempt.id", attempt_id)
        )

    def _write_aside(self, df: DataFrame, staging_dir: str) -> None:
        self._writer(df).save(staging_dir)
        storage.mark_complete(self.spark, staging_dir)

    def _move_in(self, staging_dir: str) -> None:
        storage.move_into(self.spark, staging_dir, self.path)
        storage.mark_complete(self.spark, self.path)
        self.register()

    def _location_of_name(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(
            (row.data_type for row in metadata_rows if row.col_name == "Location"), ""
        )

    def register(self) -> None:
        """Register the table and its partitions in the catalog, if it has a name."""
        if not self.name:
            return
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        location = sql_string_literal(storage.qualify(self.spark, self.path))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()})"
            f" USING parquet OPTIONS (compression 'snappy') {partition_clause} LOCATION {location}"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)


class RunPartitionedTable(ParquetTable):
    """A table partitioned by run, where most writes target a single partition."""

    def _arranged(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df)


class DatePartitionedTable(ParquetTable):
    """A table whose partitions are loaded only once, so must never be left partially written.

    Appends are fully staged and then committed by moving the files into the table. `recover`
    completes an interrupted commit; call it before checking for missing dates.
    """

    def append(self, df: DataFrame) -> None:
        with storage.working_folder(self.spark, self._pending) as staging_dir:
            self._write_aside(df, staging_dir)
            self._move_in(staging_dir)

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        self.recover()
        super().replace_dates(df, dates)

    def recover(self) -> None:
        """Commit any appends that were fully staged but interrupted before finishing."""
        for name in storage.children(self.spark, self._pending):
            if storage.is_complete(
                self.spark, staging_dir := storage.join(self._pending, name)
            ):
                self._move_in(staging_dir)

    @property
    def _pending(self) -> str:
        return storage.join(self.path, "_pending")


class StreamingTable(ParquetTable):
    """A streaming sink table that writes each micro-batch exactly once."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Stage and commit a micro-batch. A replay only moves files that are still staged."""
        self._move_in(self.stage_batch(df, batch_id))

    def stage_batch(self, df: DataFrame, batch_id: int) -> str:
        """Stage a micro-batch and return its directory, reusing a completed attempt if one exists."""
        batch_dir = storage.join(self.path, "_batches", str(batch_id))
        attempt_dirs = (
            storage.join(batch_dir, name)
            for name in storage.children(self.spark, batch_dir)
        )
        staging_dir = next(
            (path for path in attempt_dirs if storage.is_complete(self.spark, path)),
            None,
        )
        if staging_dir is None:
            staging_dir = storage.join(batch_dir, secrets.token_hex(8))
            self._write_aside(df, staging_dir)
        return staging_dir

    def read_partitions(self, partition_values: Collection[int]) -> DataFrame:
        """Read the given partitions, which must exist, without listing any other directory."""
        partition_dirs = [
            storage.join(self.path, f"{self.partition_by}={value}")
            for value in partition_values
        ]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )
        return df.selectExpr(*self.schema.names)
