"""Inventory of raw files with sizes and checksums, so data providers can verify deliveries."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wardledger.session import materialize
from wardledger.sinks.batch_tables import AppendTable
from wardledger.sources.text_files import list_files, compute_content_stats

_INVENTORY_SCHEMA = (
    "source_key string, first_listing bigint, stored_bytes bigint, content_bytes bigint,"
    " content_sha256 string"
)


def inventory_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table written by `update_inventory`."""
    return AppendTable(spark, path, _INVENTORY_SCHEMA)


def update_inventory(spark: SparkSession, raw_root: str, path: str) -> None:
    """Append files under `raw_root` whose keys are not in the inventory, opening only those files.

    Listings are numbered from 1 and committed atomically. Content length and SHA-256 are computed
    on the decompressed bytes and are null for corrupt gzip files.
    """
    inventory = inventory_table(spark, path)
    files = list_files(spark, raw_root)
    new_files = materialize(files.join(inventory.read(), "source_key", "left_anti"))
    listing_no = F.lit(inventory.batch_count() + 1).cast("bigint")
    file_stats = compute_content_stats(new_files, raw_root).withColumn(
        "first_listing", listing_no
    )
    inventory.write(file_stats.hint("rebalance"))
