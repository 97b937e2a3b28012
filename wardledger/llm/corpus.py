"""Helpers for reading corpus tables, building row keys and sampling deterministically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.sources.tables import table_path

_DRAW_BITS = 52


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `embeddings`, `benchmark` or `labels`."""
    return spark.read.parquet(table_path(data_dir, name))


def row_key(id_column: str, content: Column | str) -> Column:
    """Build a composite key of ID and content hash to distinguish rows with null or duplicate IDs.

    Keys are never null and sort by ID, nulls last. Only duplicate rows share a key.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(content).alias("content"),
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash `seed` and `columns` to a deterministic uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _DRAW_BITS)
    return (bits + 0.5) / float(2**_DRAW_BITS)


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `sample_key`, prefiltered to limit sorting."""
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string, for use in a UDF's output schema."""
    return df.select(column).schema[0].dataType.simpleString()
