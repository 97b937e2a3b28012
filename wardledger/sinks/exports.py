"""Multi-part text exports. An export is complete once its folder contains the success marker."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import storage
from wardledger.functions.json_text import json_line
from wardledger.functions.text import format_csv_record

EXPORT_LINE_END = "\n"

# Multiline CSV is not splittable (one task reads a whole file), so cap the size of each part file.
_RECORDS_PER_PART = 2_000_000


def export_csv_once(df: DataFrame, folder: str) -> bool:
    """Write `df` as headerless CSV unless `folder` already contains a complete export.

    An empty or incomplete folder is overwritten. Returns whether anything was written.
    """
    if storage.is_complete(df.sparkSession, folder):
        return False
    writer = df.select(format_csv_record(*df.columns)).write.mode("overwrite")
    writer.option("maxRecordsPerFile", _RECORDS_PER_PART).text(
        folder, lineSep=EXPORT_LINE_END
    )
    return True


def read_csv_export(
    spark: SparkSession, folders: list[str], columns: tuple[str, ...]
) -> DataFrame:
    """Read the complete exports among `folders` as a consumer would, with all columns as strings."""
    complete_folders = [
        folder for folder in folders if storage.is_complete(spark, folder)
    ]
    schema = ", ".join(f"{name} string" for name in columns)
    return spark.read.csv(
        complete_folders, schema, escape='"', multiLine=True, lineSep=EXPORT_LINE_END
    )


def export_json_lines(df: DataFrame, folder: str) -> None:
    """Write `df` as JSON Lines to `folder`, which must not exist yet."""
    df.select(json_line(*df.columns)).write.text(folder)
