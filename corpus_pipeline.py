"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage handles
nulls, duplicate rows, texts of any length and empty tables, as documented by its operator.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger import storage
from wardledger.llm.corpus import read_corpus_table
from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.jaccard_join import drop_near_duplicates
from wardledger.llm.language_id import fit_language_model, identify_languages
from wardledger.llm.packing import build_packing_layout
from wardledger.llm.personal_data import redact_personal_data
from wardledger.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on documents with a `lang` label and drop those it rejects.

    A document is rejected if it contains no letters or its language is uncertain. If no document
    has a `lang` label, there are no known languages and all documents are dropped.
    """
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = identify_languages(wrapped_df, fit_language_model(docs))
    return predictions_df.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating `n_chars` for changed texts."""
    redacted_df = redact_personal_data(docs.select("text", F.struct("*").alias("row")))
    row, text = F.col("row"), F.col("text")
    n_chars = F.when(text != row["text"], F.length(text)).otherwise(row["n_chars"])
    updated_row = row.withField("text", text).withField("n_chars", n_chars)
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a 2048-token sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to shared storage."""
    *_, final_df = run_stages(spark, sf_dir, new_scratch_path(spark, "corpus")).values()
    return final_df


def run_stages(
    spark: SparkSession, sf_dir: str, output_root: str
) -> dict[str, DataFrame]:
    """Run all stages on `documents` and return their materialized outputs, keyed by stage name.

    To resume an interrupted run, call this again with the same `output_root`. Completed stages are
    read back instead of recomputed, so new input requires a new root. Each stage attempt writes to
    its own directory; incomplete attempts are left in place and never read.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        stage_dir = storage.join(output_root, name)
        attempts = (
            storage.join(stage_dir, child)
            for child in storage.children(spark, stage_dir)
        )
        output_dir = next(
            (path for path in attempts if storage.is_complete(spark, path)), None
        )
        if output_dir is None:
            output_dir = storage.join(stage_dir, secrets.token_hex(8))
            stage(spark, docs, sf_dir).write.parquet(output_dir)
            storage.mark_complete(spark, output_dir)
        docs = results[name] = spark.read.parquet(output_dir)
    return results
