"""Queries that run each operator on a full table in a data directory and return auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import (
    html_extraction,
    importance_resampling,
    language_id,
    packing,
    warc,
)
from wardledger.llm.corpus import read_corpus_table, get_column_type
from wardledger.llm.decontamination import find_contamination
from wardledger.llm.embedding_dedup import link_embeddings
from wardledger.llm.jaccard_join import jaccard_join
from wardledger.llm.marker_model import fit_marker_model
from wardledger.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from wardledger.operators.joins import skew_aware_join
from wardledger.session import new_scratch_path


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_join(F.col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return packing.build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("items").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    return html_extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and non-toxic, and flag the sampled ones.

    Documents the marker model flags as toxic are never sampled. The rest are sampled at a rate
    equal to the fraction of labelled documents that are good, so that the low-quality ones are
    excluded. If there are no labels, every document is sampled.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_good = F.col("quality") == 1
    is_toxic = F.col("toxic").eqNullSafe(1)

    def filter_by_label(condition: Column) -> DataFrame:
        ids = labels.filter(condition).select("doc_id")
        return skew_aware_join(docs, ids, ["doc_id"], "left_semi")

    log_ratios = importance_resampling.fit_log_ratios(
        filter_by_label(is_good & ~is_toxic), docs
    )
    markers = fit_marker_model(filter_by_label(is_toxic), filter_by_label(~is_toxic))
    weighted_docs = importance_resampling.compute_importance_weights(
        docs, log_ratios, markers=markers
    )
    is_excluded = importance_resampling.is_likely_unwanted()
    (good_fraction,) = labels.agg(
        F.coalesce(F.avg(is_good.cast("int")), F.lit(1.0))
    ).first()
    sample_size = round(good_fraction * weighted_docs.filter(~is_excluded).count())
    return importance_resampling.select_top_documents(
        weighted_docs, sample_size
    ).withColumn("toxic", is_excluded)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(fold != 0))
    return language_id.identify_languages(docs, model).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, connected component and keep flag."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, and describe the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(pages, warc_dir)
    return warc.describe_pages(
        warc.read_warc(spark, warc_dir), get_column_type(pages, "page_id")
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links at Jaccard >= 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, shingle_words=3, min_percent=90)
