"""The corpus operators over a folder of tables, each a function of ``(spark, tables_dir)``.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) are Parquet tables there.  Every query covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import archives, html_text, simhash
from railpulse.llm.compression_model import score_documents
from railpulse.llm.contamination import find_contamination
from railpulse.llm.language import fit_language_model, identify_language, training_sample
from railpulse.llm.line_templates import drop_recurring_lines
from railpulse.llm.packing import pack_documents
from railpulse.llm.personal_data import find_personal_data
from railpulse.llm.quality import judge_quality
from railpulse.llm.shingle_join import similar_documents
from railpulse.llm.whitening import whiten
from railpulse.session import fresh_path, table_path

# Labelled documents taken as examples of good text, chosen by a hash of their id.
TRUSTED_DOCUMENTS = 20_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _joined_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether it is kept, judged against trusted documents."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    # At most TRUSTED_DOCUMENTS ids.
    trusted = documents.join(F.broadcast(chosen), "doc_id", "left_semi")
    return judge_quality(documents, trusted)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))

    def places(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))

    kinds = F.transform("known", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _joined_sha256(places("known")).alias("base_sha256"),
                        F.array_join(places("spans"), ",").alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared work folder and reads them back."""
    pages = _table(spark, tables_dir, "pages")
    written = archives.write_archives(pages, fresh_path(spark, "archives"))
    kind = pages.schema["page_id"].dataType
    return archives.read_archives(written).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""

    return html_text.extract_text(_table(spark, tables_dir, "pages"), keep=("url",)).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(),
                          keep_tokens=False)


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = fit_language_model(training_sample(documents.where(~held_out)))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 7) == 2
    return score_documents(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that recur across them, and how many each lost."""
    return drop_recurring_lines(_table(spark, tables_dir, "documents"), dropped="dropped_lines")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they are from."""
    found = find_contamination(_table(spark, tables_dir, "documents"),
                               _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _joined_sha256(F.col("items")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the first four principal components, scaled to unit variance."""
    return whiten(_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of word 4-grams, and its group of similar documents."""
    return similar_documents(_table(spark, tables_dir, "documents"))
