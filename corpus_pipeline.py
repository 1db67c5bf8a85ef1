"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, tables_dir)``
and reads what the step before it wrote; all but the last return documents with
the columns they came with.

An empty table gives an empty result in every step.  Rows repeated under one id are one
document: they stay or go together.  Further columns are passed on unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import language, simhash
from railpulse.llm.contamination import find_contamination
from railpulse.llm.line_templates import drop_recurring_lines
from railpulse.llm.packing import pack_documents
from railpulse.llm.queries import tokenizer_file
from railpulse.operators.sizing import MAX_BROADCAST_ROWS
from railpulse.session import fresh_path, table_path

LEAST_LANGUAGE_SCORE = 0.5
# Texts in the learned languages lie well above this, those in other languages below.
LEAST_LANGUAGE_FIT = 1.0


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones.

    A stage rejects few documents as a rule.  Their ids are then broadcast, and no text is
    shuffled.
    """
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct().checkpoint()
    few = ids.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return docs.join(F.broadcast(ids) if few else ids,
                     F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model of their own labels.

    Texts that are null or without letters go, and so do those in languages without labels.
    """
    model = language.fit_language_model(language.training_sample(docs))
    found = language.identify_language(docs, model)
    return _without(docs, found.where(
        (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)
        | (F.col("fit") < LEAST_LANGUAGE_FIT)))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; null and empty texts stay as they are."""
    return _with_length(drop_recurring_lines(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Null and wordless texts are duplicates of each other.
    """
    groups = simhash.near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark; null texts share none."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, find_contamination(docs, benchmark).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in training sequences; a null text is its end token."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_text),
    ("packing", pack),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """Brings a column of text lengths up to date, if there is one."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs every stage over the documents table, each written to the shared work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
