"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)


def _letters(text: str) -> Column:
    """Lower-case words of letters alone, with one space around each; null if there is none."""
    words = F.trim(F.regexp_replace(F.lower(text), r"\P{L}+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def _gram_buckets(chunk: tb.Chunk, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of every character n-gram, one size at a time."""
    heads = np.append(np.flatnonzero((chunk.data & 0xC0) != 0x80), len(chunk.data))
    rows = chunk.rows_of(heads[:-1])
    for size in SIZES:
        fits = tb.within_row(rows, size)
        at = np.flatnonzero(fits)
        hashes = tb.range_hashes(chunk.data, heads[at], heads[at + size])
        yield (hashes % np.uint64(buckets)).astype(np.int64), rows[at]


def training_sample(labelled: DataFrame, per_language: int = 5000, id_col: str = "doc_id",
                    language: str = "lang") -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of their id."""
    sizes = labelled.where(F.col(language).isNotNull()).groupBy(language).count().collect()
    share = F.lit(0.0)
    for name, n in sizes:
        share = F.when(F.col(language) == name, min(1.0, per_language / n)).otherwise(share)
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    return labelled.where(place < share)


class LanguageModel:
    """Log probabilities: one row per n-gram bucket, one column per language."""

    def __init__(self, languages: list[str], log_priors: np.ndarray, log_probs: np.ndarray) -> None:
        self.languages, self.log_priors, self.log_probs = languages, log_priors, log_probs


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                       buckets: int = 1 << 16, smoothing: float = 0.1) -> LanguageModel:
    """Counts n-grams per language over all rows given; their labels must be few.

    Rows without a language or without letters teach nothing.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        names = batch.column(0).dictionary_encode()
        codes = names.indices.to_numpy()
        total = np.zeros(len(names.dictionary) * buckets, np.int64)
        for chunk in tb.chunks(batch.column(1)):
            for found, rows in _gram_buckets(chunk, buckets):
                total += np.bincount(codes[chunk.first + rows] * buckets + found,
                                     minlength=len(total))
        seen = np.flatnonzero(total)
        yield {"language": names.dictionary.take(pa.array(seen // buckets)),
               "bucket": seen % buckets, "n": total[seen]}

    rows = labelled.where(F.col(language).isNotNull()).select(
        F.col(language), _letters(text).alias("letters")).where("letters IS NOT NULL")
    documents = dict(rows.groupBy(language).count().collect())
    languages = sorted(documents)
    counted = (tb.map_batches(rows, "language string, bucket long, n long", count)
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((buckets, len(languages)), smoothing)
    column = {name: k for k, name in enumerate(languages)}
    counts[counted.bucket, counted.language.map(column).astype(int)] += counted.n
    priors = np.array([documents[name] for name in languages], float)
    return LanguageModel(languages, np.log(priors / max(priors.sum(), 1)),
                         np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(id, lang_pred, score, fit)``: the likeliest language and its posterior probability.

    The score compares the learned languages only.  ``fit`` tells how well the text suits the
    likeliest: the mean log probability of its n-grams above that of evenly spread ones.  It is
    positive for running text in a learned language and negative in most others.
    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has no language; their fit is 0.  Further columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Iterator[dict]:
        model = shared.value
        for chunk in tb.chunks(batch.column(1)):
            scores = np.tile(model.log_priors, (chunk.rows, 1))
            grams = np.zeros(chunk.rows)
            for found, rows in _gram_buckets(chunk, len(model.log_probs)):
                grams += tb.row_sums(rows, chunk.rows)
                for k in range(len(model.languages)):
                    scores[:, k] += tb.row_sums(rows, chunk.rows, model.log_probs[found, k])
            ids = batch.column(0).slice(chunk.first, chunk.rows)
            if not model.languages:
                yield {"id": ids, "lang_pred": [UNKNOWN] * chunk.rows,
                       "score": [0.0] * chunk.rows, "fit": [0.0] * chunk.rows}
                continue
            best = scores.argmax(axis=1)
            odds = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            mean = (scores.max(axis=1) - model.log_priors[best]) / np.maximum(grams, 1)
            known = np.diff(chunk.offsets) > 0
            names = np.array(model.languages, object)[best]
            names[~known] = UNKNOWN
            yield {"id": ids, "lang_pred": pa.array(names, pa.string()),
                   "score": np.where(known, 1 / odds, 0.0),
                   "fit": np.where(known, mean + np.log(len(model.log_probs)), 0.0)}

    kind = documents.schema[id_col].dataType.simpleString()
    return tb.map_batches(documents.select(id_col, _letters(text)),
                          f"id {kind}, lang_pred string, score double, fit double",
                          predict).withColumnRenamed("id", id_col)
