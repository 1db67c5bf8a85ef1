"""Quality rules: counts per document, then a hashed n-gram log-likelihood ratio.

The ratio compares two multinomials over hashed word n-grams: one of trusted
texts, one of the whole corpus.  A document's verdict is its mean log ratio per
n-gram against a fixed threshold, so the same text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb

SYMBOLS = b"#*$%&|<>"

# Words are runs of letters and digits, or runs of other marks, between white space.
_MARKS = np.ones(256, np.uint8)
_MARKS[33:127] = 2
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _MARKS[_low:_high] = 1
_MARKS[list(tb.WHITE_SPACE)] = 0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _gram_buckets(chunk: tb.Chunk, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    words = tb.find_words(chunk, _MARKS, tb.LOWER)
    pairs = tb.within_row(words.rows, 2)
    hashes = np.concatenate([words.hashes, tb.gram_hashes(words.hashes, 2)[pairs]])
    rows = np.concatenate([words.rows, words.rows[:len(pairs)][pairs]])
    return (hashes % np.uint64(buckets)).astype(np.int64), rows


def _bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """N-grams per bucket over all rows; only the fixed number of buckets reaches the driver."""

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        total = np.zeros(buckets, np.int64)
        for chunk in tb.chunks(batch.column(0)):
            total += np.bincount(_gram_buckets(chunk, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield {"bucket": seen, "n": total[seen]}

    counted = tb.map_batches(texts.select(text), "bucket long, n long", count)
    counts = np.zeros(buckets)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def fit_log_ratios(corpus: DataFrame, trusted: DataFrame, text: str = "text",
                   buckets: int = 10_000) -> np.ndarray:
    """Log of (share in trusted texts / share in the corpus) for each n-gram bucket.

    Shares are smoothed towards the corpus, so a bucket that the trusted texts
    are too few to show is near 0, and without trusted texts all are 0.
    """
    raw = _bucket_counts(corpus, text, buckets) + 1
    raw /= raw.sum()
    good = _bucket_counts(trusted, text, buckets) + buckets * raw
    return np.log(good / good.sum()) - np.log(raw)


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash occurs more than once in its row."""
    keys = tb.mix(hashes + tb.mix(rows.astype(np.uint64)))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _lines(chunk: tb.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the lines that hold a word."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.unique(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(chunk.data)]
    ends = np.append(starts[1:], len(chunk.data))[:len(starts)]
    ends = ends - (chunk.data[ends - 1] == 10)
    full = np.concatenate([[0], np.cumsum(tb.SPACED_WORDS[chunk.data], dtype=np.int64)])
    keep = full[ends] > full[starts]
    starts, ends = starts[keep], ends[keep]
    return chunk.rows_of(starts), tb.range_hashes(chunk.data, starts, ends)


def _base_counts(chunk: tb.Chunk) -> dict[str, np.ndarray]:
    size = chunk.rows
    words = tb.find_words(chunk, tb.SPACED_WORDS)
    in_word = tb.SPACED_WORDS[chunk.data] > 0
    line_rows, line_hashes = _lines(chunk)
    keys = np.unique(np.stack([line_rows.astype(np.uint64), line_hashes]), axis=1) if len(
        line_rows) else np.zeros((2, 0), np.uint64)
    fits = tb.within_row(words.rows, 3)
    repeated = np.zeros(len(words), bool)
    if fits.any():
        at = np.flatnonzero(fits)
        at = at[_repeats(words.rows[at], tb.gram_hashes(words.hashes, 3)[at])]
        for k in range(3):
            repeated[at + k] = True
    return {
        "n_words": tb.row_sums(words.rows, size),
        "word_chars": chunk.count(in_word & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": chunk.count(_SYMBOL[chunk.data]),
        "n_dup_lines": tb.row_sums(line_rows, size) - tb.row_sums(keys[0].astype(np.int64), size),
        "n_repeat_words": tb.row_sums(words.rows[repeated], size),
    }


def measure_quality(documents: DataFrame, log_ratios: np.ndarray, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its id, base counts and ``log_ratio``, the mean over its n-grams.

    Words are parted by ASCII white space.  ``word_chars`` are code points in
    words, ``n_dup_lines`` lines equal to an earlier one (lines without a word
    aside), and ``n_repeat_words`` words inside three-word windows that occur
    at least twice.  A null or empty text has zero counts and ratio 0.  Only the
    two named columns are read, so further columns cannot clash.
    """
    buckets = len(log_ratios)
    # One number per bucket: its size is fixed by the model, not by the data.
    shared = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def measure(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in tb.chunks(batch.column(1)):
            found, rows = _gram_buckets(chunk, buckets)
            total = tb.row_sums(rows, chunk.rows, shared.value[found])
            yield {"id": batch.column(0).slice(chunk.first, chunk.rows), **_base_counts(chunk),
                   "log_ratio": total / np.maximum(tb.row_sums(rows, chunk.rows), 1)}

    kind = documents.schema[id_col].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return tb.map_batches(documents.select(id_col, text), f"id {kind}, {counts}, log_ratio double",
                          measure).withColumnRenamed("id", id_col)


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(documents: DataFrame, trusted: DataFrame, least_log_ratio: float = -0.3,
                  id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures every document and adds ``base_failed`` and the verdict ``kept``.

    ``trusted`` holds texts of the wanted kind.  Its size is the caller's choice;
    the corpus side of the ratio counts every document.
    """
    measured = measure_quality(documents, fit_log_ratios(documents, trusted, text), id_col, text)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_log_ratio)))
