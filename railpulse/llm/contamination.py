"""Benchmark passages in documents, found by winnowed fingerprints.

Both sides keep the smallest of every few neighbouring word k-gram hashes, so a
shared run of ``window`` words always leaves the same fingerprint on both.  The
fingerprints are joined, and each hit is extended word by word to the whole
shared run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.session import work_root

WINDOW = 10
GRAM = 7
FILTER_BITS = 1 << 23  # a power of two

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORDS = np.zeros(256, np.uint8)
_WORDS[128:] = 1
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _WORDS[_low:_high] = 1


def _least_of(hashes: np.ndarray, fits: np.ndarray, width: int) -> np.ndarray:
    """Places of the last smallest hash of every ``width`` neighbours where ``fits`` is set."""
    starts = np.flatnonzero(fits)
    best = starts.copy()
    for k in range(1, width):
        better = hashes[starts + k] <= hashes[best]
        best[better] = starts[better] + k
    return np.unique(best)


def _prints(words: tb.Words, short: list[int], window: int, gram: int,
            whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and the words where they start.

    Besides the winnowed k-grams these are all runs of the sizes in ``short``, the
    lengths of items below ``window``; for the items, ``whole`` has their lengths.
    """
    hashes = tb.gram_hashes(words.hashes, gram)
    at = _least_of(hashes, tb.within_row(words.rows, window), window - gram + 1)
    values, places = [hashes[at]], [at]
    for size in short:
        fits = tb.within_row(words.rows, size)
        at = np.flatnonzero(fits if whole is None else fits & (whole[words.rows[:len(fits)]] == size))
        values.append(tb.mix(tb.gram_hashes(words.hashes, size)[at] + np.uint64(size)))
        places.append(at)
    return np.concatenate(values).view(np.int64), np.concatenate(places)


def _item_prints(benchmark: DataFrame, short: list[int], window: int, gram: int, id_col: str,
                 text: str) -> DataFrame:
    """``(print, item, place, words)``: the words are the item's hashes."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in tb.chunks(batch.column(1)):
            words = tb.find_words(chunk, _WORDS, tb.LOWER)
            bounds = np.searchsorted(words.rows, np.arange(chunk.rows + 1))
            values, places = _prints(words, short, window, gram, np.diff(bounds))
            rows = words.rows[places]
            hashes = [words.hashes[a:b].view(np.int64) for a, b in
                      zip(bounds, bounds[1:], strict=False)]
            yield {"print": values, "item": batch.column(0).take(pa.array(chunk.first + rows)),
                   "place": places - bounds[rows],
                   "words": pa.array([hashes[r] for r in rows], pa.list_(pa.int64()))}

    return tb.map_batches(benchmark.select(F.col(id_col).cast("string"), text),
                          "print long, item string, place long, words array<long>", run)


def _stretches(documents: DataFrame, seen: np.ndarray, short: list[int], window: int, gram: int,
               id_col: str, text: str) -> DataFrame:
    """Per document its number of words, and the stretches around possible hits.

    ``seen`` is a bitmap of fixed size of the benchmark's fingerprints.  What it
    lets through by chance is sorted out by the join.
    """
    shared = documents.sparkSession.sparkContext.broadcast(seen)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in tb.chunks(batch.column(1)):
            words = tb.find_words(chunk, _WORDS, tb.LOWER)
            values, places = _prints(words, short, window, gram)
            hit = shared.value[values & (FILTER_BITS - 1)]
            order = np.argsort(places[hit], kind="stable")
            values, places = values[hit][order], places[hit][order]
            rows = words.rows[places]
            bounds = np.searchsorted(words.rows, np.arange(chunk.rows + 1))
            # Hits of one shared run are less than a window apart, so they share a stretch.
            new = np.ones(len(places), bool)
            new[1:] = (np.diff(places) > window) | (np.diff(rows) > 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(places)) - 1 if len(places) else first
            low = np.maximum(places[first] - window, bounds[rows[first]])
            high = np.minimum(places[last] + 2 * window, bounds[rows[last] + 1])
            hashes = words.hashes.view(np.int64)
            ids, key = batch.column(0), chunk.first + np.arange(chunk.rows)
            none = pa.nulls(chunk.rows, pa.list_(pa.int64()))
            yield {"row": batch.column(2).take(pa.array(key)), "id": ids.take(pa.array(key)),
                   "n_words": np.diff(bounds), "start": np.zeros(chunk.rows, np.int64),
                   "words": none, "prints": none, "places": none}
            if len(first):
                held = pa.array(chunk.first + rows[first])
                cut = partial(pa.array, type=pa.list_(pa.int64()))
                yield {"row": batch.column(2).take(held), "id": ids.take(held),
                       "n_words": np.zeros(len(first), np.int64),
                       "start": low - bounds[rows[first]],
                       "words": cut([hashes[a:b] for a, b in zip(low, high, strict=True)]),
                       "prints": cut([values[a:b + 1] for a, b in zip(first, last, strict=True)]),
                       "places": cut([places[a:b + 1] - c for a, b, c in
                                      zip(first, last, low, strict=True)])}

    kind = documents.schema[id_col].dataType.simpleString()
    return tb.map_batches(
        documents.select(F.col(id_col), text, F.monotonically_increasing_id().alias("_row")),
        f"row long, id {kind}, n_words long, start long, words array<long>, prints array<long>, "
        "places array<long>", run)


def _shared_runs(text: np.ndarray, item: np.ndarray, shift: int, window: int) -> Iterator[tuple]:
    """Runs of equal words, long enough for the item, with ``text[k] == item[k - shift]``."""
    low, high = max(0, shift), min(len(text), len(item) + shift)
    same = np.concatenate([[False], text[low:high] == item[low - shift:high - shift], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        if end - start >= min(window, len(item)):
            yield low + start, low + end


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       gram: int = GRAM, id_col: str = "doc_id", text: str = "text",
                       item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` and ``items``.

    A word is hit if it lies in ``window`` consecutive words of an item, or in all
    words of a shorter item.  ``items`` are the ids, as sorted text, of the items
    found.  Null texts have no words; repeated rows give one result each; items
    without words are never found.
    """
    work_root(documents.sparkSession)

    def count_words(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in tb.chunks(batch.column(0)):
            rows = tb.find_words(chunk, _WORDS).rows
            yield {"n": np.unique(tb.row_sums(rows, chunk.rows))}

    sizes = tb.map_batches(benchmark.select(item_text), "n long", count_words)
    short = sorted(n for n, in sizes.where((F.col("n") > 0) & (F.col("n") < window))
                   .distinct().collect())
    items = _item_prints(benchmark, short, window, gram, item_col, item_text).checkpoint()
    seen = np.zeros(FILTER_BITS, bool)
    bits = items.select(F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    seen[bits.distinct().toPandas().bit.to_numpy(int)] = True

    parts = _stretches(documents, seen, short, window, gram, id_col, text).checkpoint()
    hits = (parts.where("prints IS NOT NULL")
            .select("row", "start", "words", F.explode(F.arrays_zip("prints", "places")).alias("p"))
            .select("row", "start", "words", F.col("p.prints").alias("print"),
                    F.col("p.places").alias("at")))
    # One row for each stretch, item and offset between them, however many prints agree.
    met = (hits.join(items.withColumnRenamed("words", "item_words"), "print")
           .groupBy("row", "start", "item", (F.col("at") - F.col("place")).alias("shift"))
           .agg(F.any_value("words").alias("words"), F.any_value("item_words").alias("item_words")))

    def extend(batch: pa.RecordBatch) -> Iterator[dict]:
        found = []
        for row, start, item, shift, words, item_words in zip(*batch.columns, strict=True):
            runs = _shared_runs(words.values.to_numpy(), item_words.values.to_numpy(),
                                shift.as_py(), window)
            found += [(row.as_py(), item.as_py(), start.as_py() + a, start.as_py() + b)
                      for a, b in runs]
        if found:
            yield dict(zip(("row", "item", "low", "high"), map(list, zip(*found, strict=True)),
                           strict=True))

    runs = tb.map_batches(met.select("row", "start", "item", "shift", "words", "item_words"),
                          "row long, item string, low long, high long", extend)
    covered = runs.groupBy("row").agg(
        F.collect_set("item").alias("items"),
        F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))
    union = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda so_far, span: F.struct(
            (so_far.n + F.greatest(F.lit(0), span.high - F.greatest(span.low, so_far.end)))
            .alias("n"), F.greatest(so_far.end, span.high).alias("end")), lambda total: total.n)
    counts = parts.where("prints IS NULL").select("row", "id", "n_words")
    return (counts.join(covered, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce(union, F.lit(0)).alias("n_hit"),
                    F.sort_array(F.coalesce("items", F.array().cast("array<string>")))
                    .alias("items")))
