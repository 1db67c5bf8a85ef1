"""Language-model scores by prediction by partial matching, beside a word-count baseline.

The model is a trie of byte contexts with the counts of what followed them in
the training texts.  A byte is predicted from its longest known context.  If it
never followed that context, the context's escape probability is paid and the
next shorter one is asked, without the bytes that the longer one had ruled out.

Every string of the training texts counts, however rare.  The trie grows with
them, so it is cut by the three bytes before the predicted one: what a string's
probability depends on lies in its own part or is shorter, and the strings of up
to three bytes are few enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.session import work_root

ORDER = 4
# Strings of so many bytes are at most 2**24, whatever the texts: every part of the trie has all.
SHORT = 3
PART_STRINGS = 1 << 20
# A string of bytes or a word is broadcast if it is at least this share of all counted, so
# at most the inverse number of them are.  All others are joined.
LEAST_SHARE = 1 / (1 << 20)
LEAST_WORD_SHARE = 1 / (1 << 17)

_NONE = np.uint64((1 << 64) - 1)


def _byte_strings(chunk: tb.Chunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it, as one number, and its row.

    Before a text and at its end stand zero bytes, so its end is predicted too.
    """
    sizes = np.diff(chunk.offsets)
    gap = order + 1
    rows = np.repeat(np.arange(chunk.rows), sizes)
    padded = np.zeros(len(chunk.data) + gap * chunk.rows + order, np.uint64)
    padded[np.arange(len(chunk.data)) + rows * gap + order] = tb.LOWER[chunk.data]
    rows = np.repeat(np.arange(chunk.rows), sizes + 1)
    at = np.arange(len(rows)) + rows * order + order
    strings = np.zeros(len(padded) - order, np.uint64)
    for k in range(order + 1):
        strings = (strings << np.uint64(8)) | padded[k:len(padded) - order + k]
    return strings[at - order], rows


def _low_bytes(strings: np.ndarray, count: int) -> np.ndarray:
    return strings & np.uint64((1 << 8 * count) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class PartialMatchModel:
    """Contexts of 0 to ``order`` bytes with the counts of their next bytes."""

    def __init__(self, strings: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """``strings[k]``: known strings of ``k + 1`` bytes, sorted; ``counts[k]``: how often."""
        self.order = len(strings) - 1
        self.strings, self.counts = strings, counts
        self.contexts, self.totals, self.different = [], [], []
        self.ruled_out = []  # of the next shorter context's count: bytes known in this one
        for k, (known, n) in enumerate(zip(strings, counts, strict=True)):
            contexts, group = np.unique(known >> np.uint64(8), return_inverse=True)
            self.contexts.append(contexts)
            self.totals.append(np.bincount(group, n, len(contexts)))
            self.different.append(np.bincount(group, minlength=len(contexts)).astype(float))
            if k:
                shorter = counts[k - 1][_find(strings[k - 1], _low_bytes(known, k))]
                self.ruled_out.append(np.bincount(group, shorter, len(contexts)))
            else:
                self.ruled_out.append(np.zeros(len(contexts)))

    def log10_probabilities(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after the others."""
        result = np.zeros(len(strings))
        open_ = np.arange(len(strings))
        longer = np.full(len(strings), -1)  # the longer context just left, if it was known
        for k in range(self.order, -1, -1):
            string = _low_bytes(strings[open_], k + 1)
            context = _find(self.contexts[k], string >> np.uint64(8))
            total = np.where(context >= 0, self.totals[k][context], 0) if len(
                self.contexts[k]) else np.zeros(len(open_))
            different = np.where(context >= 0, self.different[k][context], 0) if len(
                self.contexts[k]) else np.zeros(len(open_))
            left = longer >= 0
            if left.any():
                total[left] -= self.ruled_out[k + 1][longer[left]]
                different[left] -= self.different[k + 1][longer[left]]
            known = _find(self.strings[k], string)
            hit = known >= 0
            # An escape counts as often as the context had different next bytes.
            count = np.where(hit, self.counts[k][known] if len(self.counts[k]) else 0, different)
            paid = (context >= 0) & (hit | (different > 0))
            result[open_[paid]] += np.log10(count[paid] / (total + different)[paid])
            open_, longer = open_[~hit], context[~hit]
        seen = self.different[0][0] if len(self.different[0]) else 0
        result[open_] -= np.log10(256 - seen) if seen < 256 else 0
        return result


class StringTable:
    """Values of some strings in a hash table; what a clash leaves out is searched for."""

    def __init__(self, strings: np.ndarray, values: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(strings)
        self.known, self.known_values = strings[order], values[order]
        bits = max(10, int(4 * len(strings)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, _NONE)
        self.values = np.zeros(1 << bits, np.float32)
        by_count = np.argsort(counts, kind="stable")
        place = self._places(strings[by_count])
        self.keys[place], self.values[place] = strings[by_count], values[by_count]

    def _places(self, strings: np.ndarray) -> np.ndarray:
        return (strings * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each string, 0 if missing, and whether it is there."""
        place = self._places(strings)
        found = self.keys[place] == strings
        result = np.where(found, self.values[place], 0).astype(float)
        missed = np.flatnonzero(~found)
        if len(missed) and len(self.known):
            at = _find(self.known, strings[missed])
            result[missed] = np.where(at >= 0, self.known_values[at], 0)
            found[missed] = at >= 0
        return result, found


def _total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up counts of equal values."""
    values, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return values, np.bincount(which, np.concatenate([p[1] for p in parts]),
                               len(values)).astype(np.int64)


def count_strings(texts: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """``(kind, value, n)``: counts of byte strings (kind 0) and of words by hash (kind 1).

    Every text adds one end to the words.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        strings, words = [], []
        for chunk in tb.chunks(batch.column(0)):
            strings.append(np.unique(_byte_strings(chunk, order)[0], return_counts=True))
            found = tb.find_words(chunk, tb.SPACED_WORDS, tb.LOWER).hashes
            words.append(np.unique(found, return_counts=True))
        words.append((np.zeros(1, np.uint64), np.array([batch.num_rows])))
        for kind, parts in enumerate((strings, words)):
            if parts:
                values, n = _total(parts)
                yield {"kind": np.full(len(n), kind), "value": values.view(np.int64), "n": n}

    return (tb.map_batches(texts.select(text), "kind long, value long, n long", count)
            .groupBy("kind", "value").agg(F.sum("n").alias("n")))


def find_strings(texts: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """``(value)``: the byte strings of the texts, each at least once."""

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        parts = [np.unique(_byte_strings(chunk, order)[0]) for chunk in tb.chunks(batch.column(0))]
        if parts:
            yield {"value": np.unique(np.concatenate(parts)).view(np.int64)}

    return tb.map_batches(texts.select(text), "value long", find)


def _shorter(strings: np.ndarray, counts: np.ndarray, sizes: range) -> list[tuple]:
    """Counts of the last bytes of strings, for each number of bytes."""
    return [_total([(_low_bytes(strings, size), counts)]) for size in sizes]


def _parts(batches: Iterator[pa.RecordBatch], group_bits: np.uint64) -> Iterator[np.ndarray]:
    """Joins sorted ``(value, n)`` batches to parts that end where a context's strings end."""
    held, size = [], 0
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += batch.num_rows
        if size >= PART_STRINGS:
            rows = np.concatenate(held, axis=1)
            groups = rows[0].view(np.uint64) & group_bits
            end = int(np.flatnonzero(groups != groups[-1]).max(initial=-1)) + 1
            if end:
                yield rows[:, :end]
            held, size = [rows[:, end:]], rows.shape[1] - end
    if size:
        yield np.concatenate(held, axis=1)


def string_probabilities(counts: DataFrame, asked: DataFrame, order: int = ORDER) -> DataFrame:
    """``(value, n, log)`` of every string that is counted or asked for.

    ``counts`` holds ``(value, n)`` of the training texts' strings of ``order + 1``
    bytes, ``asked`` further values.  ``log`` is the log10 probability of a string's
    last byte after the others; ``n`` is 0 if training never had it.
    """
    size = min(SHORT, order + 1)
    short = (counts.groupBy(F.col("value").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("value"))
             .agg(F.sum("n").alias("n")).toPandas())
    known = _shorter(short.value.to_numpy(np.int64).view(np.uint64), short.n.to_numpy(np.int64),
                     range(1, size + 1))
    shared = counts.sparkSession.sparkContext.broadcast(known)
    group_bits = ((1 << 8 * SHORT) - 1) << 8

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, n in _parts(batches, np.uint64(group_bits)):
            strings = values.view(np.uint64)
            levels = shared.value + _shorter(strings[n > 0], n[n > 0], range(SHORT + 1, order + 2))
            model = PartialMatchModel([level[0] for level in levels],
                                      [level[1].astype(float) for level in levels])
            yield pa.RecordBatch.from_pydict(
                {"value": values, "n": n, "log": model.log10_probabilities(strings)})

    tb.share_package(counts)
    group = F.col("value").bitwiseAND(F.lit(group_bits))
    return (counts.select("value", "n")
            .unionByName(asked.select("value", F.lit(0).cast("long").alias("n")))
            .groupBy("value").agg(F.sum("n").alias("n"))
            .repartition(group).sortWithinPartitions(group)
            .mapInArrow(look_up, "value long, n long, log double"))


def _per_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's different values: the row, the value and how often the row has it."""
    different, which = np.unique(values, return_inverse=True)
    size = max(1, len(different))
    pairs, n = np.unique(rows * size + which, return_counts=True)
    return pairs // size, different[pairs % size], n


def score_documents(documents: DataFrame, training: DataFrame, id_col: str = "doc_id",
                    text: str = "text", order: int = ORDER) -> DataFrame:
    """One row per document with the figures of both models, fitted on ``training``.

    ``n_tokens`` counts its words and one end, ``n_known`` those seen in training,
    ``train_tokens`` all training tokens.  ``base_score`` is the log10 probability
    by word counts plus one; ``score`` is that of the partial-match model for the
    text's bytes, ASCII letters lower-cased, and its end.  Null is an empty text.
    Words and byte strings are counted in the whole corpus: frequent ones are
    broadcast, which their share of all bounds, and all others are joined.
    """
    work_root(documents.sparkSession)
    counts = count_strings(training, text, order).checkpoint()
    strings = string_probabilities(counts.where("kind = 0"), find_strings(documents, text, order),
                                   order).checkpoint()
    positions = strings.agg(F.sum("n")).first()[0] or 0
    often = strings.where((F.col("n") > 0) & (F.col("n") >= LEAST_SHARE * positions)).toPandas()
    table = StringTable(often.value.to_numpy(np.int64).view(np.uint64), often.log.to_numpy(float),
                        often.n.to_numpy(np.int64))
    words = counts.where("kind = 1").select(F.col("value").alias("word"), F.col("n").alias("c"))
    total, different = (x or 0 for x in words.agg(F.sum("c"), F.count("*")).first())
    frequent = F.col("c") >= LEAST_WORD_SHARE * total
    common = words.where(frequent).toPandas()
    common_words = common.word.to_numpy(np.int64).view(np.uint64)
    by_word = np.argsort(common_words)
    shared = documents.sparkSession.sparkContext.broadcast(
        (table, common_words[by_word], common.c.to_numpy(float)[by_word]))
    divisor = float(np.log10(total + different + 1))

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        table, common, common_counts = shared.value
        for chunk in tb.chunks(batch.column(1)):
            strings, rows = _byte_strings(chunk, order)
            logs, found = table.find(strings)
            fine = tb.row_sums(rows, chunk.rows, logs)
            string_rows, rare_strings, string_n = _per_row(rows[~found], strings[~found])
            found = tb.find_words(chunk, tb.SPACED_WORDS, tb.LOWER)
            tokens = np.concatenate([found.hashes, np.zeros(chunk.rows, np.uint64)])
            rows = np.concatenate([found.rows, np.arange(chunk.rows)])
            different, which = np.unique(tokens, return_inverse=True)
            at = _find(common, different)
            known = (at >= 0)[which]
            logs = np.log10(common_counts[at] + 1)[which] if len(common) else np.zeros(len(which))
            word_rows, rare_words, word_n = _per_row(rows[~known], tokens[~known])
            own = np.arange(chunk.rows)
            held = pa.array(chunk.first + np.concatenate([own, word_rows, string_rows]))
            zeros = np.zeros(len(word_rows) + len(string_rows), np.int64)
            # One row for the document, on a key of its own, and one for each rare word and string.
            yield {"row": batch.column(2).take(held), "id": batch.column(0).take(held),
                   "kind": np.repeat([1, 0], [chunk.rows + len(word_rows), len(string_rows)]),
                   "value": np.concatenate([tb.mix(tokens[-chunk.rows:] + own.astype(np.uint64)),
                                            rare_words, rare_strings]).view(np.int64),
                   "n": np.concatenate([np.zeros(chunk.rows, np.int64), word_n, string_n]),
                   "n_tokens": np.concatenate([tb.row_sums(rows, chunk.rows), zeros]),
                   "n_known": np.concatenate([tb.row_sums(rows[known], chunk.rows), zeros]),
                   "logs": np.concatenate([tb.row_sums(rows[known], chunk.rows, logs[known]),
                                           zeros]),
                   "score": np.concatenate([fine, zeros])}

    kind = documents.schema[id_col].dataType.simpleString()
    parts = tb.map_batches(
        documents.select(id_col, text, F.monotonically_increasing_id()),
        f"row long, id {kind}, kind long, value long, n long, n_tokens long, "
        "n_known long, logs double, score double", score)
    rare = (words.where(~frequent).select(F.lit(1).cast("long").alias("kind"),
                                          F.col("word").alias("value"), F.log10(F.col("c") + 1)
                                          .alias("log"))
            .unionByName(strings.select(F.lit(0).cast("long").alias("kind"), "value", "log")))
    part = F.col("n") * F.coalesce("log", F.lit(0.0))
    is_word = F.col("kind") == 1
    return (parts.join(rare, ["kind", "value"], "left").groupBy("row", "id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & F.col("log").isNotNull(), F.col("n"))
              .otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.when(is_word, part).otherwise(0)).alias("logs"),
        F.sum(F.col("score") + F.when(is_word, 0).otherwise(part)).alias("score"))
        .select(F.col("id").alias(id_col), "n_tokens", "n_known",
                F.lit(total).cast("long").alias("train_tokens"),
                (F.col("logs") - F.col("n_tokens") * F.lit(divisor)).alias("base_score"), "score"))
