"""Packing of token streams into fixed windows, in document order.

Dynamic programming picks where each window ends among document ends, sentence
ends and, inside very long sentences, fixed steps.  It minimises the padding
plus a penalty for each document that a cut truncates.  The best start of a
window comes from a monotone queue, so a stream takes time in proportion to its
possible cuts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from railpulse.llm import textbytes as tb

WINDOW = 2048
# What a cut costs, in tokens of padding.
SENTENCE_CUT = 2.0
FORCED_CUT = 16.0
# Longest stretch without a possible cut.
LONGEST_STEP = 256
STREAM_TOKENS = 1 << 20

# Byte-level BPE always begins a new piece at a space before one of these bytes (control
# characters and the first bytes of wide white space are left out), and at a mark after a
# letter or digit.
_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[33:] = True
_AFTER_SPACE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?#*$%&)]\"")] = True
_ALNUM = np.zeros(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _ALNUM[_low:_high] = True


# Encoded pieces that a task remembers between batches.
REMEMBERED = 700_000
ENCODED_AT_ONCE = 1000


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, read once per worker."""
    # A task has one core; threads of its own would only wait for it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _piece_ids(hashes: list[int], pieces: Callable[[int], bytes], tokenizer: Tokenizer,
               known: dict[int, bytes]) -> list[bytes]:
    """Little-endian 32-bit ids of each different piece; only unknown ones are encoded."""
    if len(known) > REMEMBERED:
        known.clear()
    missing = [k for k, value in enumerate(hashes) if value not in known]
    # The tokenizer returns far more than the ids, so it gets few pieces at a time.
    for at in range(0, len(missing), ENCODED_AT_ONCE):
        part = missing[at:at + ENCODED_AT_ONCE]
        encoded = tokenizer.encode_batch_fast([pieces(k).decode() for k in part],
                                              add_special_tokens=False)
        for k, found in zip(part, encoded, strict=True):
            known[hashes[k]] = array("I", found.ids).tobytes()
    return [known[value] for value in hashes]


def encode(chunk: tb.Chunk, tokenizer: Tokenizer, known: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all rows, their offsets per row, and the tokens after which a sentence ends.

    Texts are cut before spaces where the tokenizer cuts as well, each different
    piece is encoded once, and the ids are put together again.
    """
    data, size = chunk.data, len(chunk.data)
    new = np.zeros(size + 1, bool)
    if size:
        new[:size - 1] = (data[:-1] == 32) & _AFTER_SPACE[data[1:]]
        new[1:size] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    new[chunk.offsets] = True
    starts = np.flatnonzero(new[:size])
    ends = np.append(starts[1:], size)[:len(starts)]
    hashes = tb.range_hashes(data, starts, ends)
    different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw, low, high = data.tobytes(), starts[first].tolist(), ends[first].tolist()
    encoded = _piece_ids(different.tolist(), lambda k: raw[low[k]:high[k]], tokenizer, known)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    at = np.cumsum(sizes) - sizes
    counts = sizes[which]
    stops = np.cumsum(counts)
    ids = flat[np.repeat(at[which] - (stops - counts), counts) + np.arange(counts.sum())]
    total = np.concatenate([[0], stops])
    rows = total[np.searchsorted(starts, chunk.offsets)]
    last = data[ends - 1]
    sentence = (last == 46) | (last == 33) | (last == 63) | (last == 10)
    return ids, rows, stops[sentence]


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """The cheapest increasing choice among the possible cuts ``ends``, the last included.

    ``ends`` are positions in the stream, at most ``window`` apart.  A window
    costs its padding plus the penalty of the cut at its end.
    """
    positions = [0, *ends.tolist()]
    weight = [0.0, *penalties.tolist()]
    start = [0]
    queue = deque([(0.0, 0)])  # cost + position of possible starts, increasing
    for k in range(1, len(positions)):
        here = positions[k]
        while positions[queue[0][1]] < here - window:
            queue.popleft()
        best, chosen = queue[0][0] + window - here, queue[0][1]
        best += weight[k]
        start.append(chosen)
        while queue and queue[-1][0] >= best + here:
            queue.pop()
        queue.append((best + here, k))
    cuts, k = [], len(positions) - 1
    while k:
        cuts.append(positions[k])
        k = start[k]
    return cuts[::-1]


def _possible_cuts(documents: np.ndarray, sentences: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray]:
    """Document ends at no cost, sentence ends, and steps through what is longer."""
    soft = np.union1d(documents, sentences)
    soft = soft[soft > 0]
    gaps = np.diff(soft, prepend=0)
    step = min(LONGEST_STEP, window)
    long = np.flatnonzero(gaps > step)
    forced = [np.arange(soft[k] - gaps[k] + step, soft[k], step) for k in long]
    ends = np.union1d(soft, np.concatenate(forced)) if forced else soft
    penalties = np.full(len(ends), FORCED_CUT)
    penalties[np.searchsorted(ends, soft)] = SENTENCE_CUT
    penalties[np.searchsorted(ends, documents[documents > 0])] = 0
    return ends.astype(np.int64), penalties


class _Stream:
    """Documents whose tokens are not all in a window yet."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.rows: list[tuple] = []  # id, ids, sentence ends, tokens already packed
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray, sentences: np.ndarray) -> None:
        self.rows.append((doc_id, ids, sentences, 0))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[list[tuple]]:
        """Windows of ``(id, start, ids, document tokens)``; unless last, the final one waits."""
        if not self.rows:
            return
        sizes = np.array([len(ids) - done for _, ids, _, done in self.rows])
        ends = np.cumsum(sizes)
        sentences = np.concatenate([
            stops[stops > done] + (end - len(ids))
            for (_, ids, stops, done), end in zip(self.rows, ends, strict=True)])
        cuts = choose_cuts(*_possible_cuts(ends, sentences, self.window), self.window)
        if last:
            # What is left is cut into lengths of powers of two, which need no padding.
            at = cuts[-2] if len(cuts) > 1 else 0
            rest = cuts.pop() - at
            for size in (1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1):
                at += size
                cuts.append(at)
        row, at = 0, 0
        for cut in cuts if last else cuts[:-1]:
            pieces = []
            while at < cut:
                doc_id, ids, stops, done = self.rows[row]
                take = min(cut - at, len(ids) - done)
                pieces.append((doc_id, done, ids[done:done + take], len(ids)))
                self.rows[row] = (doc_id, ids, stops, done + take)
                row += done + take == len(ids)
                at += take
            yield pieces
        self.rows = self.rows[row:]
        self.size -= at


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1,
                   window: int = WINDOW, id_col: str = "doc_id", text: str = "text",
                   keep_tokens: bool = True) -> DataFrame:
    """Packs every document's tokens, then ``end_id``, into sequences of at most ``window``.

    One row per piece: the id, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` in its sequence and, if asked for, ``tokens``.
    Each partition packs its own documents in their order and holds about a
    million tokens at a time, so nothing is shuffled.  A null or empty text is its
    end token alone; repeated rows are packed each time.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", tokens array<int>" * keep_tokens)

    def rows(sequence: int, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total,
                   sequence, offset)
            yield (*row, ids.astype(np.int32)) if keep_tokens else row
            offset += len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, stream = load_tokenizer(tokenizer_path), _Stream(window)
        # Ids by the hashes of pieces.  They go with the task, as its worker may stay idle for long.
        known: dict[int, bytes] = {}
        sequence = TaskContext.get().partitionId() << 33
        names = [field.split()[0] for field in schema.split(", ")]

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            found = []
            for pieces in stream.pack(last):
                found += rows(sequence, pieces)
                sequence += 1
            if found:
                columns = dict(zip(names, map(list, zip(*found, strict=True)), strict=True))
                columns["id"] = pa.array(columns["id"], id_type)
                yield pa.RecordBatch.from_pydict(columns)

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for chunk in tb.chunks(batch.column(1)):
                ids, offsets, sentences = encode(chunk, tokenizer, known)
                bounds = np.searchsorted(sentences, offsets, side="right")
                for k in range(chunk.rows):
                    low, high = offsets[k], offsets[k + 1]
                    stream.add(batch.column(0)[chunk.first + k].as_py(),
                               np.append(ids[low:high], np.uint32(end_id)),
                               sentences[bounds[k]:bounds[k + 1]] - low)
                if stream.size >= STREAM_TOKENS:
                    yield from packed(last=False)
        yield from packed(last=True)
        known.clear()
        tb.release_memory()

    tb.share_package(documents)
    return documents.select(id_col, text).mapInArrow(run, schema).withColumnRenamed("id", id_col)
