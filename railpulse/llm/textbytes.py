"""Words and hashes of whole Arrow string columns, computed with numpy on the UTF-8 bytes.

A column is cut into chunks of whole rows.  Within a chunk one pass finds the
words of all rows, and a prefix sum gives the 64-bit hash of any byte range,
so no step loops over rows or words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Byte tables: the kind of each byte, where a word is a run of one kind above 0.
SPACED_WORDS = np.ones(256, np.uint8)
SPACED_WORDS[list(WHITE_SPACE)] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Chunk:
    """Some rows of a column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Set flags per row, for one flag per byte."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


@dataclass
class Words:
    """Byte ranges, rows and hashes of the words of a chunk, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a string column into chunks of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield Chunk(first, data[low:high], offsets[first:last + 1] - low)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those for longer data than a chunk are not kept."""
    if len(_powers[0]) >= size:
        return _powers[0], _powers[1]
    usual = CHUNK_BYTES * 5 // 4
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(max(size, usual), base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    if size <= usual:
        _powers[:] = tables
    return tables[0], tables[1]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes in any chunk."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def find_words(chunk: Chunk, kinds: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """The words of a chunk, hashed after mapping each byte through ``fold``."""
    data = chunk.data if fold is None else fold[chunk.data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    kind = kinds[data]
    new = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[chunk.offsets[:-1][chunk.offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    return Words(starts, ends, chunk.rows_of(starts), range_hashes(data, starts, ends))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive values, one for each place where they fit."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)


def within_row(rows: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` consecutive words lie in one row, for each place where they fit."""
    count = max(0, len(rows) - size + 1)
    return rows[:count] == rows[size - 1:size - 1 + count]


def row_sums(rows: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of entries, or sum of their weights, per row."""
    sums = np.bincount(rows, weights=weights, minlength=size)
    # Without entries bincount returns integers whatever the weights are.
    return sums if weights is None else sums.astype(float)


def share_package(df: DataFrame) -> None:
    """Lets Python workers look for this package where the session's own process found it."""
    df.sparkSession.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


def release_memory() -> None:
    """Gives memory that Arrow keeps for reuse back to the system, as the worker may now stay idle."""
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, schema: str,
                function: Callable[[pa.RecordBatch], Iterable[dict]]) -> DataFrame:
    """Applies ``function`` to every Arrow batch; it yields the output's columns by name."""
    share_package(df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_pydict(columns)
        release_memory()

    return df.mapInArrow(run, schema)
