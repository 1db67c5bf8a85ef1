"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

A fingerprint is cut into blocks, and pairs within the allowed distance agree on
enough whole blocks to meet in a join on them; the distance is then verified.
Equal fingerprints are one row throughout.  Where very many different
fingerprints share their blocks, they are linked through common neighbours
instead of pairwise, so the work stays in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.llm.components import connected_components
from railpulse.session import work_root

BITS = 64
SEED = 42


def _majority_bits(text: bytes, words: int) -> int:
    """The bits set in over half of the hashes of ``words``-word shingles."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in
         zip(starts[:len(found) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)),
        np.uint64, len(found) - size + 1)
    votes = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = votes.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int = 3, id_col: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(id, simhash)`` for every document; null and wordless texts get 0.

    ASCII letters are lower-cased and words parted by ASCII white space.  Texts of
    fewer words than a shingle are hashed whole.  Repeated shingles vote each time.
    """

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = (t.as_buffer() if t.is_valid else None for t in batch.column(1))
        yield {"id": batch.column(0),
               "simhash": [_majority_bits(t.to_pybytes(), words) if t else 0 for t in texts]}

    kind = documents.schema[id_col].dataType.simpleString()
    return tb.map_batches(documents.select(id_col, text), f"id {kind}, simhash long",
                          run).withColumnRenamed("id", id_col)


def _masks(blocks: int, agreeing: int) -> list[int]:
    """Bit masks of every choice of ``agreeing`` blocks."""
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    block = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(block, agreeing)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(mask: int, most: int) -> list[int]:
    """Every pattern of at most ``most`` bits outside ``mask``."""
    free = [1 << k for k in range(BITS) if not mask >> k & 1]
    return [sum(c) for n in range(most + 1) for c in combinations(free, n)]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def link_fingerprints(prints: DataFrame, distance: int = 3, col: str = "simhash",
                      crowd: int = 1000) -> DataFrame:
    """Edges ``(a, b)`` whose components are those of all pairs within ``distance`` bits.

    ``prints`` holds distinct fingerprints.  They are cut into ``distance + 3``
    blocks, of which a close pair shares at least three.  Up to ``crowd``
    fingerprints with equal blocks are compared pairwise.  In a larger crowd two
    fingerprints are close exactly if some value lies within ``distance // 2``
    bits of one and within the rest of the other; each such value links its
    fingerprints to the first of them.
    """
    masks = _masks(distance + 3, 3)
    near, far = distance // 2, distance - distance // 2
    keys = F.array(*[F.struct(F.lit(k).alias("k"), F.col(col).bitwiseAND(F.lit(_signed(m)))
                              .alias("key")) for k, m in enumerate(masks)])
    shared = (prints.select(F.col(col).alias("print"), F.explode(keys).alias("block"))
              .select("print", "block.k", "block.key"))
    crowds = shared.groupBy("k", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = shared.join(crowds, ["k", "key"])
    work_root(prints.sparkSession)
    met = met.checkpoint()

    few = met.where(F.col("n") <= crowd)
    left = few.select("k", "key", F.col("print").alias("a"))
    right = few.select("k", "key", F.col("print").alias("b"))
    pairs = (left.join(right, ["k", "key"])
             .where((F.col("a") < F.col("b")) & (_distance(F.col("a"), F.col("b")) <= distance))
             .select("a", "b"))

    # A few thousand bit patterns, however many fingerprints there are.
    flips = prints.sparkSession.createDataFrame(
        [(k, _signed(flip), flip.bit_count() <= near) for k, mask in enumerate(masks)
         for flip in _flips(mask, far)], "k int, flip long, close boolean")
    between = (met.where(F.col("n") > crowd).join(F.broadcast(flips), "k")
               .select("k", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"),
                       "close"))
    first = (between.where("close").groupBy("k", "middle").agg(F.min("print").alias("a")))
    linked = (between.join(first, ["k", "middle"]).where("a != print")
              .select("a", F.col("print").alias("b")))
    return pairs.unionAll(linked).distinct()


def near_duplicate_groups(documents: DataFrame, words: int = 3, distance: int = 3,
                          id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, simhash, component_id)``: the smallest id reachable over close fingerprints.

    Every document gets one row per occurrence of its id; ids must not be null.
    An empty table gives an empty result.
    """
    work_root(documents.sparkSession)
    prints = fingerprints(documents, words, id_col, text).checkpoint()
    firsts = prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")).checkpoint()
    groups = connected_components(link_fingerprints(firsts.select("simhash"), distance), "a", "b")
    # Components are named by fingerprint; rename each after its smallest document id.
    named = firsts.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(least, "component").select("simhash", "component_id"), "simhash")
            .select(id_col, "simhash", "component_id"))


def keep_one_per_group(documents: DataFrame, words: int = 3, distance: int = 3,
                       id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, all columns kept."""
    kept = (near_duplicate_groups(documents, words, distance, id_col, text)
            .where(F.col(id_col) == F.col("component_id")).select(id_col).distinct())
    return documents.join(kept, id_col, "left_semi").select(*documents.columns)
