"""Exact Jaccard join of word n-gram sets by prefix trees.

All sets keep their n-grams in one global order, rare ones first.  Two similar sets then share an
n-gram among the first few of each, so only sets that share one there are brought together.
Within such a group the sets are stored in a prefix tree.  Each set walks through the tree, where sets
with a common beginning share the count of n-grams met so far.  A branch is left once the n-grams
still to come cannot make up for those missed.

The result are groups of documents, not pairs: links that would join what is joined already are
not looked for, so large groups of near copies take little more work than their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.llm.components import connected_components
from railpulse.session import work_root

# N-grams are counted in so many slots to tell frequent ones; these come last in the global order.
SLOTS = 1 << 18
# Sets meet in one task as long as they have no more n-grams than this together.
GROUP_SIZE = 500_000
_FILTER_BITS = 1 << 22
_STEP = 64


def _gram_rows(chunk: tb.Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all word n-grams; texts of fewer words than one are hashed whole."""
    found = tb.find_words(chunk, tb.SPACED_WORDS, tb.LOWER)
    fits = tb.within_row(found.rows, words)
    hashes, rows = [tb.gram_hashes(found.hashes, words)[fits]], [found.rows[:len(fits)][fits]]
    counts = tb.row_sums(found.rows, chunk.rows)
    for size in range(1, words):
        short = tb.within_row(found.rows, size)
        short &= counts[found.rows[:len(short)]] == size
        hashes.append(tb.gram_hashes(found.hashes, size)[short])
        rows.append(found.rows[:len(short)][short])
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return np.concatenate(hashes)[order], rows[order]


def _frequency_classes(documents: DataFrame, words: int, text: str) -> np.ndarray:
    """For each slot 0 to 7: how many times twice the average number of n-grams fall into it."""

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        total = np.zeros(SLOTS, np.int64)
        for chunk in tb.chunks(batch.column(0)):
            hashes = _gram_rows(chunk, words)[0]
            total += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        seen = np.flatnonzero(total)
        yield {"slot": seen, "n": total[seen]}

    counted = tb.map_batches(documents.select(text), "slot long, n long", count)
    found = counted.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return np.zeros(SLOTS, np.uint64)
    counts = np.zeros(SLOTS)
    counts[found.slot.to_numpy(int)] = found.n
    return np.clip(np.log2(np.maximum(counts / counts.mean(), 1)), 0, 7).astype(np.uint64)


def _ordered_sets(chunk: tb.Chunk, words: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-grams of each row as whole numbers in the global order."""
    hashes, rows = _gram_rows(chunk, words)
    rank = classes[(hashes % np.uint64(SLOTS)).astype(np.int64)]
    keys = (rank << np.uint64(60) | hashes >> np.uint64(4)).view(np.int64)
    bounds = np.searchsorted(rows, np.arange(chunk.rows + 1))
    for low, high in zip(bounds, bounds[1:], strict=False):
        yield np.unique(keys[low:high])


def _needed(size: int) -> int:
    """How many n-grams similar sets of about this size share among the first of each, at least."""
    return 1 + size // 20


def _first_grams(keys: np.ndarray, percent: int) -> np.ndarray:
    """Enough n-grams that two similar sets share ``_needed`` of the lesser's size among them."""
    size = len(keys)
    return keys[:size - -(-percent * size // 100) + _needed(size)]


def _set_name(keys: np.ndarray) -> int:
    """A 64-bit hash of a set, taken for the set itself."""
    return int(tb.mix(keys.view(np.uint64)).sum().view(np.int64))


def _slot(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(_FILTER_BITS)).alias("slot")


class _Node:
    """A stretch of n-grams in the prefix tree; ``group`` is a set of the group that all below are in."""

    __slots__ = ("above", "children", "ends", "group", "keys", "least", "most")

    def __init__(self, keys: np.ndarray, above: int, size: int, group: int | None):
        self.keys, self.above, self.group = keys, above, group
        self.least = self.most = size
        self.children: dict[int, _Node] = {}
        self.ends: int | None = None


class PrefixTree:
    """Joins ordered sets one after the other with those before them.

    ``groups`` names what each set is known to belong to; links within a group are not looked for.
    """

    def __init__(self, percent: int, groups: list[int]):
        self.percent = percent
        first: dict[int, int] = {}
        self.parent = [first.setdefault(g, k) for k, g in enumerate(groups)]
        self.root = _Node(np.zeros(0, np.int64), 0, 0, None)

    def _find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def _hopeless(self, size: int, left: int, met: int, passed: int, node: _Node) -> bool:
        """Whether no set below ``node`` can be similar.

        ``met`` n-grams are shared so far; ``left`` of the walking set and all but ``passed`` of
        the sets below are still to come.
        """
        other = min(max(passed + left, node.least), node.most)
        most = met + min(left, other - passed)
        return (100 + self.percent) * most < self.percent * (size + other)

    def links(self, k: int, keys: np.ndarray) -> Iterator[int]:
        """Similar earlier sets, at least one for each group that has any; then adds the set."""
        size = len(keys)
        waiting = [(child, 0, 0) for child in self.root.children.values()]
        while waiting:
            node, met, at = waiting.pop()
            if node.group is not None and self._find(node.group) == self._find(k):
                continue
            passed = node.above
            for low in range(0, len(node.keys), _STEP):
                if self._hopeless(size, size - at, met, passed, node):
                    break
                part = node.keys[low:low + _STEP]
                places = np.searchsorted(keys, part)
                same = keys[np.minimum(places, size - 1)] == part
                met += int(np.count_nonzero(same))
                at = int(places[-1]) + int(same[-1])
                passed += len(part)
            else:
                if node.ends is not None and (
                        (100 + self.percent) * met >= self.percent * (size + passed)):
                    a, b = self._find(k), self._find(node.ends)
                    if a != b:
                        self.parent[a] = b
                        yield node.ends
                waiting += [(child, met, at) for child in node.children.values()]
        self._add(k, keys)

    def _add(self, k: int, keys: np.ndarray) -> None:
        group, size, node, at = self._find(k), len(keys), self.root, 0
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if node.group is not None and self._find(node.group) != group:
                node.group = None
            if at == size:
                node.ends = k
                return
            child = node.children.get(int(keys[at]))
            if child is None:
                node.children[int(keys[at])] = leaf = _Node(keys[at:], at, size, k)
                leaf.ends = k
                return
            shared = min(len(child.keys), size - at)
            differ = np.flatnonzero(child.keys[:shared] != keys[at:at + shared])
            shared = int(differ[0]) if len(differ) else shared
            if shared < len(child.keys):
                upper = _Node(child.keys[:shared], at, child.least, child.group)
                upper.most = child.most
                upper.children[int(child.keys[shared])] = child
                child.keys, child.above = child.keys[shared:], at + shared
                node.children[int(keys[at])] = child = upper
            node, at = child, at + shared


def _join_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all similar sets with equal ``pivot``, ``part`` and ``block``."""

    def join(table: pa.Table) -> pa.Table:
        names = table.column("set").to_pylist()
        tree = PrefixTree(percent, table.column("known").to_pylist())
        keys = table.column("keys").combine_chunks()
        bounds, flat = keys.offsets.to_numpy(), keys.values.to_numpy()
        found = [(names[k], names[other]) for k in range(len(names))
                 for other in tree.links(k, flat[bounds[k]:bounds[k + 1]])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return (members.join(sets, "set").groupBy("pivot", "part", "block")
            .applyInArrow(join, "a long, b long"))


def _link_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links whose components are those of all similar sets that share a ``pivot``.

    A crowd of more than ``GROUP_SIZE`` n-grams is dealt out in parts, each joined by itself with
    the pivot.  Sets that this leaves outside the crowd's largest group then meet every part.
    """
    crowds = (members.groupBy("pivot").agg(F.sum("n").alias("total"))
              .where(F.col("total") > GROUP_SIZE)
              .select("pivot", F.ceil(F.col("total") / GROUP_SIZE).alias("parts"))).checkpoint()
    dealt = (members.join(crowds, "pivot", "left")
             .withColumn("part", F.pmod("set", F.coalesce("parts", F.lit(1)))))
    pivots = (members.where("set = pivot").join(crowds, "pivot")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .where("part != pmod(set, parts)"))
    columns = ["pivot", "part", F.lit(0).alias("block"), "set", F.col("set").alias("known")]
    links = _join_groups(dealt.select(columns).unionAll(pivots.select(columns)), sets,
                         percent).checkpoint()
    if crowds.isEmpty():
        return links

    groups = connected_components(links, "a", "b").checkpoint()
    crowd = (dealt.where("parts IS NOT NULL").join(groups.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("known", F.coalesce("component", "set")))
    home = (crowd.groupBy("pivot", "known").agg(F.sum("n").alias("total"))
            .groupBy("pivot").agg(F.max_by("known", "total").alias("home")))
    apart = crowd.join(home, "pivot").where("known != home")
    blocks = apart.groupBy("pivot").agg(F.ceil(F.sum("n") / GROUP_SIZE).alias("blocks"))
    apart = apart.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    every = (crowd.join(blocks, "pivot")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    visits = apart.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["pivot", "part", "block", "set", "known"]
    return links.unionAll(
        _join_groups(every.select(columns).unionAll(visits.select(columns)).distinct(), sets, percent))


def _promising(shared: DataFrame, percent: int) -> DataFrame:
    """``(pivot, set, n, slot)``: where each set has to look for similar ones.

    ``shared`` has the first n-grams of each set that others share, with a pivot for each n-gram.
    A similar set has at least ``percent`` hundredths of the size, which bounds from below how many of
    these a pair has in common.  Both may pass over the pivots of fewer than half as many.
    """
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 20)
    of_set = Window.partitionBy("set")
    met = (shared.groupBy("pivot", "set", "n", "slot").agg(F.count("*").alias("grams"))
           .withColumn("total", F.sum("grams").over(of_set))
           .withColumn("passed", F.sum("grams").over(of_set.orderBy("grams", "pivot")))
           .where((F.col("total") >= least) & (2 * F.col("passed") >= least))
           .select("pivot", "set", "n", "slot").checkpoint())
    several = met.groupBy("pivot").count().where("count > 1").select("pivot")
    return met.join(several, "pivot").checkpoint()


def similar_documents(documents: DataFrame, words: int = 4, percent: int = 85,
                      id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)``: groups of documents joined by similar n-gram sets.

    Two documents are linked if their sets share at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest id that links reach.  ASCII letters are lower-cased and words
    parted by ASCII white space; fewer words than an n-gram count as one.  Null and wordless texts have
    an empty set, are linked with nothing and keep their own id.  Repeated rows give one row each.
    """
    spark = documents.sparkSession
    work_root(spark)
    classes = spark.sparkContext.broadcast(_frequency_classes(documents, words, text))

    def begin(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in tb.chunks(batch.column(1)):
            found = list(_ordered_sets(chunk, words, classes.value))
            sizes = [len(keys) for keys in found]
            yield {"id": batch.column(0).slice(chunk.first, chunk.rows), "n": sizes,
                   "set": pa.array([_set_name(keys) if len(keys) else None for keys in found],
                                   pa.int64()),
                   "start": pa.array([_first_grams(keys, percent) for keys in found],
                                     pa.list_(pa.int64()))}

    kind = documents.schema[id_col].dataType.simpleString()
    read = tb.map_batches(documents.select(id_col, text),
                          f"id {kind}, n long, set long, start array<long>", begin).checkpoint()
    # One document stands for all with an equal set.
    different = (read.where("set IS NOT NULL").groupBy("set")
                 .agg(F.min(F.struct("id", "n", "start")).alias("first"))
                 .select("set", "first.*"))
    starts = different.select("set", "n", _slot("id"), F.explode("start").alias("key"))
    pivots = (starts.groupBy("key").agg(F.min("set").alias("pivot"), F.max("set").alias("last"))
              .where("pivot != last").select("key", "pivot"))
    members = _promising(starts.join(pivots, "key"), percent)
    wanted = np.zeros(_FILTER_BITS, bool)
    wanted[members.select("slot").distinct().toPandas().slot.to_numpy(int)] = True
    wanted = spark.sparkContext.broadcast(wanted)

    def whole(batch: pa.RecordBatch) -> Iterator[dict]:
        chosen = batch.filter(pa.array(wanted.value[batch.column(1).to_numpy()]))
        for chunk in tb.chunks(chosen.column(0)):
            found = [k for k in _ordered_sets(chunk, words, classes.value) if len(k)]
            yield {"set": pa.array([_set_name(keys) for keys in found], pa.int64()),
                   "keys": pa.array(found, pa.list_(pa.int64()))}

    sets = tb.map_batches(documents.select(text, _slot(id_col)), "set long, keys array<long>", whole)
    groups = connected_components(_link_sets(members, sets, percent), "a", "b")
    named = (read.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("first_id"))
             .join(groups.withColumnRenamed("node", "set"), "set", "left")
             .select("set", "first_id", F.coalesce("component", "set").alias("component")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (read.join(named.join(least, "component").select("set", "component_id"), "set", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
