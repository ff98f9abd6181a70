"""Near duplicates by SimHash: fingerprints linked at a small bit distance through BK-trees.

A BK-tree keeps each fingerprint below a parent, in the branch of its Hamming distance to that
parent.  A search for all fingerprints within ``radius`` follows only the branches whose number
lies within ``radius`` of the distance to the node at hand, since by the triangle inequality no
other branch can hold a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm.components import components
from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

SEED = 42
LANES = np.uint64(0x0101010101010101)
SHARD_ROWS = 200_000  # a tree task takes whole shards until it holds this many rows
FRONTIER_ROWS = 250_000  # searches that go down the trees together
SPLIT_ROWS = 20_000  # a shard with more fingerprints is cut again by its other bits


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, A-Z lower-cased, joined by single spaces."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0)).tolist()
    ends = (ends - 1).tolist()[min(size, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    return [digest(line[s:e], SEED) for s, e in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row, the 64-bit word whose bits are set in over half of the row's hashes.

    Eight bit positions are counted at once in the eight bytes of a word, in runs of at most
    255 hashes so that no byte overflows.
    """
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    runs = -(-sizes // 255)
    run_rows = np.concatenate(([0], np.cumsum(runs)))
    row_starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    within = np.arange(run_rows[-1]) - np.repeat(run_rows[:-1], runs)
    cuts = np.repeat(row_starts, runs) + 255 * within
    bits = np.zeros(len(full), dtype=np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LANES, cuts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), run_rows[:-1])
        for byte in range(8):
            bits |= (2 * sums[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + k)
    out[full] = bits
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) of every row: its 64-bit SimHash as a signed long.

    Null text counts as empty; a text without words has fingerprint zero.  Only the columns
    doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, held, counts, total = [], [], [], 0

            def close():
                flat = np.concatenate(held) if held else np.zeros(0, np.uint64)
                bits.append(majority_bits(flat, np.array(counts, dtype=np.int64)))
                held.clear()
                counts.clear()

            for value in batch.column(1):
                hashes = shingle_hashes(value.as_py() or "", shingle_words)
                held.append(np.array(hashes, dtype=np.uint64))
                counts.append(len(hashes))
                total += len(hashes)
                if total > 500_000:
                    close()
                    total = 0
            close()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(bits).view(np.int64))], ["doc_id", "bits"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def _first_of_each(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by (a, b) keeping their order, and mark the first of each pair."""
    order = np.lexsort((b, a))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    return order, new


class ShardTrees:
    """One BK-tree for each shard of sorted (shard, fingerprint) rows, built level by level."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        n = len(prints)
        new = np.ones(n, dtype=bool)
        new[1:] = shards[1:] != shards[:-1]
        self.root = np.flatnonzero(new)[np.cumsum(new) - 1]
        parent, edge = np.full(n, -1), np.zeros(n, dtype=np.int64)
        rest = np.flatnonzero(~new)
        at = self.root[rest]
        while len(rest):
            distance = np.bitwise_count(prints[rest] ^ prints[at]).astype(np.int64)
            order, first = _first_of_each(at, distance)
            rest, at, distance = rest[order], at[order], distance[order]
            node = rest[first]
            parent[node], edge[node] = at[first], distance[first]
            at = node[np.cumsum(first) - 1]
            rest, at = rest[~first], at[~first]
        self.child = np.flatnonzero(parent >= 0)
        self.key = parent[self.child] * 65 + edge[self.child]
        order = np.argsort(self.key, kind="stable")
        self.child, self.key = self.child[order], self.key[order]

    def matches(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, tree row) within ``radius`` in the query's own shard, in blocks."""
        waiting = [(queries, self.root[queries])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER_ROWS:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.key, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.key, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            begin = np.repeat(low - np.cumsum(count) + count, count)
            if len(begin):
                waiting.append((np.repeat(query, count), self.child[begin + np.arange(len(begin))]))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The least row that each of n rows reaches over the pairs, by repeated halving of paths."""
    least = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = least[a], least[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := least[least], least):
                least = up
    return least


def _blocks(width: int, count: int) -> list[tuple[int, int]]:
    """(shift, bits) of ``count`` nearly equal blocks of a ``width``-bit word."""
    cuts = [width * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _keyed(prints: DataFrame, word: Column, width: int, count: int) -> DataFrame:
    """One row for each of ``count`` blocks of the low ``width`` bits of ``word``: block, value."""
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(word, shift).bitwiseAND(F.lit((1 << size) - 1)).alias("value"))
        for i, (shift, size) in enumerate(_blocks(width, count))
    ]
    return prints.select("*", F.inline(F.array(*keys)))


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` blocks, so
    each shard holds the fingerprints that share one block's value and gets one BK-tree.  A shard
    of more than SPLIT_ROWS fingerprints is cut again in the same way by its remaining bits.
    Trees and their queries meet in the task of the shard.  From each shard only a spanning forest
    of its links comes back, never all pairs of a dense group.
    """
    if 64 % (radius + 1):
        raise ValueError("radius + 1 must divide 64")
    size = 64 // (radius + 1)
    keyed = _keyed(prints.select("bits"), F.col("bits"), 64, radius + 1)
    crowded = keyed.groupBy("block", "value").count().where(F.col("count") > SPLIT_ROWS).select("block", "value")
    plain = keyed.join(crowded, ["block", "value"], "left_anti").select("bits", F.xxhash64("block", "value").alias("shard"))
    # Rotate the shared block to the low end and shift it out: the other 64 - size bits are left.
    others = F.expr(
        f"shiftrightunsigned(shiftrightunsigned(bits, block * {size})"
        f" | if(block = 0, 0L, shiftleft(bits, 64 - block * {size})), {size})"
    )
    shared = keyed.join(crowded, ["block", "value"], "left_semi").select(
        "bits", F.struct("block", "value").alias("outer"), others.alias("others")
    )
    cut = _keyed(shared, F.col("others"), 64 - size, radius + 1).select(
        "bits", F.xxhash64("outer", "block", "value").alias("shard")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            trees = ShardTrees(shards, prints)
            least = _forest(len(prints), trees.matches(np.arange(len(prints)), radius))
            moved = np.flatnonzero(least != np.arange(len(prints)))
            return pa.RecordBatch.from_arrays(
                [pa.array(prints[x].view(np.int64)) for x in (moved, least[moved])], ["a", "b"]
            )

        shards, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            prints = np.concatenate((prints, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
            shards = np.concatenate((shards, batch.column(1).to_numpy(zero_copy_only=False)))
            if len(shards) >= SHARD_ROWS:
                end = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on
                if end:
                    yield edges(shards[:end], prints[:end])
                    shards, prints = shards[end:], prints[end:]
        if len(shards):
            yield edges(shards, prints)

    return (
        plain.unionByName(cut)
        .repartition("shard")
        .sortWithinPartitions("shard", "bits")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is
    the smallest doc_id reachable over links, the document itself included.  Null and empty texts
    have fingerprint zero and link like any other.  Repeated rows give repeated rows; a null
    doc_id stays null and is never chosen as component_id unless the whole component has none.
    """
    marked = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = components(spark, links(distinct, max_bits))
    classes = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    first = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(first, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each group stays.

    All columns are kept.  Rows that repeat a kept doc_id are reduced to one; rows without a
    doc_id cannot be told apart and stay.
    """
    found = stored(spark, near_duplicates(spark, docs, shingle_words, max_bits), "near-duplicates")
    ids = found.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows")
    )
    rest = docs.join(ids.where("not stays").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(spark, ids.where("stays and rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return rest
    twice = rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(twice)
