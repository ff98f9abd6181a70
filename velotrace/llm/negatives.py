"""Hard negatives for contrastive training: rows of other labels that are nearly as close as a positive.

Scores are exact integer inner products.  They are computed in a residue number system: the components
are reduced modulo several small primes, the residue matrices are multiplied in float32, where their
products stay below 2**24 and so are exact, and the residues of the scores give back the signed scores
by Chinese remaindering.

Anchors and rows meet in blocks.  A task holds one block of anchors and reads one block of rows as a
sorted stream, keeping only the best rows of each window, so its memory doesn't grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

ANCHORS_A_BLOCK = 8_192
ROWS_A_BLOCK = 1_000_000
ROWS_AT_ONCE = 512  # rows multiplied with a block of anchors in one step
EXACT = 1 << 24  # float32 holds all whole numbers up to here
WIDEST = (1 << 63) // 100  # scores are compared as percentages in 64 bits


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with each component x of ``embedding`` as the whole number floor(scale x).

    Rows without a label or vector and rows with a missing or non-finite component are left out, and so
    are empty vectors and those so long that a score might not fit into 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scale * x.cast("double")) < F.sqrt(WIDEST / F.size("embedding")) - 1))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(fits)
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole.cast("array<int>").alias("vector"))


def _primes(dimensions: int) -> Iterator[int]:
    """Primes from the largest one whose centred residues keep a sum of products within EXACT."""
    half = math.isqrt(EXACT // dimensions)
    for p in range(2 * half + 1, 2, -2):
        if all(p % q for q in range(3, math.isqrt(p) + 1, 2)):
            yield p


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """x modulo p, from -(p - 1) / 2 to (p - 1) / 2."""
    return (x + p // 2) % p - p // 2


class Block:
    """A block of integer vectors with its residues, made for as many primes as were asked for."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.residues: dict[int, np.ndarray] = {}

    def modulo(self, p: int) -> np.ndarray:
        if p not in self.residues:
            self.residues[p] = _centred(self.vectors, p).astype(np.float32)
        return self.residues[p]


def scores(a: Block, b: Block) -> np.ndarray:
    """The exact inner products of all vectors of ``a`` with all of ``b``, as int64.

    Mixed-radix digits are added prime by prime until the product of the primes covers every score
    with its sign.  With centred digits the sum is the signed score itself.
    """
    dimensions = a.vectors.shape[1]
    span = 2 * dimensions * a.largest * b.largest
    out, covered = np.zeros((len(a.vectors), len(b.vectors)), dtype=np.int64), 1
    for p in _primes(dimensions):
        products = (a.modulo(p) @ b.modulo(p).T).astype(np.int64)
        digit = _centred((products - out) % p * pow(covered, -1, p), p)
        # The last step may leave 64 bits on the way, but the sum is right again modulo 2**64.
        out += digit * np.int64((covered + (1 << 63)) % (1 << 64) - (1 << 63))
        covered *= p
        if covered > span:
            return out
    raise ValueError(f"vectors of {dimensions} components are too long for float32 residues")


class Best:
    """The ``count`` best rows of every search of one block of anchors, over a stream of row blocks."""

    def __init__(self, anchors: pa.Table, count: int, same_label: bool):
        searches = anchors["searches"].combine_chunks()
        self.block = Block(_matrix(anchors["vector"].combine_chunks()))
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        fields = searches.flatten()
        self.targets, self.low, self.high = (fields.field(i).to_numpy() for i in range(3))
        self.anchor = np.repeat(np.arange(len(self.ids)), np.diff(searches.offsets.to_numpy()))
        self.count, self.same_label = count, same_label
        self.least = self.low.copy()  # what a row must score to be among the best
        self.kept = [np.zeros(0, dtype=np.int64)] * 3  # search, score, vec_id
        self.pending: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Rows must come in ascending order of their ids, so that a later tie never wins."""
        found = scores(self.block, Block(vectors))
        usable = (self.labels[:, None] == labels) == self.same_label
        usable &= self.ids[:, None] != ids
        places = np.searchsorted(self.anchor, np.arange(len(self.ids) + 1))
        for turn in range(int(np.diff(places).max(initial=0))):
            search = (places[:-1] + turn)[places[:-1] + turn < places[1:]]
            of = found if len(search) == len(found) else found[self.anchor[search]]
            open_ = usable if len(search) == len(found) else usable[self.anchor[search]]
            hit, row = np.nonzero(open_ & (of >= self.least[search, None]) & (of <= self.high[search, None]))
            self.pending.append((search[hit], of[hit, row], ids[row]))
            self.waiting += len(hit)
        if self.waiting > max(len(self.kept[0]), 100_000):
            self.merge()

    def merge(self) -> None:
        search, score, row = (np.concatenate(parts) for parts in zip(self.kept, *self.pending))
        order = np.lexsort((row, -score, search))
        search, score, row = search[order], score[order], row[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        top = rank < self.count
        self.kept = [search[top], score[top], row[top]]
        last = rank == self.count - 1
        self.least[search[last]] = score[last] + 1
        self.pending, self.waiting = [], 0

    def result(self) -> pa.RecordBatch:
        self.merge()
        search, score, row = self.kept
        columns = [self.ids[self.anchor[search]], self.targets[search], row, score]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "target", "vec_id", "score"])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _best_rows(spark: SparkSession, rows: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """(anchor_id, target, vec_id, score, rank): the ``count`` best rows for each search of an anchor.

    ``anchors`` has, besides the columns of ``rows``, ``searches``: structs of a target and the lowest and
    highest score that count for it.  Vectors of different lengths never meet.
    """
    across = max(1, -(-anchors.count() // ANCHORS_A_BLOCK))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = max(-(-rows.count() // ROWS_A_BLOCK), -(-tasks // across))
    none = F.lit(None).cast(anchors.schema["searches"].dataType)

    def dealt(df: DataFrame, column: Column, row: Column) -> DataFrame:
        return df.select(F.size("vector").alias("length"), column.alias("column"), row.alias("row"), "searches", "vec_id", "label", "vector")

    def numbered(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    met = dealt(anchors, numbered(across), every(down)).unionByName(
        dealt(rows.withColumn("searches", none), every(across), numbered(down))
    )
    block = ["length", "column", "row"]
    met = met.repartition(across * down, *block).sortWithinPartitions(*block, F.col("searches").isNull(), "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, anchor_rows, best = None, [], None
        for batch in batches:
            ids = np.stack([batch.column(i).to_numpy() for i in range(3)] + [batch.column(3).is_null().to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, key, is_row = batch.slice(start, end - start), tuple(ids[:3, start]), ids[3, start]
                if key != now:
                    if best:
                        yield best.result()
                    now, anchor_rows, best = key, [], None
                if not is_row:
                    anchor_rows.append(part)
                    continue
                if anchor_rows and not best:
                    best = Best(pa.Table.from_batches(anchor_rows), count, same_label)
                for i in range(0, part.num_rows if best else 0, ROWS_AT_ONCE):
                    some = part.slice(i, ROWS_AT_ONCE)
                    best.add(some.column(4).to_numpy(), some.column(5).to_numpy(), _matrix(some.column(6)))
        if best:
            yield best.result()

    found = met.mapInArrow(run, "anchor_id bigint, target bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and positive the best-scoring rows of other labels within a window below the positive.

    ``rows`` are those of :func:`quantised`, with distinct vec_id; ``is_anchor`` says which of them are
    anchors.  The positives of an anchor are its ``positives`` best other rows of the same label.
    Negatives score from ``percent[0]`` to ``percent[1]`` percent of the positive; a positive with a score
    below 0 has none.  Higher scores come first, and of equal ones the smaller vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = stored(spark, rows, "vectors")
    anchors = rows.where(is_anchor)

    def search(*fields: Column) -> Column:
        return F.struct(*[f.cast("bigint").alias(n) for f, n in zip(fields, ("target", "low", "high"))])

    everything = F.array(search(F.lit(0), F.lit(-WIDEST), F.lit(WIDEST)))
    near = _best_rows(spark, rows, anchors.withColumn("searches", everything), positives, same_label=True)
    near = stored(spark, near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole-number division: a double can't hold every 64-bit score.
    low = F.expr(f"(positive_score * {percent[0]} + 99) div 100")
    high = F.expr(f"positive_score * {percent[1]} div 100")
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(search(F.col("positive_id"), low, high)).alias("searches")
    )
    found = _best_rows(spark, rows, anchors.join(windows, "vec_id"), negatives, same_label=False)
    return found.withColumnsRenamed({"target": "positive_id", "vec_id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor_id", "positive_id"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
