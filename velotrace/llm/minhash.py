"""MinHash fingerprints of texts and near duplicates found through their bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import words as W
from velotrace.llm.components import components
from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

PERMUTATIONS = 128
EMPTY = 0xFFFF


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of universal hash functions h -> (a h + b) mod 2**64, a odd."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return a, rng.integers(0, 1 << 63, count, dtype=np.uint64)


def signatures(column: pa.Array, shingle_words: int = 5, count: int = PERMUTATIONS) -> np.ndarray:
    """One row of ``count`` 16-bit values per text: the least hash of its shingles, top bits mixed.

    The share of equal values of two rows estimates the Jaccard similarity of their sets of word
    shingles.  A text without words has only the value EMPTY.
    """
    out = np.full((len(column), count), EMPTY, dtype=np.uint16)
    factors, terms = permutations(count)
    for a, _, hashes, rows in W.column_words(column):
        bags, bounds = W.shingles(hashes, rows, shingle_words)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        cuts = bounds[:-1][full]
        moved = np.empty_like(bags)
        for k in range(count):
            np.multiply(bags, factors[k], out=moved)
            np.add(moved, terms[k], out=moved)
            least = np.minimum.reduceat(moved, cuts)
            out[a + full, k] = W.mixed(least) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values of each pair of signatures."""
    return (a == b).mean(axis=1)


def as_hex(rows: np.ndarray) -> pa.Array:
    """Each signature as a string of hex digits, four for a value."""
    width = rows.shape[1] * 4
    text = rows.astype(">u2").tobytes().hex()
    return pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string())


def fingerprints(texts: DataFrame, shingle_words: int = 5, count: int = PERMUTATIONS) -> DataFrame:
    """(doc_id, fingerprint) for the columns doc_id and text; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = as_hex(signatures(batch.column(1), shingle_words, count))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def _bands(fingerprint: Column, rows: int, count: int) -> Column:
    width = 4 * rows
    return F.array(
        *[F.xxhash64(F.lit(i), F.substring(fingerprint, 1 + i * width, width)) for i in range(count // rows)]
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    band_rows: int = 5,
    group_bytes: int = 4_000_000,
) -> DataFrame:
    """(doc_id, component_id), one row per document: groups of documents linked by a Jaccard
    similarity of their sets of word shingles.

    Texts whose signatures agree in one band of ``band_rows`` values are candidates, and texts that
    candidates connect travel together, once, to the task that compares their shingle sets.  Where
    those are more than ``group_bytes`` of text, each band's texts travel by themselves, and a band
    that is still too large is dealt into parts of which every two meet.  So the number of Spark
    jobs doesn't depend on the size of a group, and no task holds more than a set amount of text
    (or two texts, if these are longer).

    component_id is the least doc_id that a document reaches.  Null text counts as empty; texts
    without words form one group.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"))
    # Comparing a short text costs about as much as a thousand bytes of a long one.
    weight = F.max(F.octet_length("text").cast("long") + 1000)
    distinct = stored(spark, keyed.groupBy("node").agg(F.min("doc_id").alias("least"), weight.alias("weight")), "distinct-texts")

    marked = fingerprints(keyed.select(F.col("node").alias("doc_id"), "text"), shingle_words)
    marked = stored(
        spark, marked.select(F.col("doc_id").alias("node"), _bands(F.col("fingerprint"), band_rows, PERMUTATIONS).alias("bands")), "bands"
    )
    banded = marked.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last")
    members = stored(spark, banded.join(shared.select("band", "lead"), "band").distinct(), "band-members")

    groups = _compared_together(spark, members, distinct, group_bytes)
    chosen = groups.join(distinct.select("node", "least"), "node")
    texts = keyed.join(chosen, (keyed["node"] == chosen["node"]) & keyed["doc_id"].eqNullSafe(chosen["least"]))
    links = _links(texts.select("group", keyed["node"], "text"), shingle_words, similarity)

    roots = components(spark, links).withColumnRenamed("root", "top")
    named = distinct.join(roots, "node", "left").select("node", "least", F.coalesce("top", "node").alias("top"))
    first = named.groupBy("top").agg(F.min("least").alias("component_id"))
    classes = named.join(first, "top").select("node", "component_id")
    return keyed.select("doc_id", "node").join(classes, "node").select("doc_id", "component_id")


def _compared_together(spark: SparkSession, members: DataFrame, distinct: DataFrame, group_bytes: int) -> DataFrame:
    """(group, node): every two texts of a band (band, node, lead) are in at least one common group."""
    found = components(spark, members.select(F.col("node").alias("a"), F.col("lead").alias("b")))
    reach = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    weighed = reach.join(distinct.select("node", "weight"), "node")
    heavy = weighed.groupBy("root").agg((F.sum("weight") > group_bytes).alias("heavy"))
    placed = stored(spark, weighed.join(heavy, "root"), "candidate-groups")
    whole = placed.where("not heavy").select(F.xxhash64("root").alias("group"), "node")

    apart = members.join(placed.where("heavy").select("node", "weight"), "node")
    total = apart.groupBy("band").agg(F.sum("weight").alias("total"))
    parts = F.when(F.col("total") <= group_bytes, 1).otherwise(F.ceil(2 * F.col("total") / group_bytes)).cast("int")
    dealt = apart.join(total.select("band", parts.alias("parts")), "band").select(
        "band", "node", F.pmod(F.xxhash64("node"), "parts").alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    )
    meeting = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    return whole.unionByName(dealt.select(meeting.alias("group"), "node"))


def _links(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """(a, b): similar texts of each group, as many links as it takes to connect them."""

    def run(group: pa.Table) -> pa.Table:
        bags = []
        for _, _, hashes, rows in W.column_words(group.column("text")):
            found, bounds = W.shingles(hashes, rows, shingle_words)
            bags += [np.unique(found[x:y]) for x, y in zip(bounds, bounds[1:])]
        a, b = spanning_links(bags, similarity)
        return pa.table({"a": group.column("node").take(a), "b": group.column("node").take(b)})

    return texts.groupBy("group").applyInArrow(run, "a bigint, b bigint")


def spanning_links(bags: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar sets that connect all sets which chains of similar pairs connect.

    A set that was reached is compared with all sets not reached so far, so a large group of near
    copies takes few comparisons.
    """
    sizes = np.array([len(b) for b in bags], dtype=np.int64)
    items = np.unique(np.concatenate(bags), return_inverse=True)[1]
    own = np.split(items, np.cumsum(sizes)[:-1])
    left = np.arange(len(bags))
    marked = np.zeros(len(items) + 1, dtype=bool)
    links, reached = [], []
    while len(left):
        at = reached.pop() if reached else left[0]
        marked[own[at]] = True
        before = np.concatenate(([0], np.cumsum(marked[items])))
        marked[own[at]] = False
        ends = np.cumsum(sizes[left])
        common = before[ends] - before[ends - sizes[left]]
        near = common >= similarity * (sizes[left] + sizes[at] - common)
        if near.any():
            new = left[near]
            new = new[new != at]
            links += [(at, x) for x in new]
            reached += new.tolist()
            items = items[np.repeat(~near, sizes[left])]
            left = left[~near]
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
