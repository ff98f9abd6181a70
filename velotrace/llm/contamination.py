"""Find benchmark items inside documents and take the documents that hold them out of a corpus.

Windows of an item's size are taken from each text, fingerprinted with SimHash and looked up
among the items of that size; a text shorter than the item is one window.  With ``max_bits + 1`` blocks per fingerprint, two fingerprints
within ``max_bits`` bits agree in at least one block, so the lookup by blocks misses none of
them.  The weighted Jaccard similarity of the word shingles then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from velotrace.llm import words as W
from velotrace.llm.simhash import majority_bits
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

BLOCK_BYTES = 20_000_000  # text of the benchmark items that are sent to the tasks at once

# Letters and digits stay, other ASCII characters separate words.
LETTERS = np.full(256, 0x20, dtype=np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum():
        LETTERS[_c] = _c


def _plain_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Like ``words.column_words``, in lower case and without punctuation."""
    text, offsets = W.text_buffer(pc.utf8_lower(pc.fill_null(column, "")))
    for a, b in W.pieces(offsets):
        part = LETTERS[text[offsets[a] : offsets[b]]]
        starts, ends, rows = W.word_spans(part, offsets[a : b + 1] - offsets[a])
        yield a, b, W.word_hashes(part, starts, ends), rows


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight over joint weight of two bags of shingles."""
    shared = sum(min(n, b[k]) for k, n in a.items())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class Items:
    """Benchmark items by their number of words, ready to be compared with windows of a text."""

    def __init__(self, ids: list, texts: list[str | None], shingle_words: int, similarity: float, max_bits: int):
        self.similarity, self.max_bits = similarity, max_bits
        self.by_length: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        found = [(a, h, rows) for a, _, h, rows in _plain_words(pa.array(texts, pa.string()))]
        for a, hashes, rows in found:
            for k, count in enumerate(np.diff(rows)):
                if count:
                    own = hashes[rows[k] : rows[k + 1]]
                    length = min(shingle_words, int(count))
                    bag, _ = W.shingles(own, np.array([0, count]), length)
                    self.by_length[length][len(bag)].append((ids[a + k], bag))
        self.sizes = {}
        for length, sizes in self.by_length.items():
            for size, items in sizes.items():
                prints = majority_bits(np.concatenate([bag for _, bag in items]), np.full(len(items), size))
                index = defaultdict(set)
                for i, value in enumerate(prints.tolist()):
                    for key in self._keys(value):
                        index[key].add(i)
                bags = [(item, Counter(bag.tolist())) for item, bag in items]
                self.sizes[length, size] = prints.tolist(), dict(index), bags, np.unique(np.concatenate([b for _, b in items]))
        self.known = {
            length: np.unique(np.concatenate([bag for items in sizes.values() for _, bag in items]))
            for length, sizes in self.by_length.items()
        }
        self.by_length = None

    def _keys(self, value: int) -> Iterator[tuple[int, int]]:
        cuts = [64 * i // (self.max_bits + 1) for i in range(self.max_bits + 2)]
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
            yield i, value >> low & ((1 << high - low) - 1)

    def near(self, length: int, size: int, window: np.ndarray, value: int) -> Iterator[tuple[object, float]]:
        """Items of this size whose fingerprint and shingles are close to the window's."""
        prints, index, bags, _ = self.sizes[length, size]
        candidates = set().union(*(index.get(key, ()) for key in self._keys(value)))
        bag = None
        for i in candidates:
            if (prints[i] ^ value).bit_count() <= self.max_bits:
                bag = bag or Counter(window.tolist())
                likeness = weighted_similarity(bag, bags[i][1])
                if likeness >= self.similarity:
                    yield bags[i][0], likeness

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, object, float]]:
        """(row, item, similarity) of windows in one piece of text.

        Sliding a window to the right until it begins with a shingle of some item, or to the left
        until it ends with one, never takes a shared shingle out of it; at an end of the text it
        stops.  So only windows that begin or end at such a shingle or at an end of the text are
        looked at, and only those with enough such shingles.  A text shorter than the item is
        compared as a whole.
        """
        for length, known in self.known.items():
            counts = np.diff(rows)
            whole = np.flatnonzero(counts >= length)
            if not len(whole):
                continue
            bags, bounds = W.shingles(hashes, rows, length)
            table = np.zeros(1 << 20, dtype=bool)
            table[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(table[bags >> np.uint64(44)])
            hits = maybe[np.isin(bags[maybe], known)]
            if not len(hits):
                continue
            for (own, size), (_, _, _, members) in self.sizes.items():
                if own != length:
                    continue
                at = hits[np.isin(bags[hits], members)]
                row = np.searchsorted(bounds, at, side="right") - 1
                last = np.maximum(bounds[row + 1] - size, bounds[row])
                starts = np.unique(np.concatenate((np.minimum(at, last), np.maximum(at - size + 1, bounds[row]))))
                row = np.searchsorted(bounds, starts, side="right") - 1
                ends = np.minimum(starts + size, bounds[row + 1])
                inside = np.searchsorted(at, ends) - np.searchsorted(at, starts)
                fits = inside * (1 + self.similarity) >= (size + ends - starts) * self.similarity - 1e-9
                starts, row, widths = starts[fits], row[fits], (ends - starts)[fits]
                if not len(starts):
                    continue
                cuts = np.concatenate(([0], np.cumsum(widths)))
                windows = bags[np.repeat(starts - cuts[:-1], widths) + np.arange(cuts[-1])]
                prints = majority_bits(windows, widths).tolist()
                for k, value in enumerate(prints):
                    for item, likeness in self.near(length, size, windows[cuts[k] : cuts[k + 1]], value):
                        yield int(row[k]), item, likeness


def _item_blocks(benchmark: DataFrame, *how) -> Iterator[Items]:
    """The benchmark in blocks of bounded text size."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = part.collect()
        if rows:
            yield Items([r[0] for r in rows], [r[1] for r in rows], *how)


def leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, max_bits: int = 20
) -> DataFrame:
    """(doc_id, item_id, similarity): the benchmark items found in each document.

    Similarity is that of the best window.  Words are runs of letters and digits in lower case;
    an item with fewer than ``shingle_words`` words is one shingle.  Null and empty texts hold
    nothing and empty items are never found.  Repeated documents give repeated rows.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, similarity double"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], kinds)
    for items in _item_blocks(benchmark, shingle_words, similarity, max_bits):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple, float] = {}
                for a, _, hashes, rows in _plain_words(batch.column(1)):
                    for row, item, likeness in items.search(hashes, rows):
                        best[a + row, item] = max(likeness, best.get((a + row, item), 0.0))
                ids = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([i for _, i in best]).cast(item_type), pa.array(list(best.values()), pa.float64())],
                    ["doc_id", "item_id", "similarity"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, kinds))
    return found


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, max_bits: int = 20
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for items in _item_blocks(benchmark, shingle_words, similarity, max_bits):
        at = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch], items=items, at=at) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for a, _, hashes, rows in _plain_words(batch.column(at)):
                    for row, _, _ in items.search(hashes, rows):
                        clean[a + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
