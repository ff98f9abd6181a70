"""Pseudo-likelihood of texts under a small bidirectional network.

Every token is masked in turn and predicted from the words on both sides of it.  The sum of the
log-probabilities is the document's pseudo-log-likelihood: low for gibberish, high for text like
the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import words as W
from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

CLASSES, MEMBERS = 32, 32  # predicted tokens: every class has as many
VOCABULARY = CLASSES * MEMBERS
FREQUENT = 768  # words with a token of their own; on the others, all words share by their counts
SHARED = 256  # embeddings that the words without their own share
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
BATCH = 4096
LEAST_SHARD = 1_000_000  # tokens that one copy of the network learns from, or more for a large network:
PER_EMBEDDING = 200
SLICE = 1024  # weights that are averaged together


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, given by its hash, occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, _ in W.column_words(pc.utf8_lower(pc.fill_null(batch.column(0), ""))):
                word, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def known_words(tokens: int) -> int:
    """How many words have an embedding of their own in a corpus of so many tokens.

    The number grows with the corpus, but slower than it, so that the network fits a task at any size.
    """
    return max(FREQUENT, int(16 * tokens ** (1 / 3)))


def frequent_words(counts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` most frequent words and their counts, most frequent first."""
    top = counts.orderBy(F.desc("n"), "word").limit(n).toArrow()
    return top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()


def shared_token_sizes(counts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How many words of the corpus fall on each token that rare words share; 0 for other tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY, dtype=np.int64)
        for batch in batches:
            ids = token_ids(batch.column(0).to_numpy().view(np.uint64), frequent)
            np.add.at(total, ids, batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(VOCABULARY)), pa.array(total)], ["token", "n"])

    found = counts.select("word", "n").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(VOCABULARY, dtype=np.int64)
    sizes[found["token"].to_numpy()] = found["n"].to_numpy()
    sizes[token_ids(frequent, frequent)] = 0
    return sizes


def rare_word_counts(docs: DataFrame, counts: DataFrame, frequent: np.ndarray, shared: np.ndarray) -> DataFrame:
    """(text_key, rarity): the mean logarithm of the corpus counts of a text's rare words.

    A mean is the same for one copy of a text and for many, so copies need not be told apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a, b, hashes, rows in W.column_words(pc.utf8_lower(pc.fill_null(batch.column(1), ""))):
                rare = shared[token_ids(hashes, frequent)] > 0
                key = np.repeat(keys[a:b], np.diff(rows))[rare]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(hashes[rare].view(np.int64))], ["text_key", "word"])

    words = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, "text_key bigint, word bigint")
    logs = counts.select("word", F.log("n").alias("log_n")).hint("shuffle_hash")
    return words.join(logs, "word").groupBy("text_key").agg(F.avg("log_n").alias("rarity"))


def token_ids(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A token for each word: its own if it is frequent, or one shared by rare words."""
    ids = FREQUENT + (hashes >> np.uint64(40)).astype(np.int64) % (VOCABULARY - FREQUENT)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        ids = np.where(frequent[at] == hashes, at, ids)
    # Spread neighbours over the classes, so that no class holds only shared tokens.
    return ids % CLASSES * MEMBERS + ids // CLASSES


class Vocabulary:
    """The predicted token and the embedding of every word.

    ``words`` are the most frequent ones, in that order; each has its own embedding.  A rare word is seldom
    trained, so its embedding moves in larger steps (``gain``).
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words = words[order]
        self.frequent = np.sort(words[:FREQUENT])
        self.tokens = token_ids(self.words, self.frequent)
        self.size = len(words) + SHARED
        self.edge = self.size  # stands for the places before and after a text
        self.gain = np.ones(self.size + 1, dtype=np.float32)
        if len(words) > FREQUENT:
            self.gain[: len(words)] = np.maximum(1, counts[FREQUENT] / counts[order]) ** 0.5

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token and embedding number of each word."""
        if not len(self.words):
            return token_ids(hashes, self.words), (hashes >> np.uint64(20)).astype(np.int64) % SHARED
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        tokens = self.tokens[places]
        rare = np.flatnonzero(self.words[places] != hashes)
        tokens[rare] = token_ids(hashes[rare], self.words[:0])
        places[rare] = len(self.words) + (hashes[rare] >> np.uint64(20)).astype(np.int64) % SHARED
        return tokens, places


def contexts(places: np.ndarray, rows: np.ndarray, edge: int) -> np.ndarray:
    """The embedding numbers at OFFSETS around each token of the same row, ``edge`` beyond its ends."""
    out = np.full((len(OFFSETS), len(places)), edge, dtype=np.int64)
    for k, offset in enumerate(OFFSETS):
        n = abs(offset)
        if offset < 0:
            out[k, n:] = places[:-n]
        else:
            out[k, :-n] = places[n:]
        for j in range(n):  # what came from another row
            at = rows[:-1] + j if offset < 0 else rows[1:] - 1 - j
            out[k, at[(at >= rows[:-1]) & (at < rows[1:])]] = edge
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_share(x: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The logarithm of one softmax value of each row."""
    x -= x.max(axis=1, keepdims=True)
    own = x[np.arange(len(x)), of]
    return own - np.log(np.exp(x, out=x).sum(axis=1))


class Network:
    """Embeddings by place in the window, one hidden layer, and a softmax in two steps: class, member."""

    def __init__(self, flat: np.ndarray | None = None, seed: int = 3, embeddings: int = SHARED):
        shapes = {
            "to_class": (HIDDEN, CLASSES),
            "class_bias": (CLASSES,),
            "to_member": (CLASSES, HIDDEN, MEMBERS),
            "member_bias": (CLASSES, MEMBERS),
            "embed": (len(OFFSETS), embeddings + 1, HIDDEN),
        }
        size = sum(int(np.prod(s)) for s in shapes.values())
        if flat is None:
            flat = np.random.default_rng(seed).normal(0, 0.1, size)
        self.flat = flat.astype(np.float32)
        at = 0
        for name, shape in shapes.items():
            n = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + n].reshape(shape))  # views: training changes flat
            at += n

    def hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.embed[0][context[0]]
        for k in range(1, len(OFFSETS)):
            total += self.embed[k][context[k]]
        return np.tanh(total, out=total)

    def log_probabilities(self, context: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """log P(token | both sides) of every token."""
        out = np.zeros(len(ids), dtype=np.float64)
        for a in range(0, len(ids), 16 * BATCH):
            some = ids[a : a + 16 * BATCH]
            hidden = self.hidden(context[:, a : a + 16 * BATCH])
            group, member = some // MEMBERS, some % MEMBERS
            result = _log_share(hidden @ self.to_class + self.class_bias, group)
            order = np.argsort(group.astype(np.uint8), kind="stable")
            cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
            for c in range(CLASSES):
                at = order[cuts[c] : cuts[c + 1]]
                if len(at):
                    result[at] += _log_share(hidden[at] @ self.to_member[c] + self.member_bias[c], member[at])
            out[a : a + len(some)] = result
        return out

    def train(self, context: np.ndarray, ids: np.ndarray, rate: float, gain: np.ndarray) -> None:
        """One pass of gradient descent over the tokens, in small batches; ``gain`` scales the steps of embeddings."""
        narrow = np.uint16 if len(gain) <= 1 << 16 else np.uint32  # 16 bits sort in linear time
        for a in range(0, len(ids), BATCH):
            around, some = context[:, a : a + BATCH], ids[a : a + BATCH]
            n, place = len(some), np.arange(len(some))
            step = np.float32(rate * min(1.0, n / BATCH) / n)
            hidden = self.hidden(around)
            group, member = some // MEMBERS, some % MEMBERS
            error = _softmax(hidden @ self.to_class + self.class_bias)
            error[place, group] -= 1
            back = error @ self.to_class.T
            order = np.argsort(group.astype(np.uint8), kind="stable")
            cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
            for c in range(CLASSES):
                at = order[cuts[c] : cuts[c + 1]]
                if len(at):
                    inner = _softmax(hidden[at] @ self.to_member[c] + self.member_bias[c])
                    inner[np.arange(len(at)), member[at]] -= 1
                    back[at] += inner @ self.to_member[c].T
                    self.to_member[c] -= step * (hidden[at].T @ inner)
                    self.member_bias[c] -= step * inner.sum(axis=0)
            self.to_class -= step * (hidden.T @ error)
            self.class_bias -= step * error.sum(axis=0)
            back *= 1 - hidden * hidden
            back *= -step
            for k in range(len(OFFSETS)):
                order = np.argsort(around[k].astype(narrow), kind="stable")
                sorted_ids = around[k][order]
                new = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
                moved = sorted_ids[new]
                self.embed[k][moved] += np.add.reduceat(back[order], new) * gain[moved, None]


def _tokens(column: pa.Array, known: Vocabulary) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, tokens, contexts and row offsets, piece by piece."""
    for a, b, hashes, rows in W.column_words(pc.utf8_lower(pc.fill_null(column, ""))):
        tokens, places = known.look_up(hashes)
        yield a, b, tokens, contexts(places, rows, known.edge), rows


def train(docs: DataFrame, known: Vocabulary, tokens: int, rounds: int = 3, rate: float = 20.0) -> np.ndarray:
    """The network's weights after training on every document once.

    Each round takes its share of the documents and deals them, by their hash and in its order, to shards
    whose number depends on ``tokens``, the size of the corpus.  So the weights are the same however
    the input is split.  A copy of the network learns from each shard; then every slice of what the copies
    learnt is averaged by their number of tokens, in as many tasks as there is work for.
    """
    flat = Network(embeddings=known.size).flat
    shards = 1 + tokens // rounds // max(LEAST_SHARD, PER_EMBEDDING * known.size)
    named = docs.select("text", F.xxhash64("doc_id", "text").alias("h"))

    for k in range(rounds):
        start = flat

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            network, seen = Network(start.copy(), embeddings=known.size), 0
            for batch in batches:
                for _, _, ids, around, _ in _tokens(batch.column(0), known):
                    if len(ids):
                        network.train(around, ids, rate, known.gain)
                        seen += len(ids)
            if seen:
                # What a copy learnt needs few digits, and embeddings of words that it never saw compress to nothing.
                learnt = (network.flat - start).astype(np.float16)
                slices = [learnt[i : i + SLICE].tobytes() for i in range(0, len(learnt), SLICE)]
                n = len(slices)
                shard = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n)), pa.array(np.full(n, shard)), pa.array(np.full(n, seen)), pa.array(slices)],
                    ["slice", "shard", "tokens", "learnt"],
                )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, seen = {}, {}
            for batch in batches:
                for at, n, weights in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                    part = np.frombuffer(weights.as_buffer(), dtype=np.float16).astype(np.float64) * n
                    sums[at] = sums[at] + part if at in sums else part
                    seen[at] = seen.get(at, 0) + n
            means = [(sums[at] / seen[at]).astype(np.float32).tobytes() for at in sums]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], ["slice", "learnt"])

        part = named.where(F.pmod("h", F.lit(rounds)) == k).repartition(shards, "h").sortWithinPartitions("h").select("text")
        copies = part.mapInArrow(run, "slice bigint, shard bigint, tokens bigint, learnt binary")
        ordered = copies.repartition("slice").sortWithinPartitions("slice", "shard")
        means = ordered.mapInArrow(merge, "slice bigint, learnt binary").orderBy("slice").collect()
        if means:
            flat = start + np.frombuffer(b"".join(bytes(r["learnt"]) for r in means), dtype=np.float32)
    return flat


def score(spark: SparkSession, docs: DataFrame, rounds: int = 3) -> DataFrame:
    """(doc_id, tokens, log_likelihood, per_token) of every whole text, by a network trained on ``docs``.

    log_likelihood sums the log-probability of each word given the two words on either side.  For
    a rare word it is that of the token it shares, times the word's share of all words on that token.
    The scores depend on the documents only, not on how they are split among tasks.
    Null and empty texts have no tokens, a sum of 0 and a null mean.
    """
    counts = stored(spark, word_counts(docs), "word-counts")
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    known = Vocabulary(*frequent_words(counts, known_words(tokens)))
    shared = shared_token_sizes(counts, known.frequent)
    weights = train(docs, known, tokens, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, log_size = Network(weights, embeddings=known.size), np.log(np.maximum(shared, 1))
        for batch in batches:
            n, rare, sums = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            for a, b, ids, around, rows in _tokens(batch.column(1), known):
                total = np.concatenate(([0.0], np.cumsum(network.log_probabilities(around, ids) - log_size[ids])))
                seldom = np.concatenate(([0], np.cumsum(shared[ids] > 0)))
                n[a:b], sums[a:b], rare[a:b] = np.diff(rows), total[rows[1:]] - total[rows[:-1]], seldom[rows[1:]] - seldom[rows[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n), pa.array(rare), pa.array(sums)], ["doc_id", "text_key", "tokens", "rare", "total"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"doc_id {kind}, text_key bigint, tokens bigint, rare bigint, total double"
    )
    found = found.join(rare_word_counts(docs, counts, known.frequent, shared), "text_key", "left")
    total = F.col("total") + F.coalesce(F.col("rare") * F.col("rarity"), F.lit(0.0))
    return found.select("doc_id", "tokens", total.alias("log_likelihood"), F.when(F.col("tokens") > 0, total / F.col("tokens")).alias("per_token"))
