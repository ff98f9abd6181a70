"""Toxicity scores of texts whose insults may be disguised.

A disguised word is taken as a noisy copy of a plain one: letters replaced by digits and signs,
spelt with gaps, or stretched.  A character model of the corpus picks the most likely plain
word by a Viterbi search over the possible letters, and the restored text is scored by the word
beginnings that mark toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import words as W
from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Signs that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
SIGNS = re.escape("".join(LOOKALIKES))
# A word with a sign inside or before letters; single letters in a row; a letter three times.
DISGUISED = re.compile(
    rf"(?<![\w{SIGNS}])(?=[\w{SIGNS}]{{3}})[{SIGNS}]*[^\W\d_]+[{SIGNS}]+[^\W_][\w{SIGNS}]*"
    rf"|(?<![\w{SIGNS}])[{SIGNS}]+[^\W\d_]{{2}}[\w{SIGNS}]*"
    rf"|(?<!\w)[^\W_](?:[ .\-_*][^\W_]){{2,}}(?!\w)"
    r"|\w*([^\W\d_])\1\1\w*"
)
WORDS = re.compile(r"[^\W\d_]+")
LETTERS = 28  # a-z, 26 for any other letter, 27 for a word's edge
PREFIXES = range(3, 9)
SWAP_COST = 1.0  # of reading a sign as a letter
BREAK_COST = 2.0  # of keeping a word break between letters that stand apart
KNOWN_GAIN = 6.0  # of reading a word that marks toxic documents
LONGEST = 30  # letters of one word; a run of letters that stand apart may hold any number of words
PIECE_CHARS = 1_000_000
KNOWN_WORDS = 200_000  # words whose marks a task remembers at a time
FEWEST_TOXIC = 3  # toxic documents that a mark must explain, whatever the size of the corpus
MAX_LABELLED = 200_000

CODES = np.full(256, 27, dtype=np.int64)
CODES[128:] = 26
for _c in range(26):
    CODES[ord("a") + _c] = CODES[ord("A") + _c] = _c


def character_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before), counted over the words of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            text, offsets = W.text_buffer(batch.column(0))
            for a, b in W.pieces(offsets):
                code = CODES[text[offsets[a] : offsets[b]]]
                total += np.bincount(code[:-2] * LETTERS**2 + code[1:-1] * LETTERS + code[2:], minlength=LETTERS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    table = np.full(LETTERS**3, 0.1)
    table[counts["gram"].to_numpy()] += counts["n"].to_numpy()
    table = table.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(table / table.sum(axis=2, keepdims=True))


def _kinds() -> np.ndarray:
    """Bits for each character below 0x3000: letter, letter or digit, sign for a letter, gap between letters.

    Higher characters count as letters, which at worst has a line searched in vain.
    """
    kinds = np.full(0x3001, 3, dtype=np.uint8)
    for code in range(0x3000):
        char = chr(code)
        kinds[code] = char.isalpha() + 2 * char.isalnum() + 4 * (char in LOOKALIKES) + 8 * (char in " .-_*")
    return kinds


def lines_in_doubt(text: str, kinds: np.ndarray) -> np.ndarray:
    """Numbers of the lines that may hold a match of DISGUISED; all others can't.

    Looks at a few neighbouring characters of the whole text at once, which is far cheaper than the pattern.
    """
    codes = np.frombuffer(f"\n{text}\n\n\n\n\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = kinds[np.minimum(codes, 0x3000)]
    n = len(text) + 1

    def has(bit: int, ahead: int) -> np.ndarray:
        return (kind[ahead : ahead + n] & bit) != 0

    same = (codes[:n] == codes[1 : n + 1]) & (codes[:n] == codes[2 : n + 2]) & has(1, 0)
    letter = has(1, 0) & has(4, 1) & has(6, 2) | has(4, 0) & has(1, 1) & has(1, 2)
    apart = has(2, 1) & has(8, 2) & has(2, 3) & has(8, 4) & has(2, 5) & ~has(2, 0)
    places = np.flatnonzero(same | letter | apart) + 1  # a match that starts after a line break
    return np.unique(np.searchsorted(np.flatnonzero(codes == 10), places, side="right") - 1)


class Restorer:
    """Turns disguised words of a text into the plain words they most likely stand for."""

    def __init__(self, model: np.ndarray, known: frozenset[str] = frozenset()):
        self.model, self.known = model.tolist(), known
        self.restore = lru_cache(50_000)(self._restore)

    def text(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.restore(m[0]), text)

    def texts(self, texts: list[str]) -> Iterator[str]:
        """Each text restored; only lines in doubt are searched, and no match spans a line break."""
        kinds = _kinds()
        for start, end in _pieces(texts):
            lines = "\n".join(texts[start:end]).split("\n")
            for i in lines_in_doubt("\n".join(lines), kinds):
                lines[i] = self.text(lines[i])
            at = 0
            for text in texts[start:end]:
                count = text.count("\n") + 1
                yield "\n".join(lines[at : at + count])
                at += count

    def _restore(self, word: str) -> str:
        parts = re.split(r"[ .\-_*]", word)
        if len(parts) > 2 and all(len(p) == 1 for p in parts):
            if len(parts) <= LONGEST:
                known, _, joined = self._read("".join(parts))
                if known:
                    return joined
            return self._with_breaks("".join(parts))
        return self._read(word)[2]

    def _read(self, word: str) -> tuple[bool, float, str]:
        """The likeliest plain form of one word: whether it is known, its log-probability, its text."""
        forms = {word}
        if re.search(r"(.)\1\1", word):
            forms = {re.sub(r"(.)\1{2,}", r"\1\1", word), re.sub(r"(.)\1{2,}", r"\1", word), re.sub(r"(.)\1+", r"\1", word)}
        read = [self._viterbi(form) for form in sorted(forms)]
        read = [(self._is_known(text), score, text) for score, text in read]
        return max(read, key=lambda r: (r[0], r[1] / (len(r[2]) + 1)))

    def _with_breaks(self, letters: str) -> str:
        """The likeliest words for letters that stood apart: each gap is a word break or is dropped."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(-np.inf, 0, "")] * len(letters)
        for start in range(len(letters)):
            before = best[start][0] - BREAK_COST * (start > 0)
            for end, (known, score, text) in enumerate(self._beginnings(letters[start : start + LONGEST]), start + 1):
                best[end] = max(best[end], (before + score + KNOWN_GAIN * known, start, text))
        words, end = [], len(letters)
        while end:
            _, end, text = best[end]
            words.append(text)
        return " ".join(reversed(words))

    def _beginnings(self, letters: str) -> Iterator[tuple[bool, float, str]]:
        """What :meth:`_read` gives for each beginning of ``letters``, from one search where no letter is stretched."""
        stretched = re.search(r"(.)\1\1", letters)
        plain = stretched.end() - 1 if stretched else len(letters)
        for score, text in self._search(letters[:plain]):
            yield self._is_known(text), score, text
        for end in range(plain + 1, len(letters) + 1):
            yield self._read(letters[:end])

    def _is_known(self, text: str) -> bool:
        return any(text[:k] in self.known for k in PREFIXES) or text + " " in self.known

    def _viterbi(self, word: str) -> tuple[float, str]:
        """The likeliest letters for the characters of one word, with their log-probability."""
        *_, last = self._search(word)
        return last

    def _search(self, word: str) -> Iterator[tuple[float, str]]:
        """The same for every beginning of the word, from the first character on."""
        paths = {(27, 27): (0.0, "")}
        for char in word:
            options = [(c, SWAP_COST) for c in LOOKALIKES.get(char, "")] or [(char, 0.0)]
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (x, y), (score, text) in paths.items():
                for letter, cost in options:
                    z = ord(letter) - 97 if "a" <= letter <= "z" else 26
                    new = score + self.model[x][y][z] - cost
                    if (y, z) not in after or new > after[y, z][0]:
                        after[y, z] = new, text + letter
            paths = after
            yield max((score + self.model[x][y][27], text) for (x, y), (score, text) in paths.items())


def _pieces(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with PIECE_CHARS characters or little more than that, or one longer text."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= PIECE_CHARS or end == len(texts):
            yield start, end
            start, size = end, 0


def _features(text: str) -> set[str]:
    """Beginnings of the text's words, and whole words with a trailing blank."""
    words = set(WORDS.findall(text))
    return {w[:k] for w in words for k in PREFIXES if len(w) >= k} | {w + " " for w in words}


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, characters: np.ndarray, max_labelled: int = MAX_LABELLED) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with the share of toxic documents among theirs.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out).  Beyond ``max_labelled``
    labelled documents a sample of about that size, chosen by the hash of doc_id, is learnt from.
    All word beginnings are counted and judged with Spark; then the one that marks most toxic documents not marked so
    far is taken, again and again, so that the chance words of copied documents bring nothing.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = labels.count()
    if count > max_labelled:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled // count)
    labels = F.broadcast(labels) if count <= MAX_LABELLED else labels

    def words_of_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(characters)
        for batch in batches:
            nodes, texts = batch.column(0).to_pylist(), [t.lower() for t in batch.column(1).to_pylist()]
            found = [(node, f) for node, text in zip(nodes, restorer.texts(texts)) for f in _features(text)]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], pa.string())], ["node", "feature"])

    labelled = docs.where("text is not null").join(labels, "doc_id").select(F.xxhash64("text").alias("node"), "text", "toxic")
    labelled = labelled.dropDuplicates(["node", "toxic"])
    seen = labelled.where("toxic = 1").select("node", "text").mapInArrow(words_of_toxic, "node bigint, feature string")
    seen = stored(spark, seen, "toxic-words")
    hits = seen.groupBy("feature").agg(F.count("*").alias("hits")).where(F.col("hits") >= FEWEST_TOXIC)

    def words_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(characters)
        for batch in batches:
            total = Counter()
            for text in restorer.texts([t.lower() for t in batch.column(0).to_pylist()]):
                total.update(_features(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["feature", "n"])

    others = labelled.where("toxic = 0").select("text").mapInArrow(words_elsewhere, "feature string, n bigint")
    misses = others.groupBy("feature").agg(F.sum("n").alias("misses"))
    part = (F.col("hits") + 0.5) / (F.col("hits") + F.coalesce("misses", F.lit(0)) + 1.0)
    marking = stored(spark, hits.join(misses, "feature", "left").select("feature", part.alias("share")).where("share >= 0.8"), "toxic-marks")
    share = {r["feature"]: r["share"] for r in marking.toArrow().to_pylist()}
    marks = seen.join(marking, "feature").select("feature", "node").toArrow()
    holders: dict[str, set] = {}
    for feature, node in zip(marks["feature"].to_pylist(), marks["node"].to_pylist()):
        holders.setdefault(feature, set()).add(node)
    model: dict[str, float] = {}
    while holders:
        feature = max(holders, key=lambda f: (len(holders[f]) * share[f] ** 8, len(f), f))
        marked = holders.pop(feature)
        model[feature] = share[feature]
        holders = {f: left for f, nodes in holders.items() if len(left := nodes - marked) >= FEWEST_TOXIC}
    return model


def score(docs: DataFrame, characters: np.ndarray, model: dict[str, float], prior: float = 0.02) -> DataFrame:
    """(doc_id, score, predicted) of every row: how likely its whole text is toxic.

    Each toxic word beginning found speaks for itself, so the score is the chance that not all of
    them are innocent.  Null and empty texts, like texts without such words, score ``prior``.
    """
    known = frozenset(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Marks(dict):
            """The toxic word beginnings of each word, looked up once."""

            def __missing__(self, word: str) -> set[str]:
                if len(self) >= KNOWN_WORDS:
                    self.clear()
                self[word] = {word[:k] for k in lengths if len(word) >= k} & known | {word + " "} & known
                return self[word]

        restorer, lengths, marks = Restorer(characters, known), sorted({len(f) for f in known if not f.endswith(" ")}), Marks()
        for batch in batches:
            scores = []
            for text in restorer.texts(pc.utf8_lower(pc.fill_null(batch.column(1), "")).to_pylist()):
                innocent = 1.0 - prior
                for feature in sorted(set().union(*filter(None, map(marks.__getitem__, set(WORDS.findall(text)))))):
                    innocent *= 1.0 - model[feature]
                scores.append(1.0 - innocent)
            scores = np.array(scores, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
