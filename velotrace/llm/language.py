"""Language identification of texts that may mix languages.

The script of a word narrows its candidate languages, letter trigrams score them, and a Viterbi
search with a penalty for each change of language labels the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace.llm import words as W
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

GRAMS = 1 << 15
HELD_SCORES = 5_000_000  # word scores searched together: words times languages
UNKNOWN = "und"

# First code point of each script range; letters below the first one are Latin.
SCRIPTS = {
    "latin": 0x0000,
    "greek": 0x0370,
    "cyrillic": 0x0400,
    "armenian": 0x0530,
    "hebrew": 0x0590,
    "arabic": 0x0600,
    "indic": 0x0900,
    "thai": 0x0E00,
    "georgian": 0x10A0,
    "hangul_letters": 0x1100,
    "latin_extended": 0x1E00,
    "greek_extended": 0x1F00,
    "symbols": 0x2000,
    "kana": 0x3040,
    "han": 0x3400,
    "hangul": 0xAC00,
    "other": 0xD7B0,
}
STARTS = np.array(list(SCRIPTS.values()))

# ASCII characters that are not letters separate words.
LETTERS = np.full(256, 0x20, dtype=np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalpha():
        LETTERS[_c] = _c


def _pieces(column: pa.Array, limit: int) -> Iterator[tuple]:
    """Letters of a text column with the place of each word: first row, text, starts, ends, rows."""
    text, offsets = W.text_buffer(pc.utf8_lower(pc.fill_null(column, "")))
    for a, b in W.pieces(offsets, limit):
        part = LETTERS[text[offsets[a] : offsets[b]]]
        yield a, b, part, *W.word_spans(part, offsets[a : b + 1] - offsets[a])


def _grams(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hashed trigram for each byte, with its neighbours in the same word; GRAMS outside words."""
    wide = np.zeros(len(text) + 2, dtype=np.uint32)
    wide[1:-1] = text
    before, after = wide[:-2].copy(), wide[2:].copy()
    before[starts] = 0x20  # two rows may touch without white space
    after[ends - 1] = 0x20
    code = before + (wide[1:-1] << np.uint32(8)) + (after << np.uint32(16))
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - 15)
    code[text == 0x20] = GRAMS
    return code


def _scripts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first character, from the UTF-8 bytes."""
    padded = np.concatenate((text, np.zeros(3, np.uint8))).astype(np.int64)
    b0, b1, b2 = padded[starts], padded[starts + 1] & 63, padded[starts + 2] & 63
    point = np.where(b0 < 0x80, b0, np.where(b0 < 0xE0, (b0 & 31) << 6 | b1, (b0 & 15) << 12 | b1 << 6 | b2))
    point = np.where(b0 >= 0xF0, 0x20000, point)
    return np.searchsorted(STARTS, point, side="right") - 1


class LanguageModel:
    """Log-probabilities of trigrams per language, and the languages that use each script."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray, switch_penalty: float):
        """``grams`` (GRAMS x languages) and ``scripts`` (scripts x languages) are counts."""
        self.languages, self.switch_penalty = languages, switch_penalty
        share = (grams + 0.5) / (grams.sum(axis=0) + 0.5 * GRAMS)
        self.scores = np.zeros((GRAMS + 1, len(languages)), dtype=np.float32)
        self.scores[:GRAMS] = np.log(share)
        used = scripts > 0.001 * scripts.sum(axis=0)
        used[~used.any(axis=1)] = True  # nobody's script: every language stays a candidate
        self.barred = np.where(used, 0.0, -1e4).astype(np.float32)

    def label(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, end row, language of each word, word offsets of the rows and word lengths."""
        held, words = [], 0
        for a, b, text, starts, ends, rows in _pieces(column, 1_000_000):
            scores = np.zeros((len(starts), len(self.languages)), dtype=np.float32)
            if len(starts):
                grams = _grams(text, starts, ends)
                for k in range(len(self.languages)):
                    scores[:, k] = np.add.reduceat(self.scores[:, k][grams], starts)
                scores += self.barred[_scripts(text, starts)]
            held.append((a, b, scores, np.diff(rows), ends - starts))
            words += len(starts)
            if words * len(self.languages) > HELD_SCORES:
                yield self._labelled(held)
                held, words = [], 0
        if held:
            yield self._labelled(held)

    def _labelled(self, held: list[tuple]) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
        scores, counts, sizes = (np.concatenate([h[k] for h in held]) for k in (2, 3, 4))
        rows = np.concatenate(([0], np.cumsum(counts)))
        return held[0][0], held[-1][1], self._best_path(scores, rows), rows, sizes

    def _best_path(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The most likely language of each word; all rows of a piece advance together."""
        counts = np.diff(rows)
        order = np.argsort(-counts, kind="stable")
        first, counts = rows[:-1][order], counts[order]
        steps = int(counts[0]) if len(counts) else 0
        # active[t]: rows with more than t words, which come first in the order
        active = np.searchsorted(-counts, -np.arange(steps), side="left")
        stay = np.zeros(scores.shape, dtype=bool)
        origin = np.zeros(len(scores), dtype=np.int16)
        out = np.zeros(len(scores), dtype=np.int16)
        best = np.zeros((len(counts), scores.shape[1]), dtype=np.float64)
        for t in range(steps):
            n = active[t]
            at = first[:n] + t
            now = best[:n]
            if t:
                top = now.argmax(axis=1)
                change = now[np.arange(n), top][:, None] - self.switch_penalty
                keep = now >= change
                stay[at], origin[at] = keep, top
                np.maximum(now, change, out=now)
            now += scores[at]
        last = best.argmax(axis=1) if len(best) else np.zeros(0, np.int64)
        for t in range(steps - 1, -1, -1):
            n = active[t]
            at = first[:n] + t
            out[at] = last[:n]
            if t:
                last[:n] = np.where(stay[at, last[:n]], last[:n], origin[at])
        return out


def learn(docs: DataFrame, switch_penalty: float = 12.0) -> LanguageModel:
    """Count trigrams and scripts over every document with a text and a ``lang``.

    Each task sums up its rows first, so a task hands on at most GRAMS rows per language.  The
    model that reaches the driver has GRAMS numbers per language, whatever the size of the data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = GRAMS + len(STARTS)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            of_row = names.indices.to_numpy(zero_copy_only=False)
            for a, b, text, starts, ends, rows in _pieces(batch.column(0), 1_000_000):
                if not len(starts):
                    continue
                grams, scripts = _grams(text, starts, ends), _scripts(text, starts)
                word_language = np.repeat(of_row[a:b], np.diff(rows))
                letter_language = np.repeat(word_language, ends - starts)
                inside = grams[grams < GRAMS]
                for k in np.unique(of_row[a:b]):
                    total = sums.setdefault(names.dictionary[int(k)].as_py(), np.zeros(size, dtype=np.int64))
                    total += np.bincount(inside[letter_language == k], minlength=size)
                    total += np.bincount(GRAMS + scripts[word_language == k], minlength=size)
        for name, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])],
                ["lang", "gram", "n"],
            )

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = known.mapInArrow(run, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((GRAMS + len(STARTS), len(languages)))
    place = np.searchsorted(np.array(languages, dtype=object), np.array(counts["lang"].to_pylist(), dtype=object)) if languages else []
    table[counts["gram"].to_numpy(), place] = counts["n"].to_numpy()
    return LanguageModel(languages, table[:GRAMS], table[GRAMS:], switch_penalty)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and lang_spans added.

    lang_pred is the language of most letters, score its share of them.  lang_spans lists the
    runs of one language as (lang, words).  A null text or one without any letter is ``und``
    with score 0 and no spans.  Only ``text`` is looked at; columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_spans")]
    docs = docs.select(*kept)
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages or [UNKNOWN], pa.string())
        for batch in batches:
            column = batch.column(at)
            labels, shares, parts = [], [], []
            for a, b, path, rows, sizes in model.label(column) if model.languages else ():
                n, languages = b - a, len(model.languages)
                row = np.repeat(np.arange(n), np.diff(rows))
                letters = np.bincount(row * languages + path, weights=sizes, minlength=n * languages).reshape(n, -1)
                total = letters.sum(axis=1)
                labels.append(np.where(total > 0, letters.argmax(axis=1), -1))
                shares.append(letters.max(axis=1) / np.maximum(total, 1))
                new = np.ones(len(path), dtype=bool)
                new[1:] = (path[1:] != path[:-1]) | (row[1:] != row[:-1])
                begins = np.flatnonzero(new)
                spans = pa.StructArray.from_arrays(
                    [names.take(pa.array(path[begins])), pa.array(np.diff(begins, append=len(path)).astype(np.int32))],
                    ["lang", "words"],
                )
                offsets = np.searchsorted(begins, rows).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets), spans))
            kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))
            label = np.concatenate(labels) if labels else np.full(batch.num_rows, -1)
            share = np.concatenate(shares) if shares else np.zeros(batch.num_rows)
            for i in np.flatnonzero(label >= 0):
                # Words of other than ASCII bytes alone may be signs without a letter.
                if share[i] and not _has_letter(column[int(i)].as_py()):
                    label[i], share[i] = -1, 0.0
            label = pc.fill_null(names.take(pa.array(label, mask=label < 0)), UNKNOWN)
            span = pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([[]] * batch.num_rows, kind)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, label, pa.array(share, pa.float64()), span], [*kept, "lang_pred", "score", "lang_spans"]
            )

    added = T.StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<lang:string,words:int>>")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added.fields]))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
