"""Group spelling variants: words one letter apart, led by the form that is used far more often.

Candidates come from pivotal grams.  All two-letter grams have one global order, rare ones first.  A
word's prefix holds its three first grams in that order, and its pivots are two of them that share no
letter.  One edit damages at most one pivot, so of two words within one edit, the one whose prefix
ends first has a pivot that stands undamaged in the other one's prefix.  The edit then lies on one side
of that gram: the letters on the other side are equal, and so is the half of this side without the
edit.  Gram and equal letters together are the key of the join.  This limits the gram's position exactly,
and the number of candidates grows with the words, not with their square.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.session import stored
from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAM_SLOTS = 1 << 16  # bounds the table of gram counts; grams that share a slot share a count
FEWEST_LETTERS = 4  # a word needs three grams


def runs(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """(doc_id, run) for every run of at least ``min_letters`` letters in ``text``, with A-Z in lower case.

    Null text has none.  Repeats stay.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    run = docs.select("doc_id", F.explode(found).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    lower = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower()))
    return run.select("doc_id", lower.alias("run"))


def _slot(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8")) % GRAM_SLOTS


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many grams of all words fall into each slot."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    slots = words.select(gram.alias("gram")).groupBy((F.crc32("gram") % GRAM_SLOTS).alias("slot")).count().toArrow()
    counts = np.zeros(GRAM_SLOTS, dtype=np.int64)
    counts[slots["slot"].to_numpy()] = slots["count"].to_numpy()
    return counts


def _prefix(word: str, order: dict[str, tuple[int, str]]) -> list[int]:
    """Places of the word's first three grams in the global order, and of grams equal to the third."""
    ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    return [i for i, rank in enumerate(ranks) if rank <= last]


def _pivots(word: str, prefix: list[int], order: dict[str, tuple[int, str]]) -> tuple[int, int]:
    """The two places in ``prefix`` whose grams share no letter and are rarest together.

    Going from left to right, the best pair that ends at a place adds its gram to the rarest single
    gram that ended before it.
    """
    best = single = None
    waiting: list[tuple[int, int]] = []
    for at in prefix:
        while waiting and waiting[0][1] <= at - 2:
            single = min(single or waiting[0], waiting[0])
            waiting.pop(0)
        count = order[word[at : at + 2]][0]
        if single and (best is None or single[0] + count < best[0]):
            best = single[0] + count, single[1], at
        waiting.append((count, at))
    return best[1], best[2]


def _keys_after(word: str, at: int) -> Iterator[str]:
    """Letters that stay equal if one edit falls behind the gram at ``at``.

    The letters behind the gram are halved.  Either the first half is equal or the last one.  An
    insertion changes the length, so the halves are those of the shorter word, which each word may be.
    """
    rest = len(word) - at - 2
    for length in (rest, rest - 1):
        if length >= 0:
            half = length // 2
            yield f"{at}+{length}{word[: at + 2 + half]}"
            yield f"{at}-{length}{word[: at + 2]}{word[len(word) - length + half :]}"


def _keys(words: DataFrame, counts: np.ndarray) -> DataFrame:
    """(word, pivot, key): for each gram of a word's prefix the letters that one edit elsewhere leaves equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Order(dict):
            def __missing__(self, gram: str) -> tuple[int, str]:
                self[gram] = int(counts[_slot(gram)]), gram
                return self[gram]

        order = Order()
        for batch in batches:
            found, is_pivot, keys = [], [], []
            for word in batch.column(0).to_pylist():
                back = word[::-1]
                prefix = _prefix(word, order)
                pivots = _pivots(word, prefix, order)
                for at in prefix:
                    own = [">" + k for k in _keys_after(word, at)] + ["<" + k for k in _keys_after(back, len(word) - at - 2)]
                    keys += own
                    found += [word] * len(own)
                    is_pivot += [at in pivots] * len(own)
            columns = [pa.array(found, pa.string()), pa.array(is_pivot, pa.bool_()), pa.array(keys, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "pivot", "key"])

    return words.select("word").mapInArrow(run, "word string, pivot boolean, key string")


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, other) for all distinct words that one inserted, deleted or replaced letter turns into each
    other, in both directions.  Words of fewer than four letters and nulls take no part."""
    words = words.where(F.length("word") >= FEWEST_LETTERS).select("word").distinct()
    keys = stored(spark, _keys(words, _gram_counts(words)), "gram-keys")
    pivots = keys.where("pivot").select("key", "word")
    others = keys.select("key", F.col("word").alias("other"))
    close = (F.col("word") != F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1)
    found = pivots.join(others, "key").where(close).where(F.levenshtein("word", "other", 1) == 1)
    both = F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends.  Each round doubles the steps taken."""
    now = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        after = stored(spark, after, "spelling-roots")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        now = after.select("word", "root")


def variants(spark: SparkSession, words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each row of ``words`` (word, n) with the more frequent spelling that it is a variant of.

    Returns word, form, root, n, n_near, form_n.  ``n_near`` counts the words one letter away.  ``form``
    is the one of them with the largest n (ties: the smallest in code-point order) if it has at least
    ``ratio`` times the word's n; ``root`` is where following the forms ends.  ``word`` must be
    distinct; a null word or n is left out.
    """
    if ratio < 2:
        raise ValueError("forms can only be followed to an end if each is more frequent than its variant")
    words = stored(spark, words.where("word is not null and n is not null").select("word", F.col("n").cast("bigint").alias("n")), "words")
    near = near_words(spark, words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    # The least (-n, word) is the most frequent word, and the first of those that tie.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n"))
    led = F.col("form_n") >= ratio * F.col("n")
    found = found.withColumn("form", F.when(led, F.col("form"))).withColumn("form_n", F.when(led, F.col("form_n")))
    found = stored(spark, found, "spelling-forms")
    roots = _roots(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the values of ``word`` that are long and frequent enough."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
