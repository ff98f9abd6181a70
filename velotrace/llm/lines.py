"""Remove repeated lines, also those that differ in one word, keeping the earliest.

The edit distance counts words: a word put in, left out or replaced is one edit.  Two lines are
within one edit exactly when one of them without a word equals the other one, or both without
the word at the same place are equal.  So every line emits the hashes of all its variants with
one word left out, and equal variants meet in an aggregate.  Everything runs as DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrace.llm.columns import unused
from velotrace.session import stored

BROADCAST_ROWS = 200_000  # rows of a few longs; a larger side is joined by a shuffle


# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: their words have no blanks between them.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
MAYBE_UNSPACED = r"[\u0E00-\x{3FFFF}]"


def _normal(text: Column) -> Column:
    """Text in lower case with single spaces between its words; an UNSPACED character is a word.

    Lines may still begin or end with a space.
    """
    # The replacements are slow, and most texts need neither.
    def spaced(text: Column) -> Column:
        return F.when(text.rlike(MAYBE_UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)

    def narrow(text: Column) -> Column:
        wide = text.contains("  ")
        for space in "\t\r\f\v":
            wide = wide | text.contains(space)
        return F.when(wide, F.regexp_replace(text, r"[ \t\r\f\x0b]{2,}|[\t\r\f\x0b]", " ")).otherwise(text)

    return _once(_once(F.lower(text), spaced), narrow)


def _once(value: Column, made: Callable[[Column], Column]) -> Column:
    """``made`` from a value that is computed once, however often it is used: a lambda binds it."""
    return F.transform(F.array(value), made)[0]


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _outer_parts(line: Column, n: Column) -> Column:
    """Keys of a line's words without one of four blocks; lines within one edit share a key.

    A key stands for the first ``head`` and the last ``tail`` words.  With g at most the length of
    the shorter line, head = floor(g b / 4) and tail = floor(g (3 - b) / 4) leave room for one edit
    between them, and any place of the edit fits one b.  A line does not know whether it is the
    shorter one, so it offers the g of both lengths; rounding g down makes the two mostly equal.
    """
    def rounded(shorter: Column) -> Column:
        step = F.greatest(F.lit(1), F.floor(F.pow(F.lit(2.0), F.floor(F.log2(shorter)) - 3)).cast("int"))
        return shorter - shorter % step

    def outer(count: Column) -> Column:
        return F.call_function("substring_index", line, F.lit(" "), count)

    def part(g: Column, b: Column) -> Column:
        head, tail = F.floor(g * b / 4).cast("int"), F.floor(g * (3 - b) / 4).cast("int")
        return F.struct(
            head.alias("head"),
            tail.alias("tail"),
            F.xxhash64(head, tail, outer(head), F.lit("|"), outer(-tail)).alias("value"),
        )

    # Lambdas keep the generated code small enough for the JVM to compile it.
    blocks = F.sequence(F.lit(0), F.lit(3))
    lengths = F.array_distinct(F.array(rounded(n), rounded(n - 1)))
    return F.flatten(F.transform(lengths, lambda g: F.transform(blocks, lambda b: part(g, b))))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each line: where it stands, its keys unless it is empty, and, from ``min_words``
    words on, the parts by which lines within one edit are found."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split(_normal(F.col("text")), "\n").alias("lines"))
    lines = split.select("doc_id", "text_key", F.posexplode("lines").alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    filled, long = F.col("line") != "", F.col("n") >= min_words
    return lines.select("*", n.alias("n")).select(
        F.struct("doc_id", "line_no", "text_key").alias("place"),
        F.when(filled, F.xxhash64("line")).alias("line_key"),
        F.when(filled, F.hash("line")).alias("check_key"),
        F.when(long, F.array_distinct(_outer_parts(F.col("line"), F.col("n"))["value"])).alias("parts"),
    )


def _sharing_a_part(distinct: DataFrame) -> DataFrame:
    """(line, part) for every part that a line has in common with another line."""
    parts = distinct.select("line_key", "check_key", F.explode("parts").alias("value"))
    shared = parts.groupBy("value").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low <> high")
    return parts.join(shared.select("value"), "value", "left_semi")


def _variants(lines: DataFrame) -> DataFrame:
    """The hashed deletion neighbourhood of each line, for the words between a shared part.

    A sequence's hash is the exclusive or of its words' hashes, each taken with the word's place.
    Leaving out word i moves the later words up by one place, so a running value over the words
    as they stand and one over the moved words give all variants in one pass.  Rows with ``gap``
    false stand for "the word at place i replaced"; those with ``gap`` true for "word i left out"
    (role 1) and for the whole line that such a variant may equal (role 2).
    """
    line = ["line_key", "check_key", "first", "head", "tail", "value"]
    middle = F.slice("words", F.col("head") + 1, F.size("words") - F.col("head") - F.col("tail"))
    each = lines.select(*line, F.size("words").alias("n"), F.posexplode(middle).alias("i", "word"))
    each = each.withColumn("i", F.col("i") + F.col("head")).select(
        *line, "n", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved")
    )
    own = Window.partitionBy("line_key", "check_key", "head", "tail", "value")
    until = own.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    each = each.select(
        *line, "n", "i", "here",
        F.bit_xor("here").over(until).alias("whole"),
        F.bit_xor("moved").over(until).alias("moved_so_far"),
        F.bit_xor("moved").over(own).alias("all_moved"),
    )
    left_out = F.col("whole").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("moved_so_far"))

    def variant(gap: bool, length: Column, place: Column, value: Column, role: int) -> Column:
        key = F.xxhash64(F.lit(gap), length, place, value, "head", "tail", "value")
        return F.struct(key.alias("key"), F.lit(role).alias("role"))

    n, i = F.col("n"), F.col("i")
    return each.select(
        "line_key", "check_key", "first", "i",
        F.inline(
            F.filter(
                F.array(
                    variant(False, n, i, left_out, 0),
                    variant(True, n - 1, F.lit(-1), left_out, 1),
                    F.when(i == n - F.col("tail") - 1, variant(True, n, F.lit(-1), F.col("whole"), 2)),
                ),
                lambda x: x.isNotNull(),
            )
        ),
    )


def _with_earlier_neighbour(lines: DataFrame) -> DataFrame:
    """Keys of the lines that have an earlier line within one edit.

    All lines with an equal "replaced" key are one edit apart from each other, so each is
    compared with the earliest of them; a variant is compared with the whole line that it equals
    and the other way round.  A hot key costs one aggregate row, never all its pairs.
    """
    variants = _variants(lines)
    entry = F.struct("first", "line_key", "check_key", "i")
    met = (
        variants.groupBy("key")
        .agg(
            F.min(F.when(F.col("role") != 1, entry)).alias("whole_line"),
            F.min(F.when(F.col("role") != 2, entry)).alias("variant"),
            F.count("*").alias("members"),
        )
        .where("members > 1 and whole_line is not null and variant is not null")
    )
    pairs = variants.join(met, "key").withColumn(
        "earlier", F.when(F.col("role") == 1, F.col("whole_line")).otherwise(F.col("variant"))
    )
    pairs = pairs.where("earlier.first < first").select(
        "line_key", "check_key", "i", "role",
        F.col("earlier.line_key").alias("other_key"), F.col("earlier.check_key").alias("other_check"), F.col("earlier.i").alias("other_i"),
    )
    pairs = pairs.groupBy("line_key", "check_key", "other_key", "other_check").agg(
        F.min(F.struct("role", "i", "other_i")).alias("how")
    )
    texts = lines.select("line_key", "check_key", "words").dropDuplicates(["line_key", "check_key"])
    others = texts.toDF("other_key", "other_check", "other_words")
    checked = pairs.join(texts, ["line_key", "check_key"]).join(others, ["other_key", "other_check"])

    def without(words: str, place: str) -> str:
        return f"concat(slice({words}, 1, {place}), slice({words}, {place} + 2, size({words})))"

    return checked.where(
        f"""CASE how.role WHEN 0 THEN {without("words", "how.i")} = {without("other_words", "how.other_i")}
        WHEN 1 THEN {without("words", "how.i")} = other_words
        ELSE words = {without("other_words", "how.other_i")} END"""
    ).select("line_key", "check_key").distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with text lines removed that repeat an earlier line up to one word.

    Lines are ordered by doc_id and place.  Words are compared in lower case and white space does
    not count; in scripts without blanks each character is a word.  A line goes when an earlier
    line equals it or lies within one edit, whether or not that line itself stays.  Lines of fewer
    than ``min_words`` words go only when an earlier line equals them, since another word makes
    a short line a different one.  Empty lines stay.  All columns are kept, with ``lines_removed`` added;
    null text stays null, a text that loses every line becomes empty, and rows that repeat both
    doc_id and text are treated alike.
    """
    keys = ["line_key", "check_key"]
    lines = stored(spark, _lines(docs.select("doc_id", "text"), min_words), "lines").where("line_key is not null")
    seen = lines.groupBy(*keys).agg(
        F.min("place").alias("first"), F.any_value("parts").alias("parts"), F.count("*").alias("copies")
    )
    seen = stored(spark, seen, "distinct-lines")
    close = stored(spark, _sharing_a_part(seen), "close-lines")

    at_hand = seen.join(close.select(*keys).distinct(), keys, "left_semi").groupBy("first.doc_id", "first.text_key").agg(
        F.collect_list(F.struct("first", *keys)).alias("wanted")
    )
    wanted = stored(spark, at_hand.toDF("doc", "key", "wanted"), "close-documents")
    texts = (
        docs.select("doc_id", "text").join(_small(wanted, 4 * wanted.count()), _marked("doc", "key"))
        .select(F.inline(_with_lines(lambda line: F.transform("wanted", lambda w: F.struct(
            w["line_key"].alias("line_key"), w["check_key"].alias("check_key"), w["first"].alias("first"),
            F.split(F.trim(_normal(line(w["first"]["line_no"]))), " ").alias("words"),
        )))))
        .dropDuplicates(keys)
    )
    # Only now are the places needed that a shared part stands for.
    texts = texts.join(close.withColumnRenamed("value", "shared"), keys)
    part = F.filter(_outer_parts(F.array_join("words", " "), F.size("words")), lambda p: p["value"] == F.col("shared"))[0]
    texts = stored(spark, texts.withColumn("part", part).select(*keys, "first", "words", "part.*"), "close-line-texts")
    near = stored(spark, _with_earlier_neighbour(texts), "near-lines")

    gone = (
        seen.join(near.withColumn("near", F.lit(True)), keys, "left")
        .where("near or copies > 1")
        .select(*keys, F.when(F.col("near").isNull(), F.col("first")).alias("kept"))
    )
    gone = stored(spark, gone, "lines-to-remove")
    removed = (
        lines.join(_small(gone, gone.count()), keys)
        .where(F.col("kept").isNull() | (F.col("kept") != F.col("place")))
        .groupBy("place.doc_id", "place.text_key")
        .agg(F.collect_set("place.line_no").alias("removed"))
    )
    mark = unused(docs, "removed")
    removed = stored(spark, removed.toDF("doc", "key", "numbers"), "removed-lines").select(F.struct("*").alias(mark))
    marked = docs.join(removed, _marked(f"{mark}.doc", f"{mark}.key"), "left")
    gone = F.col(f"{mark}.numbers")
    numbers = F.sequence(F.lit(0), F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))))
    left = F.array_except(numbers, gone)
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(_with_lines(lambda line: F.transform(left, line)), "\n"))
    return marked.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"),
    )


def _with_lines(made: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """A column made with access to the lines of ``text`` by number.

    The text is split once for a row.
    """
    return _once(F.split("text", "\n"), lambda lines: made(lambda i: F.get(lines, i)))


def _marked(doc_id: str, text_key: str) -> Column:
    """Whether a row of marks, with these columns, belongs to a document: same doc_id and text."""
    return F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_key))
