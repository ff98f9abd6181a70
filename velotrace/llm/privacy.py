"""Find personal data: e-mail addresses, IP addresses, payment card and phone numbers.

Strict patterns with their checks (parts of an address, check digit, number of digits) always count.
Loose patterns propose further spans, such as a phone number without its country prefix or an address
that spells out "at".  Boosted trees learn from the corpus itself how strict finds look, by their format
and the text around them but not by the mark that made them strict, and judge the loose ones.  Each kind
has a threshold from held-out documents.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrace.llm.columns import unused
from velotrace.session import stored

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and a look at the character before keep the search linear in the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AT, DOT = r"(?:@| ?[(\[]at[)\]] ?| at )", r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
LOOSE = {
    "email": rf"(?:\G|(?<![\w.%+-]))[\w.%+-]++{AT}[\w-]++(?:{DOT}[\w-]++)++",
    "ip": rf"(?:\G|(?<![0-9]))[0-9]{{1,3}}+(?:{DOT}[0-9]{{1,3}}+){{3}}",
    "card": r"[0-9](?:[ ./-]?[0-9]){12,}+",
    "phone": r"(?:\G|(?<![0-9]))\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
}

# Words before a span that hint at what follows.
HINTS = [
    r"mail|contact|write|kontakt|correo|courriel",
    r"\bip\b|host|server|address|login",
    r"card|visa|credit|karte|carte|tarjeta",
    r"phone|call|tel|fax|mobil|cell",
    r"order|invoice|isbn|version|token|key|number|no\.",
]
FEATURES = ["digits", "parts", "last_part", "brackets", "spaces", "before", "after", "hint"]
TREES = 15
RATE = 0.4
PRECISION = 0.95


@dataclass
class Model:
    """Per kind the score of a span as an SQL expression over FEATURES, and the least score to select."""

    scores: dict[str, str] = field(default_factory=dict)
    thresholds: dict[str, float] = field(default_factory=dict)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    """Luhn's rule: every second digit from the right is doubled, and the sum of all digits ends in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.try_cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def _is_strict(kind: Column, value: Column) -> Column:
    """Whether a span that a pattern found passes its kind's strict rules."""
    digits = _digits(value)
    n = F.length(digits)
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(kind == "email", value.contains("@") & value.rlike(rf"^{STRICT['email']}$"))
        .when(kind == "ip", value.rlike(r"^[0-9.]+$") & parts)
        .when(kind == "card", value.rlike("^[0-9 -]+$") & n.between(16, 19) & _check_digit_fits(digits))
        .otherwise(value.startswith("+") & n.between(8, 15))
    )


def _found(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Every match of a pattern with the length of the text since the match before it, and what is around.

    The array of one struct binds the pieces of the text, so that it is searched twice, not once a match.
    """
    pieces = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")))

    def match(gaps: Column, value: Column, i: Column) -> Column:
        gap = F.get(gaps, i)
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), value.alias("value"), F.length(gap).alias("gap"),
            F.substring(gap, -24, 24).alias("left"), F.substring(F.get(gaps, i + 1), 1, 1).alias("right"),
        )

    all_of_text = F.transform(pieces, lambda p: F.transform(p["values"], lambda value, i: match(p["gaps"], value, i)))[0]
    return F.when(text.rlike("@| at |at[)\\]]" if kind == "email" else "[0-9]"), all_of_text)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, kind, strict, start, end, FEATURES...): all spans that any pattern proposes.

    ``strict`` spans passed the strict rules; ``certain`` tells for the loose ones whether they would.
    Positions count code points from 0; ``end`` is exclusive.
    """
    each = [_found(F.col("text"), k, p, strict) for strict, patterns in ((True, STRICT), (False, LOOSE)) for k, p in patterns.items()]
    spans = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.flatten(F.filter(F.array(*each), lambda a: a.isNotNull()))).alias("m"))
    # Rows that repeat both doc_id and text give the same spans, which must not be added up.
    spans = spans.select("doc_id", "text_key", "m.*").repartition("doc_id", "text_key").distinct()
    until = Window.partitionBy("doc_id", "text_key", "kind", "strict").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(until)
    spans = spans.withColumn("end", end.cast("bigint")).withColumn("start", F.col("end") - F.length("value"))
    spans = spans.withColumn("certain", _is_strict(F.col("kind"), F.col("value"))).where("certain or not strict")

    def side(char: Column) -> Column:
        return F.when(char.rlike(r"^\s?$"), 0).when(char.rlike(r"\p{L}"), 1).when(char.rlike("[0-9]"), 2).when(char.rlike(r"[.,;:!?)]"), 3).otherwise(4)

    hint = F.lit(0)
    for i, words in enumerate(HINTS, 1):
        hint = F.when(F.lower("left").rlike(words), i).otherwise(hint)
    # What makes a span strict is left out: a number's country prefix, an address's signs.
    spans = spans.withColumn("plain", F.regexp_replace("value", r"^\+[0-9]{1,3}[ ./-]?", ""))
    parts = F.split(F.trim(F.regexp_replace("plain", rf"{AT}|{DOT}", " ")), "[^\\p{L}0-9]+")
    features = {
        "digits": F.least(F.length(_digits(F.col("plain"))), F.lit(20)),
        "parts": F.least(F.size(parts), F.lit(8)),
        "last_part": F.least(F.length(F.element_at(parts, -1)), F.lit(8)),
        "brackets": F.col("plain").rlike(r"\([0-9]").cast("int"),
        "spaces": F.least(F.length(F.regexp_replace(F.when(F.col("kind") == "email", "").otherwise(F.col("plain")), "[^ ]", "")), F.lit(4)),
        "before": side(F.substring("left", -1, 1)),
        "after": side(F.col("right")),
        "hint": hint,
    }
    return spans.select("doc_id", "text_key", "kind", "strict", "certain", "start", "end", *[features[f].cast("int").alias(f) for f in FEATURES])


def _histograms(cells: DataFrame, score: Column, leaf: str) -> dict[tuple[str, int], dict[str, dict[int, tuple[float, float]]]]:
    """First and second derivatives of the loss per kind, leaf, feature and value: a few hundred rows."""
    chance = 1 / (1 + F.exp(-score))
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    rows = cells.select("kind", F.expr(leaf).alias("leaf"), (F.col("hits") - F.col("n") * chance).alias("g"), (F.col("n") * chance * (1 - chance)).alias("h"), each.alias("f"))
    sums = rows.groupBy("kind", "leaf", "f.feature", "f.value").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    found: dict = {}
    for r in sums.collect():
        found.setdefault((r["kind"], r["leaf"]), {}).setdefault(r["feature"], {})[r["value"]] = (r["g"], r["h"])
    return found


def _best_split(features: dict[str, dict[int, tuple[float, float]]]) -> tuple[str, int, float, float]:
    """The feature and cut with the largest gain, and the steps on both of its sides."""
    best = None
    for name in FEATURES:
        values = features[name]
        all_g, all_h = (sum(v[i] for v in values.values()) for i in (0, 1))
        g = h = 0.0
        for value in sorted(values):
            g, h = g + values[value][0], h + values[value][1]
            gain = round(g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1), 6)
            if best is None or gain > best[0]:
                best = gain, name, value, RATE * g / (h + 1), RATE * (all_g - g) / (all_h - h + 1)
    return best[1:]


def learn(spark: SparkSession, spans: DataFrame, trees: int = TREES, precision: float = PRECISION) -> Model:
    """Trees of two levels per kind, boosted on four of five documents; the fifth sets the thresholds.

    Equal spans are counted first, so training reads a table that is bounded by the values of FEATURES.
    A kind gets a threshold only if held-out spans from some score on are certain ones in at least
    ``precision`` of the cases; without it, none of its loose spans are selected.
    """
    apart = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(5)) == 0
    cells = spans.where("not strict").groupBy("kind", apart.alias("apart"), *FEATURES).agg(
        F.count("*").alias("n"), F.count_if("certain").alias("hits")
    )
    cells = stored(spark, cells, "span-formats")
    train = cells.where("not apart")
    totals = {r["kind"]: (r["n"], r["hits"]) for r in train.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).collect()}
    steps = {k: [repr(math.log((hits + 0.5) / (n - hits + 0.5)))] for k, (n, hits) in totals.items() if hits}
    if not steps:
        return Model()
    train = train.where(F.col("kind").isin(list(steps)))

    def of_kind(texts: dict[str, str]) -> str:
        return "CASE kind " + " ".join(f"WHEN '{k}' THEN {t}" for k, t in texts.items()) + " END"

    for _ in range(trees):
        score = F.expr(of_kind({k: "+".join(f"({s})" for s in t) for k, t in steps.items()}))
        first = {k: _best_split(f) for (k, _), f in _histograms(train, score, "0").items()}
        below = _histograms(train, score, of_kind({k: f"int({name} > {cut})" for k, (name, cut, *_) in first.items()}))
        for kind, (name, cut, *_) in first.items():
            sides = []
            for leaf in (0, 1):
                feature, at, low, high = _best_split(below[kind, leaf]) if (kind, leaf) in below else (name, cut, 0.0, 0.0)
                sides.append(f"if({feature} <= {at}, {low!r}D, {high!r}D)")
            steps[kind].append(f"if({name} <= {cut}, {sides[0]}, {sides[1]})")
    scores = {k: "+".join(f"({s})" for s in t) for k, t in steps.items()}
    held = cells.where("apart").where(F.col("kind").isin(list(scores))).withColumn("score", F.round(F.expr(of_kind(scores)), 6))
    held = held.groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    share = F.sum("hits").over(above) / (F.sum("n").over(above) + 1)  # one more doubtful span guards against small numbers
    found = held.withColumn("share", share).where(F.col("share") >= precision).groupBy("kind").agg(F.min("score").alias("least"))
    return Model(scores, {r["kind"]: r["least"] for r in found.collect()})


def select(spans: DataFrame, model: Model) -> DataFrame:
    """The strict spans and the loose ones that the model selects, with the run of spans each is in.

    A run is a series of spans that overlap.  Loose spans count only in runs without a strict one, and
    there the one with the highest score does (ties: the first).
    """
    chosen = F.lit(False)
    score = F.lit(None).cast("double")
    for kind, least in model.thresholds.items():
        own = F.round(F.expr(model.scores[kind]), 6)
        chosen = chosen | ((F.col("kind") == kind) & ~F.col("certain") & (own >= least))
        score = F.when(F.col("kind") == kind, own).otherwise(score)
    spans = spans.where(F.col("strict") | chosen).select("doc_id", "text_key", "kind", "strict", "start", "end", score.alias("score"))
    text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kind", "strict")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("reached").isNull() | (F.col("start") >= F.col("reached"))
    spans = spans.withColumn("reached", reached).withColumn("run", F.when(begins, F.col("start")))
    spans = spans.withColumn("run", F.max("run").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.row_number().over(Window.partitionBy("doc_id", "text_key", "run").orderBy(F.desc("strict"), F.desc("score"), "start", "kind"))
    return spans.withColumn("best", best).where("strict or best = 1").select("doc_id", "text_key", "kind", "strict", "start", "end", "run")


def find(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``spans``: the personal data in ``text``, as kind, start, end and strict.

    Spans are ordered by kind (as in KINDS), then start; positions count code points, ``end`` is
    exclusive.  Null and empty texts have none.  Rows that repeat both doc_id and text get the same spans.
    """
    proposed = stored(spark, candidates(docs.select("doc_id", "text")), "spans")
    chosen = select(proposed, learn(spark, proposed))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    listed = chosen.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "strict"))).alias("listed"))
    spans = F.transform("listed", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "strict")]))
    # The key is a column before the join, so that a caller who drops the text doesn't shuffle it.
    key, found = unused(docs, "text_key"), unused(docs, "found_spans")
    listed = listed.select(F.struct("doc_id", "text_key", spans.alias("spans")).alias(found))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(f"{found}.doc_id")) & (F.col(key) == F.col(f"{found}.text_key"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>")
    kept = [F.col(c) for c in docs.columns if c != "spans"]
    return keyed.join(listed, same, "left").select(*kept, F.coalesce(f"{found}.spans", none).alias("spans"))


def redacted(found: DataFrame) -> DataFrame:
    """The rows of :func:`find` with every span of ``text`` replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    cut = F.aggregate(
        ordered,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at")),
        lambda done, s: F.when(s["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))).otherwise(
            F.struct(
                F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit("["), s["kind"], F.lit("]")).alias("text"),
                s["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, cut).otherwise(F.col("text")))
