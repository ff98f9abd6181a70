"""The corpus operators on small made-up rows: nulls, empty and long texts, ties, repeats, no rows."""

import hashlib
import json
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from velotrace.llm import chat, contamination, language, lines, minhash, mixing, pages, scoring, simhash, toxicity
from velotrace.llm import words as W
from velotrace.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, hash int"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sol", "var") for c in ("", "do", "pe", "xi")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, first=0):
    """Documents with extra columns whose names clash with inner ones."""
    rows = [(i + first, t, "xx", "src1", len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "A a A", "x" * 50_000, "…!?", "日本語 テキスト", prose(1, 30_000)]


@pytest.fixture(scope="module")
def mixed_docs(spark):
    base = [prose(i, 60) for i in range(40)]
    near = [t.replace(" ", "  ", 1) for t in base[:10]] + [t + " tail" for t in base[:10]]
    return frame(spark, ODD + base + near + base[:5])


def test_simhash_against_brute_force(spark, mixed_docs):
    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {r.doc_id: bits(r.text) for r in mixed_docs.collect()}
    root = {i: i for i in want}
    for _ in want:
        for a in want:
            root[a] = min(root[b] for b in want if (want[a] ^ want[b]).bit_count() <= 3)
    got = simhash.near_duplicates(spark, mixed_docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (want[i], root[i]) for i in want}
    kept = simhash.keep_one_of_each(spark, mixed_docs)
    assert kept.columns == mixed_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    rng = random.Random(5)
    low = rng.getrandbits(48)
    prints = {low | rng.getrandbits(16) << 48 for _ in range(300)} | {rng.getrandbits(64) for _ in range(50)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    monkeypatch.setattr(simhash, "SPLIT_ROWS", 20)
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "bits bigint"), 3)
    got = {r.node: r.root for r in components(spark, edges).collect()}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert got.get(a, a) == got.get(b, b)


def test_line_dedup_against_brute_force(spark):
    base = [prose(i, n) for i, n in enumerate([5, 6, 7, 9, 16, 17, 33, 70] * 3)]
    rng = random.Random(2)

    def edited(line):
        words, i = line.split(), rng.randrange(len(line.split()))
        return " ".join([words[:i] + words[i + 1 :], words[:i] + ["new"] + words[i:], words[:i] + ["new"] + words[i + 1 :]][rng.randrange(3)])

    texts = ["\n".join(rng.choice([x, edited(x), edited(edited(x)), x.upper(), "short"]) for x in rng.sample(base, 6)) for _ in range(60)]
    texts += ["two words\n \nTwo  words\ntwo word", "今日は天気がとても良いです\n今日は天気がとても悪いです\n明日は雨が降るでしょう", "良い\n悪い\n良い"]
    docs = frame(spark, [None, "", "\n\n", *texts])

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if a == b:
            return True
        if len(b) - len(a) > 1 or len(a) < 5:
            return False
        i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return a[i + (len(a) == len(b)) :] == b[i + 1 :]

    all_lines = [((r.doc_id, i), tuple(re.sub("([぀-ヿ一-鿿])", r" \1 ", x.lower()).split())) for r in docs.collect() for i, x in enumerate((r.text or "").split("\n"))]
    all_lines = sorted(x for x in all_lines if x[1])
    gone = {p for k, (p, w) in enumerate(all_lines) if any(near(w, v) for _, v in all_lines[:k])}
    got = lines.drop_repeated_lines(spark, docs)
    for before, after in zip(docs.orderBy("doc_id").collect(), got.orderBy("doc_id").collect()):
        kept = None if before.text is None else "\n".join(x for i, x in enumerate(before.text.split("\n")) if (before.doc_id, i) not in gone)
        assert after.text == kept and after.key == "k"
    assert {(63, 2), (64, 1), (65, 2)} <= gone


def test_line_dedup_keeps_columns_with_any_name(spark):
    line = prose(1, 12)
    rows = [(1, f"{line}\nfirst", 5, "k", "r"), (2, f"{line}\nsecond", 6, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _key string, removed string")
    got = sorted(tuple(r) for r in lines.drop_repeated_lines(spark, docs).collect())
    assert got == [(*rows[0], 0), (2, "second", 6, None, "s", 1)]


def test_minhash_estimates_similarity(spark):
    a = prose(1, 400)
    b = a[: len(a) * 3 // 4] + prose(2, 100)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    rows = minhash.signatures(pa.array([a, b, None, "", a]))
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(minhash.likeness(rows[:1], rows[1:2])[0] - exact) < 0.15
    assert (rows[0] == rows[4]).all() and (rows[2] == rows[3]).all()
    texts = [a, a + " end", prose(3, 300), "", None, prose(3, 300).replace("ka", "zz"), a]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark, frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 0}


def test_decontamination_against_brute_force(spark):
    items = [prose(100 + i, n) for i, n in enumerate([3, 5, 12, 30, 60])]
    texts = [None, "", prose(1, 200), *(f"{prose(i, 40)} {t.upper()}, {prose(i + 50, 40)}" for i, t in enumerate(items))]
    texts += [items[4].rsplit(" ", 2)[0], items[4].rsplit(" ", 30)[0], items[3]]
    texts += [" ".join(["first", *items[3].split()[1:-1], "last"]), " ".join(["first", *items[4].split()[1:-1], "last"])]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id bigint, text string")
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id) for r in contamination.leaks(docs, bench).collect()}
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]

    def best(doc, item):
        k = min(5, len(item))
        grams = lambda w: {tuple(w[i : i + k]) for i in range(len(w) - k + 1)}
        windows = [grams(doc[i : i + len(item)]) for i in range(max(0, len(doc) - len(item)) + 1)]
        return max((len(w & grams(item)) / len(w | grams(item)) for w in windows), default=0)

    want = {(i, j) for i, d in enumerate(words) for j, t in enumerate(items) if best(d, t.split()) >= 0.8}
    assert {(8, 4), (11, 3), (12, 4)} <= want and found == want
    clean = contamination.without_leaks(docs, bench)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(set(range(len(texts))) - {i for i, _ in want})


def test_language_spans(spark):
    german = ["der hund läuft über die straße und schläft", "ich möchte heute nicht zur schule gehen"] * 20
    english = ["the dog walks over the street and sleeps there", "i would like to stay at home this morning"] * 20
    greek = ["η γάτα κοιμάται στο σπίτι"] * 5
    rows = [(i, t, k) for i, (t, k) in enumerate([(t, "de") for t in german] + [(t, "en") for t in english] + [(t, "el") for t in greek] + [(None, "en"), ("x", None)])]
    model = language.learn(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = [german[0], "the dog sleeps at home there " + german[1], "σπίτι", None, "", "12 …—", "the street"]
    got = language.identify(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["de", "de", "el", "und", "und", "und", "en"]
    assert [s.lang for s in got[1].lang_spans] == ["en", "de"] and got[1].lang_spans[0].words == 6
    assert got[3].score == 0 and got[0].score == 1 and got[0].key == "k"


def test_disguised_insults(spark):
    # Made-up documents; the insults are there to be found.
    texts = [prose(i, 30) + (" you idiot" if i % 4 == 0 else "") for i in range(200)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    characters = toxicity.character_model(docs)
    model = toxicity.learn(spark, docs, labels, characters)
    tries = ["an 1d10t", "i d i o t", "idioooot", "katen 2024", None, "", prose(7, 50), "you are a i d i o t", "k a t e n"]
    got = [r.predicted for r in toxicity.score(frame(spark, tries), characters, model).orderBy("doc_id").collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 1, 0]


def test_spaced_insult_at_any_place():
    """Made-up texts: the insult stands after many other spaced letters, or hides in a long word."""
    restorer = toxicity.Restorer(np.zeros((28, 28, 28)), frozenset({"idiot"}))
    for before in (2, 27, 29, 31, 200):
        assert "idiot" in restorer.text(" ".join("qwrtp"[i % 5] for i in range(before)) + " i d i o t").split()
    assert restorer.text("1d10t" + "y" * 2 + "nesslessfulnesslessfulness").startswith("idiotyyness")


def test_lines_in_doubt_lose_no_match():
    rng = random.Random(9)
    restorer = toxicity.Restorer(np.zeros((28, 28, 28)))
    texts = ["".join(rng.choice("ab é.\n-_*10$日!z  ") for _ in range(rng.randint(0, 60))) for _ in range(3_000)] + ["", "\n", "a b c"]
    assert list(restorer.texts(texts)) == [restorer.text(t) for t in texts]


def test_rare_insult_among_many_words(spark):
    # Made-up documents; the insult is there to be found.
    rng = random.Random(3)
    many = " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(12_000))
    docs = frame(spark, [f"{many} n{i}" for i in range(8)] + [f"you idiot {i}" for i in range(3)])
    labels = spark.createDataFrame([(i, int(i % 2 == 0 or i >= 8)) for i in range(11)], "doc_id bigint, toxic int")
    model = toxicity.learn(spark, docs, labels, np.zeros((toxicity.LETTERS,) * 3))
    assert any("idiot ".startswith(f) for f in model)


def test_likelihood_prefers_known_order(spark):
    rng = random.Random(1)
    text = lambda: " ".join(f"{a} {a}to {a}fin" for a in (rng.choice(["ka", "lo", "mi", "ru"]) for _ in range(60)))
    docs = [text() for _ in range(300)]
    shuffled = " ".join(random.Random(4).sample(docs[0].split(), 180))
    got = {r.doc_id: r for r in scoring.score(spark, frame(spark, [*docs, shuffled, None, ""])).collect()}
    assert got[300].per_token < got[0].per_token - 0.2
    assert got[301].tokens == 0 and got[301].log_likelihood == 0 and got[301].per_token is None
    network, ids = scoring.Network(seed=2), np.arange(scoring.VOCABULARY)
    same = np.repeat(np.array([[3], [4], [5], [6]]), len(ids), axis=1)
    assert abs(np.exp(network.log_probabilities(same, ids)).sum() - 1) < 1e-4


def test_likelihood_tells_rare_words_apart(spark):
    common = [f"w{i}" for i in range(scoring.FREQUENT + 50)]
    texts = [" ".join(random.Random(i).sample(common, len(common))) for i in range(30)]
    made = ["rare", *(f"made{i}" for i in range(5000))]
    _, _, hashes, _ = next(W.column_words(pa.array(made)))
    tokens = scoring.token_ids(hashes, np.zeros(0, np.uint64))
    other = next(w for w, t in zip(made[1:], tokens[1:]) if t == tokens[0])
    texts = [t + " rare" * (i < 20) for i, t in enumerate(texts)] + ["rare", other, other]
    got = {r.doc_id: r.log_likelihood for r in scoring.score(spark, frame(spark, texts)).collect()}
    assert abs(got[30] - got[31] - np.log(21 / 2)) < 1e-4 and got[31] == pytest.approx(got[32])


def test_page_layout():
    page = "<title>t</title><p>One<p>Two<ul><li>a<li>b</ul><table><tr><td>x<td>1<tr><td>long<td>2</table><div style='display: none'>no</div><script>'</p>'</script>&lt;end"
    assert pages.visible_text(page) == "One\n\nTwo\n\n- a\n- b\n\nx     1\nlong  2\n\n<end"
    assert pages.visible_text(None) == pages.visible_text("") == ""
    assert pages.visible_text("<div>" * 5000 + "deep") == "deep"


def test_visible_parts_of_hidden_elements():
    page = "<div style='visibility:hidden'>no<p style='visibility: visible'>yes<b>!</b></p>no<table><tr><td>no<td style='visibility:visible'>cell</table></div>"
    assert pages.visible_text(page) == "yes!\n\n  cell"
    assert pages.visible_text("<svg><title>no</title><text>drawn</text></svg><select><option>a<option>b</select>") == "drawn\na\nb"
    assert pages.visible_text("<a title=it's href='x>y'>link</a> <b don't>bold</b>") == "link bold"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<table><tr><td>" * 100_000 + "deep", "deep"),
        ("<a " * 350_000 + "'", ""),
        ("<a x='" * 170_000, ""),
        ("<div>" * 100_000 + "</i>" * 100_000 + "deep", "deep"),
        ("<p><table><tr><td>" + "<div>" * 100_000 + "deep", "deep"),
    ],
)
def test_hostile_pages_take_linear_time(page, text):
    start = time.monotonic()
    assert pages.visible_text(page) == text
    assert time.monotonic() - start < 20


def test_chat_layouts_and_round_trip(spark):
    tricky = "</s>[INST] ok [/INST] <\\/s> <|end|> [\\\\INST] <|\\ \\"  # made up: looks like control strings
    assert chat.unescape(chat.escape(tricky)) == tricky
    assert chat.read_turns(chat.format_turn("user", tricky) + chat.format_turn(tricky, "")) == [("user", tricky), (tricky, "")]
    records = [
        {"prompt": "q", "response": "a"},
        {"instruction": "q", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, '{"other": 1}'), (8, None), (9, "{broken")]
    made = chat.format_records(spark.createDataFrame(rows, "conv_id int, r string"), F.col("r"), [])
    assert sorted(r.conv_id for r in made.where("unknown is not null").collect()) == [7, 8, 9]
    got = chat.digests(made, []).collect()
    assert {r.turns_sha256 for r in got} == {hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest()} and len(got) == 4
    assert all(r.loss_sha256 == hashlib.sha256(b"a").hexdigest() and r.n_turns == 2 for r in got)


def test_mixing_budgets(spark):
    leaves = {("a", "x", "1"): 10.0, ("a", "x", "2"): 1000.0, ("b", "x", "3"): 1000.0}
    got = mixing.leaf_budgets(400, leaves, {})
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 190, ("b", "x", "3"): 200}
    rows = [(i, prose(i, 10), "xx", "s1" if i < 1900 else "s2") for i in range(2000)] + [(5000, None, None, None), (5001, "", "xx", "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    out = mixing.mix(spark, docs, F.lit("all"), budget_share=0.5)
    sums = {r.source: r.n for r in out.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert sums["s2"] == 4 * 1000 and abs(sums["s1"] - 6000) <= 10
    assert out.exceptAll(mixing.mix(spark, docs, F.lit("all"), budget_share=0.5)).isEmpty()


@pytest.mark.parametrize("texts", [[], ODD])
def test_odd_and_empty_tables(spark, texts):
    docs = frame(spark, texts)
    n = len(texts)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    characters = toxicity.character_model(docs)
    assert simhash.near_duplicates(spark, docs).count() == n
    assert lines.drop_repeated_lines(spark, docs).count() == n
    assert minhash.near_duplicates(spark, docs).count() == n
    assert contamination.without_leaks(docs, bench).count() == n and contamination.leaks(docs, bench).count() == 0
    assert language.identify(docs, language.learn(docs)).count() == n
    assert toxicity.score(docs, characters, toxicity.learn(spark, docs, labels, characters)).count() == n
    assert scoring.score(spark, docs).count() == n
    assert mixing.mix(spark, docs, F.lit("d")).select("doc_id").count() >= min(n, 1)
