"""Spelling variants on made-up words against a comparison of all pairs."""

import random

import pytest

from velotrace.llm import spelling


def distance_is_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) - len(a) == 1 and a[same:] == b[same + 1 :])


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefghijklmnopqrstuvwxyzàéß"])
def test_near_words_against_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(4, 9))) for _ in range(250)}
    for word in rng.sample(sorted(words), 120):  # near words that chance alone would not give
        i, c = rng.randrange(len(word)), rng.choice(letters)
        words |= {word[:i] + c + word[i:], word[:i] + c + word[i + 1 :]}
    rows = spark.createDataFrame([(w,) for w in words] * 2 + [(None,), ("",), ("aba",)], "word string")
    got = {(r.word, r.other) for r in spelling.near_words(spark, rows).collect()}
    assert got == {(a, b) for a in words for b in words if distance_is_one(a, b)}


def test_forms_roots_and_ties(spark):
    rows = [
        ("kitten", 500), ("kittem", 20), ("kittom", 4), ("sitten", 100), ("mitten", 100),  # a chain and a tie
        ("garden", 9), ("gardens", 10), ("alone!", 3), (None, 8), ("nothing", None),
    ]
    found = spelling.variants(spark, spark.createDataFrame(rows, "word string, n int"))
    assert {r.word: (r.form, r.root, r.n_near, r.form_n) for r in found.collect()} == {
        "kitten": (None, "kitten", 3, None),
        "kittem": ("kitten", "kitten", 2, 500),
        "kittom": ("kittem", "kitten", 1, 20),
        "sitten": ("kitten", "kitten", 2, 500),
        "mitten": ("kitten", "kitten", 2, 500),
        "garden": (None, "garden", 1, None),
        "gardens": (None, "gardens", 1, None),
        "alone!": (None, "alone!", 0, None),
    }
    tied = spark.createDataFrame([("mittens", 90), ("kittens", 90), ("sittens", 1)], "word string, n long")
    assert {r.word: r.form for r in spelling.variants(spark, tied).collect()}["sittens"] == "kittens"
    with pytest.raises(ValueError):
        spelling.variants(spark, tied, ratio=1)


def test_runs_and_counts(spark):
    docs = spark.createDataFrame(
        [(1, "Garden GARDEN gärden ÄRGERND x", "clash"), (2, None, ""), (3, "", ""), (None, "garden" + " short" * 5, "")],
        "doc_id long, text string, run string",
    )
    runs = spelling.runs(docs)
    assert sorted(r.run for r in runs.collect()) == ["garden", "garden", "garden", "gärden", "Ärgernd"]
    found = spelling.frequent(runs.withColumnRenamed("run", "word"), min_count=3)
    assert [tuple(r) for r in found.collect()] == [("garden", 3)]
    assert spelling.variants(spark, found.limit(0)).count() == 0
