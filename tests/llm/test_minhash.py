"""Groups of similar texts against a comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest

from velotrace.llm import minhash

SCHEMA = "doc_id bigint, text string"


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def by_all_pairs(rows, similarity=0.8):
    """Least id that each row reaches over pairs of similar texts."""
    sets = [shingle_set(text) for _, text in rows]
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        joint = len(sets[i] | sets[j])
        if len(sets[i] & sets[j]) >= similarity * joint:
            top[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    """Originals with edited copies at very different distances, odd texts and repeated rows."""
    rng = random.Random(4)
    texts = [None, "", " \t ", "one", "one", "two words", "x " * 3000]
    for _ in range(8):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        texts.append(" ".join(words))
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 8])):
                edited[rng.randrange(len(edited))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("group_bytes", [4_000_000, 15_000, 4_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, group_bytes):
    rows = made_up_rows()
    got = minhash.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), group_bytes=group_bytes)
    assert sorted(tuple(r) for r in got.collect()) == by_all_pairs(rows)


def test_a_chain_of_similar_texts_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(10 - k, " ".join(words[k * 15 : k * 15 + 110])) for k in range(5)]
    assert len({c for _, c in by_all_pairs(rows, 0.7)}) == 1 and len({c for _, c in by_all_pairs([rows[0], rows[2]], 0.7)}) == 2
    got = minhash.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), similarity=0.7)
    assert {r.component_id for r in got.collect()} == {6}


def test_spanning_links_connect_without_cycles():
    bags = [np.arange(k, k + 40, dtype=np.uint64) for k in (0, 2, 4, 6, 100, 101, 500)] + [np.zeros(0, np.uint64)] * 2
    a, b = minhash.spanning_links(bags, 0.9)
    groups = [{i} for i in range(len(bags))]
    for x, y in zip(a, b):
        one, other = (next(g for g in groups if i in g) for i in (x, y))
        assert one is not other
        groups.remove(other)
        one |= other
    assert sorted(map(sorted, groups)) == [[0, 1, 2, 3], [4, 5], [6], [7, 8]]


def test_columns_with_clashing_names_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x"), (1, "a b", 8, "y"), (None, "c d", 9, "z")], SCHEMA + ", node bigint, `group` string")
    got = sorted((tuple(r) for r in minhash.near_duplicates(spark, docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (None, None)]
    assert minhash.near_duplicates(spark, docs.limit(0)).count() == 0
