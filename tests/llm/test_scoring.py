"""Likelihood scores: the same however the input is split, and equal to a plain computation."""

import random

import numpy as np
import pytest

from velotrace.llm import scoring

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "se") for b in range(300)]


def texts(n):
    rng = random.Random(4)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(0, 400))) for _ in range(n)]
    return [*made, *made[:5] * 3, None, "", "one"]


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LEAST_SHARD", 5_000)
    monkeypatch.setattr(scoring, "PER_EMBEDDING", 1)  # so that there are several shards
    docs = spark.createDataFrame(list(enumerate(texts(150))), "doc_id bigint, text string")
    few, many = ({r.doc_id: r for r in scoring.score(spark, docs.repartition(n)).collect()} for n in (2, 16))
    assert few.keys() == many.keys() and len(few) == 168
    for i, r in few.items():
        assert r.tokens == many[i].tokens and r.log_likelihood == pytest.approx(many[i].log_likelihood, rel=1e-9)


def test_known_words_grow_with_the_corpus():
    sizes = [scoring.known_words(10**k) for k in range(3, 14)]
    assert sizes[0] == scoring.FREQUENT and sizes[3:] == sorted(set(sizes[3:])) and sizes[-1] > 300_000


def test_probabilities_equal_a_plain_computation():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 900, dtype=np.uint64)
    known = scoring.Vocabulary(hashes[:800], np.arange(900, 100, -1))
    row = np.concatenate((hashes[780:900], hashes[:30]))
    ids, places = known.look_up(row)
    assert len(set(places[:20].tolist())) == 20 and places[20:120].min() >= 800
    around = scoring.contexts(places, np.array([0, 100, 100, 150]), known.edge)
    network = scoring.Network(seed=5, embeddings=known.size)
    got = network.log_probabilities(around, ids)

    def softmax(x):
        return np.exp(x) / np.exp(x).sum()

    for i in range(150):
        first, end = (0, 100) if i < 100 else (100, 150)
        near = [places[i + k] if first <= i + k < end else known.edge for k in scoring.OFFSETS]
        hidden = np.tanh(sum(network.embed[k][at] for k, at in enumerate(near)))
        group, member = divmod(int(ids[i]), scoring.MEMBERS)
        p = softmax(hidden @ network.to_class + network.class_bias)[group]
        p *= softmax(hidden @ network.to_member[group] + network.member_bias[group])[member]
        assert got[i] == pytest.approx(np.log(p), rel=1e-4)
