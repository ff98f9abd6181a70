"""Personal data in made-up texts: strict finds against Python's patterns, learnt ones on unseen texts."""

import random
import re

import pytest

from velotrace.llm import privacy

SCHEMA = "doc_id long, text string, spans string, kind string"


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def luhn(numbers):
    return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(numbers))) % 10 == 0


def strict_spans(text):
    """The strict rules as plain Python."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return {(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])}


def found(rows, strict=True):
    return {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans if s.strict or not strict} for r in rows}


def test_strict_spans_on_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "é😀 a.b@c.de.f@g.h x@y @ 1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.0255", "4111 1111-1111 1111,4111111111111111 2",
             "+1 (017) 555-7713+49.30.1234567 +1 2", "9" * 60_000, "x" * 60_000 + "@", "+" + "1 " * 30_000, "1." * 30_000, "a@b.c\n" * 3_000]
    texts += ["".join(rng.choice("a@.+-( )1234567890" + "0123456789" * 2) for _ in range(400)) for _ in range(60)]
    rows = [(i, t, "clash", "k") for i, t in enumerate(texts)] + [(3, texts[3], "repeat", None), (None, texts[2], None, None)]
    got = privacy.find(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert found([r for r in got if r.doc_id is not None]) == {i: strict_spans(t or "") for i, t in enumerate(texts)}
    assert privacy.find(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def learnt(spark):
    """Invented texts with phone numbers, addresses and numbers that are none of both."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        phone = f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        mail = f"{rng.choice(['ann', 'bo', 'cy'])}.{rng.randint(1, 99)}@mail{i % 7}.example.com"
        noise = f"Order {rng.randint(10**9, 10**10)} of {rng.randint(1000, 9999)} boxes, see page at{i % 3} end.next day."
        rows.append((i, f"{noise} Call +1 {phone} or write to {mail} today.", None, None))
    unseen = [(1_000, "Please call (017) 555-7713 or write to ann.7 at mail2 dot example dot com now.", None, None), (1_001, "Order 4827193650 of 2231 boxes.", None, None)]
    return spark.createDataFrame(rows + unseen, SCHEMA)


def test_learnt_spans_need_no_deciding_mark(spark, learnt):
    found_rows = privacy.find(spark, learnt)
    texts = {r.doc_id: r.text for r in privacy.redacted(found_rows).where("doc_id >= 1000").collect()}
    assert texts[1_001] == "Order 4827193650 of 2231 boxes."
    assert texts[1_000] == "Please call [phone] or write to [email] now."
    strict = found(found_rows.where("doc_id < 1000").collect(), strict=False)
    assert all(len(spans) == 2 for spans in strict.values())
