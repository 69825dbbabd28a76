"""Personal data against the plain patterns, and identifiers learned from context. All data is made up for the test."""

import re

from tessera.llm.personal_data import find_personal_data, mask_personal_data


def luhn(digits):
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2] + [d * 2 - 9 * (d > 4) for d in own[1::2]]) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(only_digits(t)) <= 19 and luhn(only_digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(only_digits(t)) <= 15),
}
TEXTS = [
    None, "", "plain words", "é😀 a.b@c.d.e a@b.c_d@e.f x@y z@@q.r @a.b.c x@y.z.@u.v",
    "1.2.3.4.5.6.7.8 300.1.1.1 0255.001.1.256 010.020.0030.0040 1.2.3",
    "5 4111 1111 1111 1111 4111-1111-1111-1111-2 4111  1111 4012888888881881. 0000000000000000000 00000000000000000000",
    "+1 (017) 555-7713 +12345678 +49 30 1234567 890 12345 +1+123456789)) ++1 23",
    "1234567890123" * 2000, "1 " * 9000 + "+1" + "(" * 5000, "a" * 50000 + "@", "a.b@c.d " * 300,
]


def expected(text):
    return [(i, m.start(), m.end(), k) for i, (k, (p, keep)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if keep(m[0])]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")


def test_spans_equal_the_plain_patterns(spark):
    got = find_personal_data(documents(spark, TEXTS + TEXTS)).collect()
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        text = (TEXTS + TEXTS)[r.doc_id]
        assert [tuple(s) for s in r.found if s.order < 4] == expected(text), (text or "")[:80]


def test_identifiers_are_learned_from_context(spark):
    texts = [f"words {i} card 4012888888881881 paid, line {i}" for i in range(2)]
    cards = [n for n in range(4111111111110000, 4111111111111000) if luhn(str(n))][:40]
    texts += [f"the client used card {n} today" for n in cards]
    texts += ["the client used card 4111X11-77 today", "the report has 4111X11-78 pages"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found if s.order >= 4] for r in find_personal_data(documents(spark, texts)).collect()}
    assert got.pop(len(texts) - 2) == [("card", 21, 31)]
    assert not any(got.values())
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, texts)).collect()}
    assert masked[len(texts) - 2] == "the client used card [identifier] today"
    assert masked[len(texts) - 1] == texts[-1]
    assert masked[5] == "the client used card [card] today"


def test_masking_and_empty_table(spark):
    rows = mask_personal_data(documents(spark, [None, "mail a.b@c.de or +1 (017) 555-7713 from 1.2.3.4", "", "none"])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: None, 1: "mail [email] or [phone] from [ip]", 2: "", 3: "none"}
    assert rows[0].kind == "x"
    assert find_personal_data(documents(spark, TEXTS).limit(0)).count() == 0
