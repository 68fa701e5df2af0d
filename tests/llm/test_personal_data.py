"""Personal data against the plain patterns, on texts made up for the test."""

import random
import re

from vicinity.llm import personal_data


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for place, digit in enumerate(reversed(number)):
        doubled = int(digit) * (1 + place % 2)
        total += doubled - 9 if doubled > 9 else doubled
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def found(spark, texts, **options):
    rows = spark.createDataFrame(
        [(i, t, "r", 1.0) for i, t in enumerate(texts)], "doc_id int, text string, row string, always double"
    )
    out = personal_data.find_personal_data(rows, **options)
    assert out.columns == [*rows.columns, "personal_data"]
    return {
        r["doc_id"]: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r["personal_data"]]
        for r in out.collect()
    }


def test_certain_kinds_equal_the_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "_", "@", ".", "-", "+", " ", "(", ")", "1", "42", "255", "256", "007", "b.c", "x@y.z", "é𝄞"]
    parts += ["4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "10.0.0.1", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [None, "", " ", "x@y.z", "x@y.z", "7" * 50_000, "a" * 50_000, "9@" * 9_000, "a@b" + ".c" * 20_000]
    rows = found(spark, texts)
    for place, text in enumerate(texts):
        expected = [
            (kind, m.start(), m.end())
            for kind, (pattern, valid) in PLAIN.items()
            if text is None or len(set(text)) > 1 or kind == "card"  # plain patterns are slow on one long run
            for m in re.finditer(pattern, text or "")
            if valid(m[0])
        ]
        assert [s for s in rows[place] if s[0] in PLAIN] == expected, text


def test_words_nearby_decide_on_plain_numbers(spark):
    texts = [
        "please call 555-123-4567 today",
        "order 555-123-4567 has left",
        "the room 555-123-4567 holds",
        "his SSN is 123-45-6789",
        "part 123-45-6789",
        "IBAN DE89 3704 0044 0532 0130 00",
        "IBAN DE88 3704 0044 0532 0130 00",
        "call +1 (017) 555-7713",
    ]
    kinds = [[s[0] for s in spans] for _, spans in sorted(found(spark, texts).items())]
    assert kinds == [["local_phone"], [], [], ["social_security"], [], ["account"], [], ["phone"]]
    assert found(spark, [texts[2]], least_score=0.3)[0] == [("local_phone", 9, 21)]


def test_empty_table(spark):
    assert found(spark, []) == {}
